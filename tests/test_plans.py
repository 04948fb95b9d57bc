"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from tunefold import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_chart_audit_scan_reads_only_needed_columns(spark, small_root):
    schemas = _read_schemas(queries.chart_file_audit(spark, small_root))
    assert schemas and all("artist_names" not in s and "streams" not in s for s in schemas)


def test_forecast_moves_only_the_cells_it_needs(spark, small_root):
    schemas = _read_schemas(queries.forecast_chart_streams(spark, small_root))
    assert schemas and all("artist_names" not in s and "weeks_on_chart" not in s for s in schemas)


def test_filters_reach_the_scan(spark, small_root):
    from tunefold.sources.landed import read_landed

    df = read_landed(spark, small_root, "playlist_snapshots").where("id = 'x'").select("name")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(id,x)" in plan


def test_latest_snapshot_trims_before_the_shuffle(spark, small_root):
    plan = queries.stg_artists(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _chart_scans(df) -> int:
    return sum("FileScan" in line and "weeks_on_chart" in line for line in _plan(df).splitlines())


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_rows_of_other_dates_are_dropped_before_any_shuffle(spark, small_root, large_tables):
    plan = _plan(queries.weekly_top_tracks(spark, small_root)).splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "weeks_on_chart" in line]
    for i in scans:
        exchange = max(j for j in range(i) if "Exchange hashpartitioning" in plan[j])
        assert any("BroadcastHashJoin" in line and "_newest" in line for line in plan[exchange:i])
    assert scans


def test_charts_are_read_once_for_the_catalogue_lookup(spark, small_root, large_tables):
    assert _chart_scans(queries.lk_streams_weekly_summary(spark, small_root)) == 1


def test_chart_rows_stay_in_place_for_their_monthly_share(spark, small_root, large_tables):
    joins = [line for line in _plan(queries.lk_streams(spark, small_root)).splitlines() if "_month#" in line and "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("query", ["match_uncatalogued_tracks", "recomputed_chart_history"])
def test_charts_are_loaded_once(spark, small_root, query):
    assert not any("loaded_at" in s for s in _read_schemas(getattr(queries, query)(spark, small_root)))


def test_quarantine_moves_no_chart_cells(spark, small_root, large_tables):
    plan = _plan(queries.chart_rows_quarantine(spark, small_root))
    sent = plan.split("Exchange hashpartitioning(file_name", 1)[1].split("FileScan", 1)[0]
    assert "AS _no_uri" in sent
