"""Merged nested schemas of landed response items, per resource."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.plans import ingest


def infer_bronze_schemas(responses: DataFrame) -> DataFrame:
    """One row per resource: the schema that covers every item of its parseable pages.

    Columns: resource, items (items seen) and schema, a Spark type such as
    ``STRUCT<id: STRING, name: STRING>`` to read the resource with. Fields whose values conflict
    are ``VARIANT``, and fields that were always null are ``VOID``.
    """
    pages = ingest.parse_pages(responses).where(F.col("ok"))
    items = pages.select("resource", F.explode("items").alias("item")).where(F.col("item").isNotNull())
    merged = items.groupBy("resource").agg(
        F.count(F.lit(1)).alias("items"),
        F.schema_of_variant_agg(F.try_parse_json("item")).alias("schema"),
    )
    return merged.withColumn("schema", F.regexp_replace("schema", "OBJECT<", "STRUCT<"))
