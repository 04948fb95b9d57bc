"""Profile look-ups, id batches, schema drift and schema inference on landed pages."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import types as T

from tunefold import queries
from tunefold.plans import schema_inference


def _responses(spark, resource, bodies):
    rows = [(i, resource, "r", None, 0, 200, None, "FR", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "response_id long, resource string, request_id string, parent_id string, page_no int, "
        "status int, fetched_at timestamp, market string, body string",
    )


def test_conflicting_types_merge(spark):
    # made-up look-up responses whose fields disagree
    responses = _responses(spark, "artist_enriched", ['{"artists": [{"a": 1, "b": 1}, {"a": "x", "b": 2.5}]}'])
    row = schema_inference.infer_bronze_schemas(responses).first()
    assert row.items == 2
    assert "a: VARIANT" in row.schema and "b: VARIANT" not in row.schema
