"""Reshaping helpers and the key audit on small inputs built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sightline.operators.audit import audit_join_keys
from sightline.operators.shape import (
    columns_like,
    conform,
    first_match,
    join_array_columns,
    keyed_field,
    union_non_null,
    unpivot_wide,
)


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x", 1)], "count string, name string, extra int")
    out = conform(df, spark.createDataFrame([], "name string, count bigint, missing string").schema)
    assert out.columns == ["name", "count", "missing"]
    assert out.first() == ("x", 7, None)


def test_wide_page_table_unpivots_to_entities(spark):
    # A made-up page in the wide shape that schema inference gives.
    pages = [{"page_pos": 0, "HospitalBase:1": {"id": "1", "name": "가"}, "Panorama:p1": {"lon": "127.5"}},
             {"page_pos": 1, "HospitalBase:2": {"id": "2"}}]
    wide = spark.read.json(spark.sparkContext.parallelize([json.dumps(p, ensure_ascii=False) for p in pages]))
    assert columns_like(wide, "HospitalBase") == ["HospitalBase:1", "HospitalBase:2"]
    assert wide.select(keyed_field("HospitalBase:1", "name")).first()[0] == "가"
    rows = sorted((r.page_pos, r.entity_key, json.loads(r.payload)) for r in unpivot_wide(wide, ["page_pos"]).collect())
    assert rows == [(0, "HospitalBase:1", {"id": "1", "name": "가"}), (0, "Panorama:p1", {"lon": "127.5"}), (1, "HospitalBase:2", {"id": "2"})]


def test_join_array_columns_skips_nulls(spark):
    df = spark.createDataFrame([(["a", None, "b"], None, "k")], "xs array<string>, ys array<string>, t string")
    assert join_array_columns(df).first() == ("a,b", "", "k")


def test_union_and_first_match(spark):
    acc = spark.createDataFrame([("a", "1")], "name string, id string")
    more = spark.createDataFrame([("", "2", 0), (None, "3", 0), ("c", "4", 0)], "name string, id string, z int")
    got = sorted(r.id for r in union_non_null(acc, more, ["name", "id"], "name").collect())
    assert got == ["1", "2", "4"]
    one = first_match(more, F.col("name").isNotNull(), [F.col("id").desc()])
    assert [r.id for r in one.collect()] == ["4"]
    assert first_match(more, F.col("id") == "9", [F.col("id")]).count() == 0


def test_audit_join_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (1, None)], "c int, k string")
    right = spark.createDataFrame([(1, "b"), (1, "z"), (2, "a"), (3, "q")], "c int, r string")
    got = sorted(tuple(r) for r in audit_join_keys(left, right, "k", "r", ["c"], "L", "R").collect())
    assert got == [(1, "L", "a", 2), (1, "R", "z", 1), (3, "R", "q", 1)]
