"""Row filters, projections and column reshaping."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from rosterkit.operators import shaping


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], ["Provider NPI #", "provider_npi", " ", "NPI", "npi"])
    assert shaping.normalize_columns(df).columns == ["provider_npi", "provider_npi1", "unnamed_3", "npi", "npi1"]


def test_union_distinct_and_keys(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "k string, v string")
    b = spark.createDataFrame([(None, "x"), ("1", "y")], "v string, k string")
    assert sorted(map(tuple, shaping.union_distinct(a, b).collect()), key=str) == [("x", None), ("y", "1")]
    assert shaping.distinct_keys(a, ["k"]).count() == 2


def test_blank_nulls_conform_and_junk(spark):
    df = spark.createDataFrame([(None, 1, "a"), ("b", None, None)], "s string, n int, unnamed_7 string")
    filled = shaping.blank_nulls(df).collect()
    assert [tuple(r) for r in filled] == [("", 1, "a"), ("b", None, "")]
    assert shaping.drop_junk_columns(df).columns == ["s", "n"]
    target = StructType.fromDDL("n int, s string, extra string")
    conformed = shaping.conform(df, target, pad="").collect()
    assert [tuple(r) for r in conformed] == [(1, None, ""), (None, "b", "")]


def test_quarantine_routes_every_row_once(spark):
    df = spark.createDataFrame([("1234567890", "1"), (" ", "1"), ("12ab", None), (None, "2")],
                               "provider_npi string, tin string")
    good, bad = shaping.quarantine(df, shaping.identifier_rules())
    assert good.count() + bad.count() == 4
    got = {r["provider_npi"]: r["reasons"] for r in bad.collect()}
    assert got == {" ": ["npi_missing"], "12ab": ["npi_malformed", "tin_missing"], None: ["npi_missing"]}
