"""Numbering within keys (skew-safe) and newest-row selection."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit.operators.ranking import latest_per_key, newest_delivery, number_within


@pytest.mark.parametrize("slices", [1, 3, 8, 17])
def test_number_within_matches_plain_window(spark, slices):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 60)}")
        rows.append((key, rnd.randint(0, 50), rnd.choice([None, "a", "b", "c"]), i))
    df = spark.createDataFrame(rows, "k string, t int, s string, id int")
    order = [F.col("t").asc_nulls_last(), F.col("s").desc_nulls_last(), F.col("id")]
    got = number_within(df, ["k"], order, "n", slices=slices)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_within_whole_table(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919 % 1000).cast("int"))
    got = number_within(df, [], ["v"], "n", slices=5)
    assert got.where(F.col("n") != F.col("v") + 1).count() == 0


def test_newest_delivery_is_idempotent(spark):
    rows = [("a", "20200101T000000000", 5, "p1", 1), ("a", "20200101T000000000", 6, "p0", 1),
            ("a", None, 9, "p9", 9), ("b", "20190101T000000000", 1, "p", 1), (None, "1", 1, "p", 1),
            (None, "2", 1, "p", 1), ("", "3", 1, "p", 1)]
    df = spark.createDataFrame(rows, "k string, time_folder string, modtime long, filepath string, row_in_file int")
    once = newest_delivery(df, ["k"])
    got = sorted(((r["k"], r["modtime"], r["time_folder"]) for r in once.collect()), key=str)
    assert got == sorted([("a", 6, "20200101T000000000"), ("b", 1, "20190101T000000000"), (None, 1, "2"),
                          ("", 1, "3")], key=str)
    twice = newest_delivery(once, ["k"])
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_dedup_is_a_partial_group_limit(spark):
    df = spark.createDataFrame([("a", 1)], "k string, t int")
    plan = latest_per_key(df, ["k"], [F.col("t").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
