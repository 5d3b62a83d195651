"""Recognized columns, column rules, running profiles, clustered tables and the comparison of large tables."""

import datetime
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from rosterkit.operators import recognition, running_profile
from rosterkit.operators.compare import diff_mostly_equal, diff_tables
from rosterkit.operators.recognition import best_assignment
from rosterkit.operators.running_profile import add_files, current_profile, file_profiles
from rosterkit.plans.deliveries import reconcile
from rosterkit.sinks.clustered import clustered_lookup, lookup_costs, write_clustered


def test_assignment_equals_the_best_of_all():
    rng = np.random.default_rng(1)
    for rows, columns in ((1, 3), (3, 3), (5, 3), (3, 5)):
        scores = rng.normal(size=(rows, columns))
        found = best_assignment(scores)
        used = [c for c in found if c >= 0]
        assert len(used) == len(set(used))
        ways = itertools.product(range(-1, columns), repeat=rows)
        best = max(sum(scores[i, c] for i, c in enumerate(w) if c >= 0) for w in ways
                   if len({c for c in w if c >= 0}) == sum(c >= 0 for c in w))
        assert abs(sum(scores[i, c] for i, c in enumerate(found) if c >= 0) - best) < 1e-9


def test_equal_values_are_taken_apart_once(spark, monkeypatch):
    names = spark.createDataFrame([("Ann Lee",)] * 3 + [("Bo",), (None,)], "first string")
    cities = spark.createDataFrame([("Bo",)] * 2, "city string")
    plans = []
    monkeypatch.setattr(recognition, "stored", lambda df, label: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    scores = {(r.kind, r.mark): r.scores for r in recognition.mark_scores({"name": [names], "city": [cities]}).collect()}
    assert plans and "Aggregate [target" in plans[0].split("Generate", 1)[1]
    # "Bo" is one of the 4 name words by weight and both city words.
    want = [math.log((share / 0.625 + 0.01) / 1.01) for share in (0.25, 1.0)]
    assert all(abs(a - b) < 1e-9 for a, b in zip(scores["word", "BO"], want))
    assert set(scores) == {("word", "ANN"), ("word", "LEE"), ("word", "BO"), ("shape", "AAA AAA"), ("shape", "AA")}


def test_profile_is_the_same_whether_files_come_together_or_one_by_one(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/facility_v6.parquet")
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    add_files(spark, "f", rows, together)
    half = F.pmod(F.hash("filepath"), F.lit(2)) == 0
    for part in (rows.where(half), rows.where(~half), rows):  # the last brings nothing new
        add_files(spark, "f", part, single)
    profiles = [sorted(map(str, current_profile(spark.read.parquet(p)).collect())) for p in (together, single)]
    assert profiles[0] == profiles[1]
    plain = rows.dropDuplicates(["filepath", "modtime", "row_in_file"]).where("trim(facility_city) <> ''").groupBy("master_profile").agg(
        F.count("*").alias("n"), F.countDistinct("facility_city").alias("kinds"))
    own = current_profile(spark.read.parquet(single)).where("column_name = 'facility_city' and filled_rows > 0")
    both = own.join(plain, "master_profile", "full_outer").collect()
    assert both and all(r.filled_rows == r.n and abs(r.distinct_values - r.kinds) <= 0.05 * r.kinds for r in both)


def test_profiling_shuffles_rows_only(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a.csv", 1, i % 90, "TP1", "x" * (i % 90 % 4)) for i in range(100)] + [("b.csv", 2, 1, "TP1", None)],
                                 "filepath string, modtime long, row_in_file int, master_profile string, city string")
    profiles = file_profiles("f", rows)
    exchanges = [line for line in profiles._jdf.queryExecution().executedPlan().toString().splitlines() if " Exchange " in line]
    assert exchanges and not any("column_name" in line or "length" in line for line in exchanges)
    found = []
    for size in (10_000, 7):  # the second makes 13 parts of the first file
        monkeypatch.setattr(running_profile, "PART_ROWS", size)
        add_files(spark, "f", rows, str(tmp_path / str(size)))
        found.append(sorted(map(tuple, current_profile(spark.read.parquet(str(tmp_path / str(size)))).collect())))
    assert found[0] == found[1]
    city = next(r for r in found[0] if r[2] == "city")
    assert city[3:5] == (91, 67) and round(city[5]) == 3 and city[6:] == (2, 3)


def test_lookups_in_a_clustered_table_open_few_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [(f"{rng.randrange(800):04d}" if i % 10 else "9999", rng.choice([None, "", *map(str, range(300))]), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "npi string, zip string, i int")
    path = str(tmp_path / "table")
    write_clustered(df, path, ("npi", "zip"))
    sizes = [r["rows"] for r in spark.read.parquet(f"{path}/files").collect()]
    assert sum(sizes) == len(rows) and len(sizes) <= 64 and max(sizes) <= 2 * -(-len(rows) // 64)
    costs = lookup_costs(spark, path, ("npi", "zip")).collect()
    assert {(r.lookup_column, r.value): r.rows for r in costs} == {
        (name, v): sum(r[k] == v for r in rows) for k, name in enumerate(("npi", "zip")) for v in {r[k] for r in rows} - {None}}
    assert all(r.files_read <= 24 + 64 * r.rows / len(rows) for r in costs)
    for column, value in (("npi", "9999"), ("zip", "17"), ("zip", "none")):
        got = clustered_lookup(spark, path, column, value).collect()
        assert sorted(r.i for r in got) == [r[2] for r in rows if r[column == "zip"] == value]


def test_comparing_by_groups_equals_the_plain_comparison(spark):
    rng = random.Random(3)
    old = [(i, None if i % 7 == 0 else i % 5, f"t{i}") for i in range(400)] + [(None, 1, "x")]
    new = [(k, v, t + "!" if rng.random() < 0.02 else t) for k, v, t in old if rng.random() > 0.02] + [(900, 1, None)]
    tables = [spark.createDataFrame(rows, "k int, v int, t string") for rows in (old, new)]
    want = sorted(map(str, diff_tables(*tables, ["k"]).collect()))
    assert sorted(map(str, diff_mostly_equal(*tables, ["k"], groups=32).collect())) == want
    assert diff_mostly_equal(tables[0], tables[0], ["k"]).where("diff <> '✓'").isEmpty()


def test_records_and_files_are_matched_by_name(spark):
    requests = [("a.csv", "TP1", "2020-01-08T10:00:00Z"), ("gone.csv", "TP1", "2020-01-05 23:59:59"),
                ("gone.csv", "TP1", "01/06/2020 00:00:00"), ("gone2.csv", "TP2", "soon")]
    files = [("a.csv", "TP9", "20200101T000000000"), ("b.csv", "TP1", "20200108T000000000"), ("b.csv", "TP1", "20200106T1"),
             ("c.csv", None, None), (None, "TP1", "20200101")]
    got = reconcile(spark.createDataFrame(requests, "file_name string, trading_partner_id string, request_create_datetime string"),
                    spark.createDataFrame(files, "file_name string, partner string, stamp string"))
    day = lambda d: datetime.date.fromisoformat(d)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("record", "TP1", day("2019-12-30"), "gone.csv"), ("record", "TP1", day("2020-01-06"), "gone.csv"),
        ("record", "TP2", None, "gone2.csv"), ("file", "TP1", day("2020-01-06"), "b.csv"), ("file", None, None, "c.csv")], key=str)
