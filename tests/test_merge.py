"""Version merge rules: stamps, ties, NULLs, lineage and one-sided rows."""

from __future__ import annotations

import pytest

from rosterkit.operators.merge import merge_versions

SCHEMA = "k string, time_folder string, v string, filename string"


@pytest.mark.parametrize("old,new,newest,present,lineage", [
    (("1", "x"), ("2", "y"), "y", "y", "o ++ n"),
    (("2", "x"), ("2", "y"), "x", "y", "o ++ n"),
    ((None, "x"), ("2", "y"), "x", "y", "o ++ n"),
    (("1", "x"), ("2", None), None, "x", "o ++ n"),
    (("1", "x"), None, "x", "x", "o"),
    (None, ("2", "y"), "y", "y", "n"),
])
def test_rules(spark, old, new, newest, present, lineage):
    o = spark.createDataFrame([("k", old[0], old[1], "o")] if old else [], SCHEMA)
    n = spark.createDataFrame([("k", new[0], new[1], "n")] if new else [], SCHEMA)
    a = merge_versions(o, n, ["k"], {"v": "newest"}).collect()
    b = merge_versions(o, n, ["k"], {"v": "new_if_present"}).collect()
    assert len(a) == 1 and len(b) == 1
    assert a[0]["v"] == newest and b[0]["v"] == present
    assert a[0]["lineage_filename"] == lineage and a[0]["k"] == "k"


def test_null_keys_never_match_and_no_key_is_lost(spark):
    o = spark.createDataFrame([(None, "1", "x", "o"), ("a", "1", "x", "o")], SCHEMA)
    n = spark.createDataFrame([(None, "2", "y", "n"), ("b", "2", "y", "n")], SCHEMA)
    got = merge_versions(o, n, ["k"], {"v": "newest", "time_folder": "newest"}).collect()
    assert sorted((r["k"], r["v"], r["lineage_filename"]) for r in got if r["k"]) == [("a", "x", "o"), ("b", "y", "n")]
    assert sorted(r["lineage_filename"] for r in got if r["k"] is None) == ["n", "o"]


def test_pad_for_columns_one_side_lacks(spark):
    o = spark.createDataFrame([("a", "1", "x", "o")], SCHEMA)
    n = spark.createDataFrame([("b", "2", "y", "n", "net")], SCHEMA + ", network string")
    got = {r["k"]: r["network"] for r in merge_versions(o, n, ["k"], {"network": "new"}, pad={"network": ""}).collect()}
    assert got == {"a": "", "b": "net"}


def test_unique_keys_change_no_row(spark):
    # Made-up rows; the one without a key is equal on both sides and stays once.
    same = (None, "1", "x", "f")
    o = spark.createDataFrame([same, ("a", "1", "x", "o"), ("b", "1", "x", "o")], SCHEMA)
    n = spark.createDataFrame([same, ("a", "2", "y", "n"), ("c", "2", "y", "n")], SCHEMA)
    rules = {"v": "newest", "time_folder": "newest"}
    got = merge_versions(o, n, ["k"], rules, unique_keys=True)
    assert sorted(map(str, got.collect())) == sorted(map(str, merge_versions(o, n, ["k"], rules).collect()))
    assert got.count() == 4
