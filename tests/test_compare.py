"""Keyed table comparison."""

from __future__ import annotations

import pytest

from rosterkit.operators.compare import RepeatedKeys, TablesDiffer, diff_sparse, diff_summary, diff_tables

SCHEMA = "k string, a string, b int"


def _tables(spark):
    expected = spark.createDataFrame([("1", "x", 1), ("2", "y", None), ("3", "z", 3), (None, "n", 0)], SCHEMA)
    outcome = spark.createDataFrame([("2", "y", None), ("3", "Z", 3), ("4", "w", 4), (None, "n", 0)], SCHEMA)
    return expected, outcome


def test_labels_and_values(spark):
    e, o = _tables(spark)
    got = {r["k"]: (r["diff"], r["Expected_a"], r["Outcome_a"]) for r in diff_tables(e, o, ["k"]).collect()}
    assert got == {"1": ("Absent", "x", None), "2": ("✓", "y", "y"), "3": ("!=", "z", "Z"),
                   "4": ("Unexpected", None, "w"), None: ("✓", "n", "n")}
    assert diff_tables(e, o, ["k"]).columns == ["diff", "k", "Expected_a", "Outcome_a", "Expected_b", "Outcome_b"]


def test_sparse_shows_only_differences(spark):
    e, o = _tables(spark)
    got = {r["k"]: tuple(r)[2:] for r in diff_sparse(e, o, ["k"]).collect()}
    assert got["3"] == ("z", "Z", None, None)
    assert got["2"] == (None, None, None, None)
    assert got["1"] == ("x", None, 1, None)


def test_summary_and_gate(spark):
    e, o = _tables(spark)
    counts = {r["diff"]: r["keys"] for r in diff_summary(e, o, ["k"]).collect()}
    assert counts == {"Absent": 1, "✓": 2, "!=": 1, "Unexpected": 1}
    with pytest.raises(TablesDiffer):
        diff_summary(e, o, ["k"], fail=True)
    assert {r["diff"] for r in diff_summary(e, e, ["k"], fail=True).collect()} == {"✓"}


def test_rejects_different_schemas(spark):
    e, _ = _tables(spark)
    with pytest.raises(ValueError):
        diff_tables(e, e.drop("b"), ["k"])


def test_repeated_keys_are_rejected_when_checked(spark):
    e, o = _tables(spark)
    with pytest.raises(RepeatedKeys):
        diff_tables(e.unionByName(e), o, ["k"], check_keys=True)
    assert diff_tables(e, o, ["k"], check_keys=True).count() == 5
