"""Profiles and name checks against pandas brute force; file typing against held-out files."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from rosterkit.functions.text import fold_name, fold_name_text
from rosterkit.plans.learned import labelled_files, predict_types, train_type_model
from rosterkit.plans.profiles import LAYOUTS, column_profile, name_mismatches, registry_name_mismatch


def test_column_profile_brute_force(spark, odd):
    got = {(r["layout"], r["column_name"]): (r["total_rows"], r["filled_rows"])
           for r in column_profile(spark, odd).collect()}
    for layout in LAYOUTS:
        pdf = pd.read_parquet(os.path.join(odd, f"{layout}.parquet"))
        for c in pdf.columns:
            col = pdf[c]
            if col.dtype == object:
                filled = int(col.map(lambda v: v is not None and str(v).strip(" ") != "").sum())
            else:
                filled = int(col.notna().sum())
            assert got[(layout, c)] == (len(pdf), filled), (layout, c)


def test_fold_name(spark):
    # Made-up names for the test.
    assert fold_name_text("Nguyễn") == fold_name_text("NGUYEN ") == fold_name_text("nguyen") == "NGUYEN"
    assert fold_name_text(" o'brien  smith ") == "O'BRIEN SMITH"
    df = spark.createDataFrame([("Zoë",), (None,), ("ﬁsher",)], "n string")
    assert [r["f"] for r in df.select(fold_name(F.col("n")).alias("f")).collect()] == ["ZOE", None, "FISHER"]


def test_registry_name_mismatch_brute_force(spark, sf_small):
    got = {(r["npi"], r["roster_last_name"]): (r["registry_last_name"], r["rows"])
           for r in registry_name_mismatch(spark, sf_small).collect()}
    p5 = pd.read_parquet(os.path.join(sf_small, "professional_v5.parquet"))
    reg = pd.read_parquet(os.path.join(sf_small, "provider_registry.parquet"))
    reg = reg[reg["provider_last_name"].notna()].set_index("npi")["provider_last_name"].to_dict()
    pairs = p5[p5["provider_npi"].notna() & p5["last_name"].notna()].groupby(["provider_npi", "last_name"]).size()
    want = {}
    for (npi, name), n in pairs.items():
        if npi in reg and fold_name_text(name) != fold_name_text(reg[npi]):
            want[(npi, name)] = (reg[npi], int(n))
    assert got == want


def test_name_mismatches_on_built_rows(spark):
    # Made-up providers for the test.
    roster = spark.createDataFrame([("1", "Nguyễn"), ("1", "Nguyen"), ("2", "Smith"), ("2", "Smith"),
                                    ("3", "Lee"), (None, "Lee"), ("4", None)],
                                   "provider_npi string, last_name string")
    registry = spark.createDataFrame([("1", "NGUYEN"), ("2", "SMYTHE"), ("3", None), ("4", "X")],
                                     "npi string, provider_last_name string")
    got = sorted(tuple(r) for r in name_mismatches(roster, registry).collect())
    assert got == [("2", "Smith", "SMYTHE", 2)]


def test_file_type_model_on_held_out_files(spark, sf_small):
    root = os.path.join(os.path.dirname(sf_small), "sf0.1")
    files = labelled_files(spark.read.parquet(f"{root}/roster_lines.parquet"),
                           spark.read.parquet(f"{root}/roster_requests.parquet"))
    known = files.where(F.col("roster_type").isNotNull())
    train, test = known.randomSplit([0.6, 0.4], seed=17)
    model = train_type_model(train)
    scored = predict_types(model, test).collect()
    assert scored, "no held-out files"
    right = sum(r["predicted_type"] == r["roster_type"] for r in scored)
    assert right / len(scored) >= 0.8
