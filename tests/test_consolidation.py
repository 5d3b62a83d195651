"""Invariants of the whole consolidation on the odd tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosterkit.plans.consolidation import consolidate


def test_consolidation_invariants(spark, odd, tmp_path):
    out = str(tmp_path / "published")
    report = {r["table"]: r["rows"] for r in consolidate(spark, odd, out, catalog_prefix="odd_").collect()}
    expected = {"roster_errors", "professional_v5_dedup", "professional_v6_dedup", "facility_v5_dedup",
                "facility_v6_dedup", "address_master", "professional_merged", "facility_merged", "providers",
                "billing", "professional_addresses", "unknown_layout", "unsplit_headers"}
    assert set(report) == expected
    for name, rows in report.items():
        assert spark.table(f"odd_{name}").count() == rows
        assert spark.read.parquet(os.path.join(out, name)).count() == rows

    p5 = spark.read.parquet(os.path.join(out, "professional_v5_dedup"))
    key = ["provider_npi", "practice_address_line1", "master_profile", "tin"]
    assert p5.groupBy(*key).count().where("count > 1").count() == 0
    errors = spark.read.parquet(os.path.join(out, "roster_errors"))
    assert errors.where(F.size("reasons") == 0).count() == 0
    assert p5.where(F.col("provider_npi").isNull() | (F.trim("provider_npi") == "")).count() == 0

    providers = spark.read.parquet(os.path.join(out, "providers"))
    assert not os.path.exists(os.path.join(out, "_staged", "providers", "providers"))  # written once, as published
    for merged, npi in (("professional_merged", "provider_npi"), ("facility_merged", "practice_npi")):
        rows = spark.read.parquet(os.path.join(out, merged)).select(F.col(npi).alias("plbt_npi"))
        assert rows.join(providers, "plbt_npi", "left_anti").isEmpty()  # no merged provider is missing

    v6 = spark.read.parquet(os.path.join(odd, "professional_v6.parquet"))
    only_practice = v6.where("trim(coalesce(tin, '')) = '' and trim(practice_tin) <> '' and provider_npi rlike '^[0-9]{10}$'")
    assert not only_practice.isEmpty()
    wrong = errors.where("layout = 'professional_v6'").join(only_practice, ["filepath", "row_in_file"], "left_semi")
    assert wrong.isEmpty()

    master = spark.read.parquet(os.path.join(out, "address_master"))
    assert master.count() == master.select("crosswalk_address").distinct().count()
    original = spark.read.parquet(os.path.join(odd, "address_master.parquet"))
    kept = original.join(master, ["crosswalk_address", "golden_address_id"], "left_anti")
    assert kept.count() == 0  # existing IDs never change

    billing = spark.read.parquet(os.path.join(out, "billing"))
    bkey = ["plt_npi", "tpid", "fk_practice_golden_address_id", "tin"]
    assert billing.groupBy(*bkey).count().where("count > 1").count() == 0
