"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit.operators.ranking import number_within
from rosterkit.plans import cleaning, merging, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ merging.latest_per_key_v6,
                                 merging.exclude_not_in, merging.union_distinct, cleaning.standardize_dates,
                                 cleaning.validate_npis, profiles.partner_delivery_summary, profiles.key_profile,
                                 profiles.enrich_from_registry])
def test_no_python_and_no_pairwise_joins(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_dedup_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(merging.latest_per_key_v6(spark, sf_tiny))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")
    partial = plan.rfind("Partial")
    assert partial > plan.index("Exchange")


def test_numbering_does_not_depend_on_a_reused_shuffle(spark):
    """One key holds most rows, and a column outside key and order makes the two uses of the slices differ."""
    rows = spark.range(60_000, numPartitions=7).selectExpr(
        "if(id % 10 < 7, 0, id % 100) AS k", "xxhash64(id) AS o", "repeat('x', int(id % 50)) AS extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_within(rows, ["k"], ["o"], "n")
        plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("o")))
        assert numbered.exceptAll(plain).isEmpty() and numbered.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
