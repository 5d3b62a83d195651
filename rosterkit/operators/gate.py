"""Deliveries judged by how many of a partner's known providers they still hold."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.text import is_blank
from rosterkit.session import stored

# Python workers receive this module's functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENDER = ("layout", "master_profile")
VERDICTS = """layout string, master_profile string, time_folder string, npis long, base_time_folder string, base_npis long,
              kept_npis long, verdict string"""


def delivered_npis(layouts: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per layout, partner and NPI the sorted stamps of the deliveries that hold it, from (rows, NPI column) per layout.

    Rows with a blank NPI form a group of their own, with NULL as ``npi``, so that no delivery is overlooked.
    """
    rows = None
    for layout, (df, npi) in layouts.items():
        name = F.when(~is_blank(F.col(npi)), F.trim(npi))
        part = df.select(F.lit(layout).alias("layout"), "master_profile", "time_folder", name.alias("npi"))
        rows = part if rows is None else rows.unionByName(part)
    undated = F.max(F.col("time_folder").isNull()).alias("undated")
    return rows.groupBy(*SENDER, "npi").agg(F.array_sort(F.collect_set("time_folder")).alias("stamps"), undated)


def judge_deliveries(presence: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """One row per delivery: held if it has less than ``least_kept`` of the NPIs of the last accepted one before it.

    Which delivery that is depends on the verdicts before.  Any delivery can only be compared with its direct
    predecessor, or with one whose direct successor was held against it.  So one count over neighbours finds
    all deliveries that can ever matter later on, and a second one compares those with everything that came after them.
    Both counts are over NPIs; only the counts, a few per delivery, meet in one task per partner and layout.
    """
    named = F.col("npi").isNotNull()
    following = F.transform("stamps", lambda s, i: F.struct(s.alias("base"), F.get("stamps", i + 1).alias("time_folder")))
    steps = stored(presence.select(*SENDER, "npi", F.inline(following)).groupBy(*SENDER, "base", "time_folder").agg(
        F.count_if(named).alias("npis")), "delivery-steps")
    sizes = steps.groupBy(*SENDER, F.col("base").alias("time_folder")).agg(F.sum("npis").alias("npis"))
    order = Window.partitionBy(*SENDER).orderBy("time_folder")
    deliveries = sizes.withColumn("next", F.lead("time_folder").over(order))
    neighbours = deliveries.select(*SENDER, F.col("time_folder").alias("base"), F.col("npis").alias("base_npis"), "next").join(
        steps.select(*SENDER, "base", F.col("time_folder").alias("next"), F.col("npis").alias("kept")), [*SENDER, "base", "next"], "left")
    neighbours = stored(neighbours.where("next is not null").withColumn("kept", F.coalesce("kept", F.lit(0))), "delivery-neighbours")
    dropped = neighbours.where(F.col("kept") < least_kept * F.col("base_npis")).select(*SENDER, "base")
    later = presence.where(named).select(*SENDER, "stamps", F.explode("stamps").alias("base")).join(dropped, [*SENDER, "base"]).select(
        *SENDER, "base", F.explode(F.filter("stamps", lambda s: s > F.col("base"))).alias("time_folder"))
    kept = later.groupBy(*SENDER, "base", "time_folder").agg(F.count("*").alias("kept")).unionByName(
        neighbours.select(*SENDER, "base", F.col("next").alias("time_folder"), "kept")).distinct()
    shared = kept.groupBy(*SENDER, "time_folder").agg(F.map_from_entries(F.collect_list(F.struct("base", "kept"))).alias("kept"))

    def judge(sent: pd.DataFrame) -> pd.DataFrame:
        """Walk through one partner's deliveries in order."""
        found, base, base_npis = [], None, None
        for d in sent.sort_values("time_folder").itertuples():
            common = None if base is None else int(dict(d.kept or {}).get(base, 0))
            held = base is not None and common < least_kept * base_npis
            found.append((d.layout, d.master_profile, d.time_folder, d.npis, base, base_npis, common, "held" if held else "accepted"))
            if not held:
                base, base_npis = d.time_folder, d.npis
        columns = ["layout", "master_profile", "time_folder", "npis", "base_time_folder", "base_npis", "kept_npis", "verdict"]
        return pd.DataFrame(found, columns=columns).astype({"base_npis": "Int64", "kept_npis": "Int64"})

    judged = sizes.join(shared, [*SENDER, "time_folder"], "left").groupBy(*SENDER).applyInPandas(judge, VERDICTS)
    nothing = {c: F.lit(None) for c in ("time_folder", "base_time_folder", "base_npis", "kept_npis")}
    undated = presence.where("undated").groupBy(*SENDER).agg(F.count_if(named).alias("npis")).withColumns(
        nothing | {"verdict": F.lit("held")})
    return judged.unionByName(undated.select(*[F.col(c).cast(judged.schema[c].dataType) for c in judged.columns]))
