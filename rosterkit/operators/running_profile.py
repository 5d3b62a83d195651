"""Column profiles that grow with each delivered file and never read an older one again.

A file's profile says, for every column, how many rows have a value of each length, with a sketch of the distinct
values.  Profiles of any number of files add up: row counts and length quantiles are exact, distinct values
come from merged HyperLogLog sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.session import read_if_written

FILE = ("filepath", "modtime")
SKETCH_BITS = 14  # a standard error of less than 1%, in at most 16 kB
PART_ROWS = 10_000  # a longer file is profiled in parts of so many rows, which add up like files


def file_profiles(layout: str, rows: DataFrame) -> DataFrame:
    """The profile of each file in ``rows``: per partner and column the rows of each value length, and a sketch of the values.

    ``length`` is NULL for values that are NULL or blank.  The sketch stands in a row of its own, without length and
    with 0 rows.  Rows equal in file and row_in_file count once.  A file's rows meet in one partition (those of a long
    file in one for each part), so nothing but the rows themselves is shuffled.
    """
    part = [*FILE, "__part"]
    values = [F.col(f"`{c}`").cast("string") for c in rows.columns]
    filled = {c: F.when(F.trim(v) != "", v) for c, v in zip(rows.columns, values)}
    rows = (rows.withColumn("__part", F.floor(F.col("row_in_file") / PART_ROWS)).repartition(*part)
            .dropDuplicates([*part, "row_in_file"]))
    name = lambda c: F.lit(c).alias("column_name")
    lengths = rows.select(*part, "master_profile", F.inline(F.array(
        *[F.struct(name(c), F.length(v).alias("length")) for c, v in filled.items()])))
    lengths = lengths.groupBy(*part, "master_profile", "column_name", "length").agg(F.count("*").alias("rows"))
    sketches = rows.groupBy(*part, "master_profile").agg(
        *[F.hll_sketch_agg(v, SKETCH_BITS).alias(f"__sketch{i}") for i, v in enumerate(filled.values())])
    sketches = sketches.select(*part, "master_profile", F.inline(F.array(
        *[F.struct(name(c), F.col(f"__sketch{i}").alias("sketch")) for i, c in enumerate(filled)])))
    return (lengths.withColumn("sketch", F.lit(None).cast("binary"))
            .unionByName(sketches.withColumn("length", F.lit(None).cast("int")).withColumn("rows", F.lit(0).cast("long")))
            .select(F.lit(layout).alias("layout"), *FILE, "master_profile", "column_name", "length", "rows", "sketch"))


def add_files(spark: SparkSession, layout: str, rows: DataFrame, target: str) -> None:
    """Add the profiles of those files in ``rows`` that the profile table ``target`` doesn't have yet."""
    known = read_if_written(spark, target)
    if known is not None:
        rows = rows.join(known.where(F.col("layout") == layout).select(*FILE).distinct(), list(FILE), "left_anti")
    file_profiles(layout, rows).write.mode("append").parquet(target)


def current_profile(profiles: DataFrame) -> DataFrame:
    """One row per layout, partner and column over all files: rows, filled rows, distinct values, median and 95th percentile length."""
    group = ["layout", "master_profile", "column_name"]
    sketch = F.when(F.count("sketch") > 0, F.hll_union_agg("sketch"))
    lengths = profiles.groupBy(*group, "length").agg(F.sum("rows").alias("rows"), sketch.alias("sketch"))
    filled = F.when(F.col("length").isNotNull(), F.col("rows"))
    upto = F.sum(filled).over(Window.partitionBy(*group).orderBy(F.col("length").asc_nulls_first()))
    every = F.sum(filled).over(Window.partitionBy(*group))
    reached = lambda share: F.min(F.when(F.col("upto") >= share * F.col("every"), F.col("length"))).cast("int")
    return lengths.withColumn("upto", upto).withColumn("every", every).groupBy(*group).agg(
        F.sum("rows").alias("total_rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_values"), reached(0.5).alias("median_length"), reached(0.95).alias("p95_length"))
