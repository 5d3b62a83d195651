"""Tables laid out so that a lookup by either of two columns opens few files.

Rows are cut into slabs of equal size along the first column, and every slab into files of equal size along the
second.  A value of the first column then lies in the files of one slab, a value of the second in one file of each slab;
only a value that fills much of the table needs more.  Beside the files stands a small table with the least and
greatest value of each file, which tells a lookup what to open.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.ranking import number_within
from rosterkit.session import stored

FILES = 64


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and an order-free checksum of all rows."""
    code = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(code)).first())


def write_clustered(df: DataFrame, path: str, columns: tuple[str, str], files: int = FILES) -> None:
    """Write ``df`` under ``path`` as at most ``files`` Parquet files of nearly equal row counts.

    Raises if the written rows aren't those of ``df``.  Larger tables want more files.
    """
    first, second = columns
    side = math.isqrt(files)
    total = df.count()
    numbered = number_within(df, [], [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first()], "__n")
    slabs = stored(numbered.withColumn("__slab", F.floor((F.col("__n") - 1) * side / F.lit(max(1, total))).cast("int")).drop("__n"), "slabs")
    sizes = slabs.groupBy("__slab").agg(F.count("*").alias("__size"))  # one row for each slab
    placed = number_within(slabs, ["__slab"], [F.col(second).asc_nulls_first(), F.col(first).asc_nulls_first()], "__n").join(
        F.broadcast(sizes), "__slab")
    parts = files // side
    file = F.col("__slab") * parts + F.floor((F.col("__n") - 1) * parts / F.col("__size")).cast("int")
    data = os.path.join(path, "data")
    (placed.withColumn("__file", file).repartitionById(side * parts, F.col("__file")).sortWithinPartitions(first, second)
     .select(*df.columns).write.option(f"parquet.bloom.filter.enabled#{first}", "true").parquet(data))
    written = df.sparkSession.read.parquet(data)
    if _fingerprint(written) != _fingerprint(df):
        raise RuntimeError(f"the rows under {data} differ from the source's")
    bounds = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("greatest", F.max))]
    (written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *bounds)
     .coalesce(1).write.parquet(os.path.join(path, "files")))


def clustered_lookup(spark: SparkSession, path: str, column: str, value: str) -> DataFrame:
    """All rows whose ``column`` equals ``value``; opens only the files that may hold it."""
    files = spark.read.parquet(os.path.join(path, "files"))
    names = [r["file"] for r in files.where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"greatest_{column}"))).select("file").collect()]
    data = os.path.join(path, "data")
    schema = spark.read.parquet(data).schema
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(data, n) for n in names]).where(F.col(column) == value)


def lookup_costs(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """For every value of each column: lookup_column, value, the rows that a lookup returns and the files that it opens."""
    written = spark.read.parquet(os.path.join(path, "data"))
    files = spark.read.parquet(os.path.join(path, "files")).collect()  # a few dozen
    found = None
    for column in columns:
        counts = written.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        bounds = [(f[f"least_{column}"], f[f"greatest_{column}"]) for f in files if f[f"least_{column}"] is not None]
        ranges = F.array(*[F.struct(F.lit(a).alias("least"), F.lit(b).alias("greatest")) for a, b in bounds])
        opened = F.size(F.filter(ranges, lambda f: (f["least"] <= F.col("value")) & (f["greatest"] >= F.col("value"))))
        part = counts.select(F.lit(column).alias("lookup_column"), "value", "rows", opened.alias("files_read"))
        found = part if found is None else found.unionByName(part)
    return found
