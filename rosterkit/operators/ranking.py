"""Numbering and newest-row selection within keys, safe for very large keys.

Roster tables hold hot keys: one placeholder NPI can carry a tenth of all rows
or more.  A plain ``row_number()`` window sends every row of a key to one task,
so :func:`number_within` spreads each key over several tasks first:

1. range-partition on (key, order) and write the rows with their partition's
   number: a large key is cut into contiguous slices in consecutive partitions;
2. number rows within (partition, key) with an ordinary window - every window
   group is now at most one slice;
3. add, for a key continuing from earlier partitions, the row count of those
   earlier slices.  Only a partition's first key can continue from before, so
   that offset table has at most one row per partition and is broadcast with
   that bound.

:func:`latest_per_key` keeps one row per key through ``row_number() == 1``,
which Spark plans as a partial group limit before the shuffle, so a hot key is
cut down to one row per map task before it moves.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import stored

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``keys`` value in ``order`` (ties broken arbitrarily).

    ``order`` holds columns or sort expressions such as ``F.col("t").desc_nulls_last()``.
    ``slices`` is the number of range partitions; it defaults to the session's
    shuffle partition count.  With no ``keys`` the whole table is numbered.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    order_cols = [_col(o) for o in order]
    part = "__slice"
    local = "__local"
    # Written once: both uses below must see the same slices, which sampled ranges don't promise.
    ranged = stored(df.repartitionByRange(n, *key_cols, *order_cols)
                    .withColumn(part, F.spark_partition_id()), "slices")
    w_local = Window.partitionBy(part, *keys).orderBy(*order_cols)
    numbered = ranged.withColumn(local, F.row_number().over(w_local))

    # Rows per (slice, key), then rows of the same key in earlier slices.
    counts = numbered.groupBy(part, *keys).agg(F.max(local).alias("__rows"))
    w_prev = (Window.partitionBy(*keys).orderBy(part)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("__offset", F.sum("__rows").over(w_prev))
               .where(F.col("__offset") > 0)
               .select(F.col(part).alias("__o_slice"),
                       *[F.col(k).alias(f"__o_key{i}") for i, k in enumerate(keys)],
                       "__offset"))
    # At most one key per slice continues from an earlier slice: <= n rows.
    cond = [F.col(part) == F.col("__o_slice")] + [
        F.col(k).eqNullSafe(F.col(f"__o_key{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(local) + F.coalesce(F.col("__offset"), F.lit(0))).cast("int").alias(name),
    )


def newest_first(order: Sequence[str]) -> list[Column]:
    """Descending sort on each column with NULL lowest (so NULL sorts last)."""
    return [F.col(c).desc_nulls_last() for c in order]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Keep the first row per ``keys`` value by ``order``; NULL keys group together.

    Planned as a partial group limit, a shuffle on the key and a final limit.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


DELIVERY_ORDER = ("time_folder", "modtime", "filepath", "row_in_file")


def newest_delivery(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Newest row per key by delivery stamp, modification time, path and row, NULL lowest."""
    return latest_per_key(df, keys, newest_first(order))
