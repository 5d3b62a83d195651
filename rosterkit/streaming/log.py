"""An append-only log of keyed upserts written by streaming micro-batches.

Batch ``n`` writes the new values of the keys it changed to ``batches/batch=<n>``,
replacing that folder if the batch is replayed after a restart.  The current
table is, per key, the row from the highest batch, the greatest row by
``order`` where rows may arrive late, or the sums of the columns ``totals``.  Nothing is rewritten in place, so a
batch costs only its own rows.

A long-running stream calls :meth:`UpsertLog.compact` now and then: it writes
the current table as ``snapshots/upto=<n>``, and readers then start from the
newest snapshot and only read batches after it.
"""

from __future__ import annotations

import os
import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.session import exists, read_if_written

from rosterkit.operators.ranking import latest_per_key, newest_first


class UpsertLog:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = (),
                 totals: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.totals = list(totals)

    def adding(self, *totals: str) -> UpsertLog:
        """The same log, read as sums of the columns ``totals`` over all batches."""
        return UpsertLog(self.spark, self.path, self.keys, totals=totals)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, "batches", f"batch={batch_id}"))

    def read_all(self) -> DataFrame | None:
        """Every batch's rows with their ``batch`` number."""
        return read_if_written(self.spark, os.path.join(self.path, "batches"))

    def latest_snapshot(self) -> int | None:
        snaps = read_if_written(self.spark, os.path.join(self.path, "snapshots"))
        if snaps is None:
            return None
        found = {int(m.group(1)) for f in snaps.inputFiles() for m in [re.search(r"/upto=([0-9]+)/", f)] if m}
        done = [n for n in found if exists(self.spark, os.path.join(self.path, "snapshots", f"upto={n}", "_SUCCESS"))]
        return max(done, default=None)

    def current(self) -> DataFrame | None:
        """Per key, the sums of ``totals`` or the greatest row by ``order``, then batch (starting from the newest snapshot)."""
        upto = self.latest_snapshot()
        batches = self.read_all()
        if upto is not None:
            base = self.spark.read.parquet(os.path.join(self.path, "snapshots", f"upto={upto}"))
            base = base.withColumn("batch", F.lit(upto))
            if batches is not None:
                base = base.withColumn("batch", F.col("batch").cast(batches.schema["batch"].dataType))
                rows = base.unionByName(batches.where(F.col("batch") > upto))
            else:
                rows = base
        else:
            rows = batches
        if rows is None:
            return None
        if self.totals:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.totals])
        return latest_per_key(rows, self.keys, newest_first([*self.order, "batch"])).drop("batch")

    def batches_since_snapshot(self) -> int:
        """Batches written after the newest snapshot (from the file listing only)."""
        batches = self.read_all()
        if batches is None:
            return 0
        found = {int(m.group(1)) for f in batches.inputFiles() for m in [re.search(r"/batch=([0-9]+)/", f)] if m}
        upto = self.latest_snapshot()
        return len([b for b in found if upto is None or b > upto])

    def compact_if(self, min_batches: int) -> int | None:
        """:meth:`compact` once at least ``min_batches`` batches follow the newest snapshot."""
        return self.compact() if self.batches_since_snapshot() >= min_batches else None

    def compact(self) -> int | None:
        """Write the current table as a snapshot of every batch so far; returns its batch."""
        batches = self.read_all()
        if batches is None:
            return None
        last = batches.agg(F.max("batch")).first()[0]
        if last is None or last == self.latest_snapshot():
            return last
        self.current().write.mode("overwrite").parquet(os.path.join(self.path, "snapshots", f"upto={last}"))
        return int(last)
