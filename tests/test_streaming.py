"""Streaming jobs give the batch result whatever the batch boundaries, also across a restart."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from rosterkit.streaming.log import UpsertLog


def _write_chunks(folder: str, table: pa.Table, chunks: list[list[int]], start: int = 0) -> None:
    """Write row subsets as numbered Parquet files, each a little newer than the last."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks, start=start):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_log_snapshots(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path / "log"), ["k"])
    schema = "k string, v int"
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    assert log.compact() == 1
    log.write_batch(spark.createDataFrame([("b", 3), (None, 4)], schema), 2)
    got = sorted((tuple(r) for r in log.current().select("k", "v").collect()), key=str)
    assert got == sorted([("a", 2), ("b", 3), (None, 4)], key=str)
    assert log.compact() == 2
    assert sorted((tuple(r) for r in log.current().select("k", "v").collect()), key=str) == got
