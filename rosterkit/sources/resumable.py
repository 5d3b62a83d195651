"""Roster ingest that survives being stopped at any point.

Work is cut into batches of files.  A batch's rows are written under their own
``batch_id=<id>`` folder, and only then is a commit record for its files
appended to a commit log.  Readers take rows of committed batches only, so a
batch interrupted before or during its write leaves nothing visible, and a
restart re-ingests exactly the files that have no commit record.

Files are assigned to batches by a hash of (file_path, modtime), so no file
list passes through the driver.  The pending lines are staged once per run,
partitioned by batch, which cuts lineage and lets each batch read only its own
part.
"""

from __future__ import annotations

import os
import re
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.session import read_if_written
from rosterkit.sources.ingest import FILE_KEY, ingest_lines

BatchHook = Callable[[int, str], None]


def committed_files(spark: SparkSession, target: str) -> DataFrame | None:
    """Commit records: file_path, modtime, batch_id."""
    return read_if_written(spark, os.path.join(target, "_commits"))


def read_ingested(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows of files recorded as committed by the batch that wrote them.

    Matching on the file as well as the batch keeps a batch whose commit
    records were only partly written from counting the files it did not
    record; those files are ingested again by the next run.
    """
    data = read_if_written(spark, os.path.join(target, "data"))
    commits = committed_files(spark, target)
    if data is None or commits is None:
        return None
    done = commits.select("batch_id", *FILE_KEY).distinct()
    return data.join(done, ["batch_id", *FILE_KEY], "left_semi").drop("batch_id")


def ingest_resumable(spark: SparkSession, lines: DataFrame, target: str, batches: int = 4,
                     on_batch: BatchHook | None = None) -> DataFrame | None:
    """Ingest ``lines`` into ``target`` batch by batch, skipping committed files.

    ``on_batch(index, stage)`` is called with stage ``"written"`` after a
    batch's rows are written and ``"committed"`` after its commit record; it
    lets callers observe progress (or stop the job).  Returns the committed
    rows read back.
    """
    commits = committed_files(spark, target)
    pending = lines
    if commits is not None:
        pending = lines.join(commits.select(*FILE_KEY), list(FILE_KEY), "left_anti")
    run = uuid.uuid4().hex[:12]
    stage_path = os.path.join(target, "_staging", run)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in FILE_KEY]), F.lit(batches)).cast("int")
    pending.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(stage_path)
    staged = read_if_written(spark, stage_path)
    if staged is None:  # every file is already committed
        return read_ingested(spark, target)
    present = {int(m.group(1)) for f in staged.inputFiles() for m in [re.search(r"/bucket=([0-9]+)/", f)] if m}
    for b in range(batches):
        if b not in present:
            continue
        part = staged.where(F.col("bucket") == b).drop("bucket")
        batch_id = f"{run}-{b}"
        rows = ingest_lines(part)
        rows.write.mode("overwrite").parquet(os.path.join(target, "data", f"batch_id={batch_id}"))
        if on_batch:
            on_batch(b, "written")
        files = part.select(*FILE_KEY).distinct().withColumn("batch_id", F.lit(batch_id))
        files.write.mode("append").parquet(os.path.join(target, "_commits"))
        if on_batch:
            on_batch(b, "committed")
    return read_ingested(spark, target)
