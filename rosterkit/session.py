"""Session-level helpers: tables, and a scratch folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_local_scratch: dict[str, str] = {}  # by application, for local sessions without a shared folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach.  Only a local-mode session without that setting gets a
    local folder, one for the whole application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    app = spark.sparkContext.applicationId
    if app not in _local_scratch:
        _local_scratch[app] = tempfile.mkdtemp(prefix="rosterkit-")
    return _local_scratch[app]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names; a store that can't be read raises."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none was ever written."""
    try:
        return spark.read.parquet(path) if exists(spark, path) else None
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without any finished file
            return None
        raise


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch folder, unique to this call."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch folder and read it back.

    Later steps start from files that survive a lost executor instead of repeating the work.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(scratch_root(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return path
