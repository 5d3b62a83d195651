"""Lookups that add columns to roster rows: submission records and the public registry."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.addresses import spread_null_key
from rosterkit.operators.ranking import latest_per_key


def request_created(c: Column) -> Column:
    """Submission time as UTC from ``yyyy-MM-ddTHH:mm:ssZ``, ``yyyy-MM-dd HH:mm:ss`` or
    ``MM/dd/yyyy HH:mm:ss``; other text is NULL."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("MM/dd/yyyy HH:mm:ssX")),
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """The latest submission record per file name (by parsed time, NULL lowest, then request ID)."""
    r = requests.withColumn("request_created", request_created(F.col("request_create_datetime")))
    return latest_per_key(r, ["file_name"], [F.col("request_created").desc_nulls_last(),
                                            F.col("request_id").desc_nulls_last()])


def attach_request_metadata(df: DataFrame, requests: DataFrame, key: str = "filename") -> DataFrame:
    """Each row of ``df`` with its file's latest submission record (NULLs when none).

    Adds request_id, roster_type, roster_format (lower case), execution_status
    and request_created.  The latest records are one row per file.
    """
    latest = latest_requests(requests).select(
        F.col("file_name").alias("__req_file"), "request_id", "roster_type",
        F.lower("roster_format").alias("roster_format"), "execution_status", "request_created")
    return df.join(latest, df[key] == latest["__req_file"], "left").drop("__req_file")


def enrich_from_registry(df: DataFrame, registry: DataFrame, columns: Mapping[str, Column | str],
                         key: str = "provider_npi", registry_key: str = "npi",
                         found: str = "registry_found", spread: tuple[str, ...] = ()) -> DataFrame:
    """Add registry columns (``{output: registry column or expression}``) by NPI, plus a found flag.

    The registry is pruned to the columns asked for.  Rows without a key get
    spread join keys (from ``spread`` columns) so they do not pile onto one task.
    """
    reg = registry.select(F.col(registry_key).alias("__reg_key"),
                          *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()],
                          F.lit(True).alias("__found"))
    spread_cols = [F.col(c) for c in (spread or df.columns)]
    keyed = df.withColumn("__join_key", spread_null_key(F.col(key), *spread_cols))
    joined = keyed.join(reg, keyed["__join_key"] == reg["__reg_key"], "left")
    return joined.withColumn(found, F.coalesce(F.col("__found"), F.lit(False))).drop(
        "__join_key", "__reg_key", "__found")
