"""Jobs over deliveries: files of unknown layout, files delivered again, and their submission records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.operators import gate
from rosterkit.operators.enrich import request_created
from rosterkit.operators.joins import latest_before
from rosterkit.plans.ingest import write_ingested
from rosterkit.plans.profiles import LAYOUTS, layout_tables, npi_column
from rosterkit.session import fresh_path, read_table, stored
from rosterkit.sources import versions
from rosterkit.sources.ingest import FILE_KEY, UNKNOWN


def unknown_layout_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows of raw files whose layout isn't known, so that no delivered line is lost.

    Files that turn out to use another delimiter are recovered: their rows are appended to their layout under
    ``<target>/loaded``.  The rest goes to ``<target>/unknown``, and ``<target>/outcomes`` counts files and rows.
    """
    target = target or fresh_path(spark, "unknown-layouts")
    found = None
    for source in ("roster_lines", "roster_redeliveries"):
        rows = versions.unknown_rows(read_table(spark, root, source)).select(F.lit(source).alias("source"), "*")
        found = rows if found is None else found.unionByName(rows)
    found = stored(found, "unknown-rows")
    found.where(F.col("layout") == UNKNOWN).write.mode("append").parquet(os.path.join(target, "unknown"))
    write_ingested(found.where(F.col("layout") != UNKNOWN).drop("source"), os.path.join(target, "loaded"))
    found.groupBy("source", *FILE_KEY, "layout").agg(F.count("*").alias("rows")).groupBy("source", "layout").agg(
        F.count("*").alias("files"), F.sum("rows").alias("rows")).write.mode("append").parquet(os.path.join(target, "outcomes"))
    return found


def redelivered_file_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What each new version of a file added and removed, as rows and how often.

    Versions are compared as collections of rows, so another order of lines or columns, another delimiter or quoting
    changes nothing.  ``<target>/current`` holds the newest version of each file, ``<target>/history`` the others.
    """
    target = target or fresh_path(spark, "redelivered")
    lines = read_table(spark, root, "roster_redeliveries")
    known = stored(versions.file_versions(lines), "file-versions")
    rows = stored(versions.parse_any(lines, versions.file_headers(lines)), "version-rows")
    newest = known.where("next_modtime is null").select(*FILE_KEY)
    rows.join(newest, list(FILE_KEY), "left_semi").write.mode("append").parquet(os.path.join(target, "current"))
    rows.join(newest, list(FILE_KEY), "left_anti").write.mode("append").parquet(os.path.join(target, "history"))
    return versions.version_changes(rows, known)


def submission_at_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The submission record in force when each version of a file arrived, and whether the version came with a new one.

    Later records change nothing for versions already delivered.
    """
    files = read_table(spark, root, "roster_redeliveries").select(*FILE_KEY).distinct()
    requests = read_table(spark, root, "redelivery_requests").select("file_path", "request_id", "created_at", "execution_status")
    found = latest_before(files, requests, ["file_path"], "modtime", "created_at", "request_id")
    before = F.lag("request_id").over(Window.partitionBy("file_path").orderBy("modtime"))
    return found.select(*FILE_KEY, "request_id", "created_at", "execution_status",
                        (F.col("modtime") - F.col("created_at")).alias("wait_ms"),
                        (F.col("request_id").isNotNull() & ~F.col("request_id").eqNullSafe(before)).alias("is_new_request"))


def _week(day: Column) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(F.next_day(day, "MON"), 7)


def reconcile(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Submission records without a file and files without a record: kind, partner, week_start, file_name, one row each.

    ``requests`` has file_name, trading_partner_id and request_create_datetime; ``files`` file_name, partner and stamp.
    A record belongs to a file of exactly its name, whatever their partners and weeks.  Files count once per partner and week.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(request_created(F.col("request_create_datetime"))) / 86400).cast("int"))
    records = requests.select("file_name", F.col("trading_partner_id").alias("partner"), _week(day).alias("week_start"))
    found = files.select("file_name", "partner", _week(F.try_to_date(F.substring("stamp", 1, 8), "yyyyMMdd")).alias("week_start")).distinct()
    parts = [rows.join(others.select("file_name"), "file_name", "left_anti").select(F.lit(kind).alias("kind"), "partner", "week_start", "file_name")
             for kind, rows, others in (("record", records, found), ("file", found.where("file_name is not null"), records))]
    return parts[0].unionByName(parts[1])


def request_file_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per partner and week: submission records whose file never came, and delivered files that no record names.

    ``target`` lists these records and files by name.
    """
    target = target or fresh_path(spark, "reconciliation")
    part = F.split("file_path", "/")
    files = read_table(spark, root, "roster_lines").select(*[
        F.nullif(F.try_element_at(part, F.lit(-k)), F.lit("")).alias(name) for k, name in ((1, "file_name"), (2, "stamp"), (3, "partner"))]).distinct()
    for df in layout_tables(spark, root).values():
        files = files.unionByName(df.select(F.col("filename").alias("file_name"), F.col("time_folder").alias("stamp"),
                                            F.col("master_profile").alias("partner")).distinct())
    reconcile(read_table(spark, root, "roster_requests"), files).write.parquet(target)
    return spark.read.parquet(target).groupBy("partner", "week_start").agg(
        F.count_if(F.col("kind") == "record").alias("records_without_file"), F.count_if(F.col("kind") == "file").alias("files_without_record"))


def delivery_gate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every delivery with its verdict: accepted, or held because most of the partner's known providers are missing.

    The rows go to ``<target>/rows/<layout>/verdict=accepted`` and ``verdict=held``, so that later jobs read the
    accepted ones and a truncated roster waits for review.  ``<target>/verdicts`` holds the result itself.
    """
    target = target or fresh_path(spark, "delivery-gate")
    tables = layout_tables(spark, root)
    presence = stored(gate.delivered_npis({name: (df, npi_column(name)) for name, df in tables.items()}), "delivered-npis")
    path = os.path.join(target, "verdicts")
    gate.judge_deliveries(presence).write.parquet(path)
    verdicts = spark.read.parquet(path)
    for layout, df in tables.items():
        found = verdicts.where(F.col("layout") == layout).select(
            F.col("master_profile").alias("sender"), F.col("time_folder").alias("stamp"), "verdict")
        same = (F.col("master_profile") == F.col("sender")) & F.col("time_folder").eqNullSafe(F.col("stamp"))
        df.join(found, same).drop("sender", "stamp").write.partitionBy("verdict").parquet(os.path.join(target, "rows", layout))
    return verdicts


# Reference SQL (DuckDB, tables as views under their names).

_DELIVERED = " UNION ALL ".join(
    f"SELECT '{name}' AS layout, master_profile, time_folder, NULLIF(trim({npi_column(name)}), '') AS npi FROM {name}" for name in LAYOUTS)
_SENDER = "layout, master_profile"

DELIVERY_GATE_SQL = f"""
WITH RECURSIVE presence AS (SELECT DISTINCT * FROM ({_DELIVERED})
), deliveries AS (
    SELECT {_SENDER}, time_folder, count(npi) AS npis, row_number() OVER (PARTITION BY {_SENDER} ORDER BY time_folder NULLS LAST) AS place
    FROM presence GROUP BY {_SENDER}, time_folder
), shared AS (
    SELECT {_SENDER}, a.time_folder AS base, b.time_folder, count(*) AS kept
    FROM presence a JOIN presence b USING ({_SENDER}, npi) WHERE a.time_folder < b.time_folder GROUP BY ALL
), judged AS (
    SELECT {_SENDER}, place, time_folder, npis, NULL::VARCHAR AS base, NULL::BIGINT AS base_npis, NULL::BIGINT AS kept
    FROM deliveries WHERE place = 1
    UNION ALL
    SELECT d.layout, d.master_profile, d.place, d.time_folder, d.npis, n.base, n.base_npis,
           CASE WHEN n.base IS NOT NULL THEN COALESCE(s.kept, 0) END
    FROM (SELECT *, CASE WHEN 2 * kept < base_npis THEN base ELSE time_folder END AS next_base,
                 CASE WHEN 2 * kept < base_npis THEN base_npis ELSE npis END AS next_npis FROM judged) j
    JOIN deliveries d ON d.layout = j.layout AND d.master_profile = j.master_profile AND d.place = j.place + 1
    CROSS JOIN LATERAL (SELECT CASE WHEN d.time_folder IS NOT NULL THEN j.next_base END AS base,
                               CASE WHEN d.time_folder IS NOT NULL THEN j.next_npis END AS base_npis) n
    LEFT JOIN shared s ON s.layout = d.layout AND s.master_profile = d.master_profile AND s.base = n.base AND s.time_folder = d.time_folder
)
SELECT {_SENDER}, time_folder, npis, base AS base_time_folder, base_npis, kept AS kept_npis,
       CASE WHEN time_folder IS NULL OR 2 * kept < base_npis THEN 'held' ELSE 'accepted' END AS verdict
FROM judged
"""

SUBMISSION_AT_DELIVERY_SQL = """
WITH versions AS (SELECT DISTINCT file_path, modtime FROM roster_redeliveries),
found AS (
    SELECT v.file_path, v.modtime, max(row(r.created_at, r.request_id)) AS latest
    FROM versions v LEFT JOIN redelivery_requests r ON r.file_path = v.file_path AND r.created_at <= v.modtime
    GROUP BY ALL
)
SELECT f.file_path, f.modtime, r.request_id, r.created_at, r.execution_status, f.modtime - r.created_at AS wait_ms,
       r.request_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM found e WHERE e.file_path = f.file_path AND e.modtime < f.modtime AND e.latest = f.latest) AS is_new_request
FROM found f LEFT JOIN redelivery_requests r
  ON r.file_path = f.file_path AND row(r.created_at, r.request_id) = f.latest
"""
