"""Deduplication and version merges of the roster layouts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.addresses import FACILITY, PRACTICE, crosswalk_key
from rosterkit.functions.text import first_non_blank
from rosterkit.operators.joins import exclude_existing as anti_join, exclude_not_in as not_in, unmatched_rows
from rosterkit.operators.merge import merge_versions
from rosterkit.operators.ranking import newest_delivery
from rosterkit.plans.cleaning import FACILITY_SYNONYMS
from rosterkit.session import fresh_path, read_table
from rosterkit.sinks.files import write_parquet

log = logging.getLogger(__name__)

PROFESSIONAL_V5_KEY = ("provider_npi", "practice_address_line1", "master_profile", "tin")
FACILITY_KEY = ("practice_npi", "fk_facility_crosswalk_address", "master_profile", "tin")
PROFESSIONAL_KEY = ("provider_npi", "fk_practice_crosswalk_address", "master_profile")


def dedup_professional_v5(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest v5 row per provider, address, partner and TIN, written and read back."""
    p5 = read_table(spark, root, "professional_v5")
    kept = newest_delivery(p5, PROFESSIONAL_V5_KEY)
    out = out or fresh_path(spark, "professional_v5_dedup")
    write_parquet(kept, out)
    back = spark.read.parquet(out)
    log.info("dedup professional_v5: %d rows in, %d rows out", p5.count(), back.count())
    return back


def latest_per_key_v6(spark: SparkSession, root: str) -> DataFrame:
    """Newest v6 professional row per provider and partner."""
    return newest_delivery(read_table(spark, root, "professional_v6"), ["provider_npi", "master_profile"])


def facility_v5_view(f5: DataFrame) -> DataFrame:
    """v5 facilities with line 1 folded from its four spellings, the name falling back to
    ``facility_name``, and the crosswalk key."""
    line1 = first_non_blank(*[F.col(c) for c in ["facility_address_line1", *FACILITY_SYNONYMS["facility_address_line1"]]])
    name = first_non_blank(F.col("facility_name_dba"), F.col("facility_name"))
    out = f5.withColumns({"facility_address_line1": line1, "facility_name_dba": name})
    return out.withColumn("fk_facility_crosswalk_address", crosswalk_key(*FACILITY.parts()))


def facility_v6_view(f6: DataFrame) -> DataFrame:
    return f6.withColumn("fk_facility_crosswalk_address", crosswalk_key(*FACILITY.parts()))


FACILITY_RULES = {
    "time_folder": "newest", "facility_name_dba": "newest", "facility_type": "newest",
    "accreditation_status": "newest", "start_date": "newest",
    "facility_address_line1": "new", "facility_city": "new", "facility_state": "new",
    "facility_zip_code": "new", "end_date": "new", "network": "new",
}


def _facility_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    f5 = newest_delivery(facility_v5_view(read_table(spark, root, "facility_v5")), FACILITY_KEY)
    f6 = newest_delivery(facility_v6_view(read_table(spark, root, "facility_v6")), FACILITY_KEY)
    return f5, f6


def merge_facility_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full merge of deduplicated v5 and v6 facilities, written and read back."""
    f5, f6 = _facility_sides(spark, root)
    merged = merge_versions(f5, f6, FACILITY_KEY, FACILITY_RULES, pad={"network": ""})
    out = out or fresh_path(spark, "facility_merged")
    write_parquet(merged, out)
    return spark.read.parquet(out)


def merge_facility_matched(spark: SparkSession, root: str) -> DataFrame:
    """Inner merge: one row per facility key present in both versions."""
    f5, f6 = _facility_sides(spark, root)
    return merge_versions(f5, f6, FACILITY_KEY, FACILITY_RULES, matched_only=True, distinct=False)


def unmatched_facility_rows(spark: SparkSession, root: str) -> DataFrame:
    """Facility rows of either version (not deduplicated) without a partner on the key."""
    cols = [*FACILITY_KEY, "filename", "row_in_file"]
    f5 = facility_v5_view(read_table(spark, root, "facility_v5")).select(*cols)
    f6 = facility_v6_view(read_table(spark, root, "facility_v6")).select(*cols)
    return unmatched_rows(f5, f6, FACILITY_KEY).select("side", *cols)


PROFESSIONAL_RULES = {
    "tin": "newest", "first_name": "new_if_present", "middle_name": "new_if_present",
    "last_name": "new_if_present", "dob": "new_if_present", "ssn": "new_if_present",
    "specialty": "new_if_present", "end_date": "newest", "employed": "newest",
    "hide_in_directory": "newest", "time_folder": "newest",
}


def professional_view(df: DataFrame, v6: bool) -> DataFrame:
    """Professionals with the practice crosswalk key and folded specialty (and, for v6, dob and TIN)."""
    derived = {"specialty": first_non_blank(F.col("specialty"), F.col("speciality")),
               "fk_practice_crosswalk_address": crosswalk_key(*PRACTICE.parts())}
    if v6:
        derived["dob"] = first_non_blank(F.col("dob"), F.col("birthdate"))
        derived["tin"] = first_non_blank(F.col("tin"), F.col("practice_tin"))
    return df.withColumns(derived)


def merge_professional_with_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge v5 and v6 professionals with per-column survivorship, written and read back."""
    p5 = newest_delivery(professional_view(read_table(spark, root, "professional_v5"), False), PROFESSIONAL_KEY)
    p6 = newest_delivery(professional_view(read_table(spark, root, "professional_v6"), True), PROFESSIONAL_KEY)
    merged = merge_versions(p5, p6, PROFESSIONAL_KEY, PROFESSIONAL_RULES)
    out = out or fresh_path(spark, "professional_merged")
    write_parquet(merged, out)
    return spark.read.parquet(out)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (NPI, partner, TIN) triples across both professional versions."""
    cols = ["provider_npi", "master_profile", "tin"]
    p5 = read_table(spark, root, "professional_v5").select(*cols)
    p6 = read_table(spark, root, "professional_v6").select(*cols)
    return p5.unionByName(p6).distinct()


def exclude_not_in(spark: SparkSession, root: str) -> DataFrame:
    """v6 rows whose NPI is NOT IN the registry (SQL three-valued logic)."""
    p6 = read_table(spark, root, "professional_v6").select("filepath", "row_in_file", "provider_npi")
    return not_in(p6, read_table(spark, root, "provider_registry"), "provider_npi", "npi")


def exclude_existing(spark: SparkSession, root: str) -> DataFrame:
    """v6 rows whose NPI is not yet published (plain anti join)."""
    p6 = read_table(spark, root, "professional_v6").select("filepath", "row_in_file", "provider_npi")
    return anti_join(p6, read_table(spark, root, "current_providers"), "provider_npi", "plt_npi")


# Reference SQL (DuckDB, tables as views under their names).

_NEWEST = "time_folder DESC NULLS LAST, modtime DESC NULLS LAST, filepath DESC NULLS LAST, row_in_file DESC NULLS LAST"

NEWEST_V5_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_npi, practice_address_line1, master_profile, tin
                                 ORDER BY {_NEWEST}) AS rn
    FROM professional_v5) WHERE rn = 1
"""

NEWEST_V6_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_npi, master_profile ORDER BY {_NEWEST}) AS rn
    FROM professional_v6) WHERE rn = 1
"""

_CW = ("upper(trim(coalesce({a}, ''))) || '|' || upper(trim(coalesce({b}, ''))) || '|' || "
       "upper(trim(coalesce({c}, ''))) || '|' || upper(trim(coalesce({d}, ''))) || '|' || "
       "upper(trim(coalesce({e}, '')))")

_FACILITY_SIDES = f"""
WITH v5 AS (
    SELECT * REPLACE (
        COALESCE(CASE WHEN TRIM(facility_address_line1) <> '' THEN facility_address_line1 END,
                 CASE WHEN TRIM(facility_address_line_1) <> '' THEN facility_address_line_1 END,
                 CASE WHEN TRIM(facility_address) <> '' THEN facility_address END,
                 CASE WHEN TRIM(facility_address1) <> '' THEN facility_address1 END) AS facility_address_line1,
        COALESCE(CASE WHEN TRIM(facility_name_dba) <> '' THEN facility_name_dba END,
                 CASE WHEN TRIM(facility_name) <> '' THEN facility_name END) AS facility_name_dba)
    FROM facility_v5
), v5k AS (
    SELECT *, {_CW.format(a='facility_address_line1', b='facility_address_line2', c='facility_city',
                          d='facility_state', e='facility_zip_code')} AS cw FROM v5
), v6k AS (
    SELECT *, {_CW.format(a='facility_address_line1', b='facility_address_line2', c='facility_city',
                          d='facility_state', e='facility_zip_code')} AS cw FROM facility_v6
), v5d AS (
    SELECT *, 1 AS po FROM (SELECT *, row_number() OVER (PARTITION BY practice_npi, cw, master_profile, tin
                                                        ORDER BY {_NEWEST}) AS rn FROM v5k) WHERE rn = 1
), v6d AS (
    SELECT *, 1 AS pn FROM (SELECT *, row_number() OVER (PARTITION BY practice_npi, cw, master_profile, tin
                                                        ORDER BY {_NEWEST}) AS rn FROM v6k) WHERE rn = 1
)
"""

_FACILITY_MERGED_COLUMNS = """
    CASE WHEN po = 1 AND pn = 1 THEN a.filename || ' ++ ' || b.filename WHEN po = 1 THEN a.filename
         ELSE b.filename END AS lineage_filename,
    CASE WHEN po = 1 THEN a.practice_npi ELSE b.practice_npi END AS practice_npi,
    CASE WHEN po = 1 THEN a.cw ELSE b.cw END AS fk_facility_crosswalk_address,
    CASE WHEN po = 1 THEN a.master_profile ELSE b.master_profile END AS master_profile,
    CASE WHEN po = 1 THEN a.tin ELSE b.tin END AS tin,
    CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.time_folder ELSE a.time_folder END)
         WHEN po = 1 THEN a.time_folder ELSE b.time_folder END AS time_folder,
    CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.facility_name_dba
                                           ELSE a.facility_name_dba END)
         WHEN po = 1 THEN a.facility_name_dba ELSE b.facility_name_dba END AS facility_name_dba,
    CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.facility_type
                                           ELSE a.facility_type END)
         WHEN po = 1 THEN a.facility_type ELSE b.facility_type END AS facility_type,
    CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.accreditation_status
                                           ELSE a.accreditation_status END)
         WHEN po = 1 THEN a.accreditation_status ELSE b.accreditation_status END AS accreditation_status,
    CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.start_date ELSE a.start_date END)
         WHEN po = 1 THEN a.start_date ELSE b.start_date END AS start_date,
    CASE WHEN pn = 1 THEN b.facility_address_line1 ELSE a.facility_address_line1 END AS facility_address_line1,
    CASE WHEN pn = 1 THEN b.facility_city ELSE a.facility_city END AS facility_city,
    CASE WHEN pn = 1 THEN b.facility_state ELSE a.facility_state END AS facility_state,
    CASE WHEN pn = 1 THEN b.facility_zip_code ELSE a.facility_zip_code END AS facility_zip_code,
    CASE WHEN pn = 1 THEN b.end_date ELSE a.end_date END AS end_date,
    CASE WHEN pn = 1 THEN b.network ELSE '' END AS network
"""

_FACILITY_JOIN = ("a.practice_npi = b.practice_npi AND a.cw = b.cw AND a.master_profile = b.master_profile "
                  "AND a.tin = b.tin")

FACILITY_MERGED_SQL = _FACILITY_SIDES + f"""
SELECT DISTINCT {_FACILITY_MERGED_COLUMNS}
FROM v5d a FULL OUTER JOIN v6d b ON {_FACILITY_JOIN}
"""

FACILITY_MATCHED_SQL = _FACILITY_SIDES + f"""
SELECT {_FACILITY_MERGED_COLUMNS}
FROM v5d a JOIN v6d b ON {_FACILITY_JOIN}
"""

FACILITY_UNMATCHED_SQL = _FACILITY_SIDES + f"""
SELECT 'old' AS side, practice_npi, cw AS fk_facility_crosswalk_address, master_profile, tin, filename, row_in_file
FROM v5k a WHERE NOT EXISTS (SELECT 1 FROM v6k b WHERE {_FACILITY_JOIN})
UNION ALL
SELECT 'new', practice_npi, cw, master_profile, tin, filename, row_in_file
FROM v6k b WHERE NOT EXISTS (SELECT 1 FROM v5k a WHERE {_FACILITY_JOIN})
"""

_PRO_SIDES = f"""
WITH v5 AS (
    SELECT *, COALESCE(CASE WHEN TRIM(specialty) <> '' THEN specialty END,
                       CASE WHEN TRIM(speciality) <> '' THEN speciality END) AS spec,
           dob AS dob_d, tin AS tin_d,
           {_CW.format(a='practice_address_line1', b='practice_address_line2', c='practice_city',
                       d='practice_state', e='practice_zip_code')} AS cw
    FROM professional_v5
), v6 AS (
    SELECT *, COALESCE(CASE WHEN TRIM(specialty) <> '' THEN specialty END,
                       CASE WHEN TRIM(speciality) <> '' THEN speciality END) AS spec,
           COALESCE(CASE WHEN TRIM(dob) <> '' THEN dob END, CASE WHEN TRIM(birthdate) <> '' THEN birthdate END) AS dob_d,
           COALESCE(CASE WHEN TRIM(tin) <> '' THEN tin END, CASE WHEN TRIM(practice_tin) <> '' THEN practice_tin END)
               AS tin_d,
           {_CW.format(a='practice_address_line1', b='practice_address_line2', c='practice_city',
                       d='practice_state', e='practice_zip_code')} AS cw
    FROM professional_v6
), v5d AS (
    SELECT *, 1 AS po FROM (SELECT *, row_number() OVER (PARTITION BY provider_npi, cw, master_profile
                                                        ORDER BY {_NEWEST}) AS rn FROM v5) WHERE rn = 1
), v6d AS (
    SELECT *, 1 AS pn FROM (SELECT *, row_number() OVER (PARTITION BY provider_npi, cw, master_profile
                                                        ORDER BY {_NEWEST}) AS rn FROM v6) WHERE rn = 1
)
"""


def _newest(col: str, alias: str) -> str:
    return (f"CASE WHEN po = 1 AND pn = 1 THEN (CASE WHEN b.time_folder > a.time_folder THEN b.{col} ELSE a.{col} END) "
            f"WHEN po = 1 THEN a.{col} ELSE b.{col} END AS {alias}")


def _present(col: str, alias: str) -> str:
    return f"CASE WHEN po = 1 AND pn = 1 THEN COALESCE(b.{col}, a.{col}) WHEN po = 1 THEN a.{col} ELSE b.{col} END AS {alias}"


PROFESSIONAL_MERGED_SQL = _PRO_SIDES + f"""
SELECT DISTINCT
    CASE WHEN po = 1 AND pn = 1 THEN a.filename || ' ++ ' || b.filename WHEN po = 1 THEN a.filename
         ELSE b.filename END AS lineage_filename,
    CASE WHEN po = 1 THEN a.provider_npi ELSE b.provider_npi END AS provider_npi,
    CASE WHEN po = 1 THEN a.cw ELSE b.cw END AS fk_practice_crosswalk_address,
    CASE WHEN po = 1 THEN a.master_profile ELSE b.master_profile END AS master_profile,
    {_newest('tin_d', 'tin')},
    {_present('first_name', 'first_name')}, {_present('middle_name', 'middle_name')},
    {_present('last_name', 'last_name')}, {_present('dob_d', 'dob')}, {_present('ssn', 'ssn')},
    {_present('spec', 'specialty')},
    {_newest('end_date', 'end_date')}, {_newest('employed', 'employed')},
    {_newest('hide_in_directory', 'hide_in_directory')}, {_newest('time_folder', 'time_folder')}
FROM v5d a FULL OUTER JOIN v6d b
  ON a.provider_npi = b.provider_npi AND a.cw = b.cw AND a.master_profile = b.master_profile
"""

NPI_TRIPLES_SQL = """
SELECT DISTINCT provider_npi, master_profile, tin FROM (
    SELECT provider_npi, master_profile, tin FROM professional_v5
    UNION ALL SELECT provider_npi, master_profile, tin FROM professional_v6)
"""

V6_NOT_IN_REGISTRY_SQL = """
SELECT filepath, row_in_file, provider_npi FROM professional_v6
WHERE provider_npi NOT IN (SELECT npi FROM provider_registry)
"""

V6_NOT_PUBLISHED_SQL = """
SELECT filepath, row_in_file, provider_npi FROM professional_v6 p
WHERE NOT EXISTS (SELECT 1 FROM current_providers c WHERE c.plt_npi = p.provider_npi)
"""
