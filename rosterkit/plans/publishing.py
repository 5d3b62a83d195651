"""Jobs that publish the member directory and the billing table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.addresses import CLAIM_REMIT
from rosterkit.functions.text import is_blank
from rosterkit.operators import publishing
from rosterkit.operators.addresses import address_candidates, extend_address_master
from rosterkit.plans.entities import layout_addresses
from rosterkit.plans.merging import facility_v5_view
from rosterkit.plans.profiles import layout_tables
from rosterkit.session import fresh_path, read_table

BILLING_COLUMNS = ("entity_type_code", "plt_npi", "tpid", "fk_practice_golden_address_id", "tin", "tin_type", *publishing.REMIT,
                   "fk_claim_remit_golden_address_id", "meta_time_folder", "meta_file_name", "nk_plbt")


def provider_directory(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every current, visible practice location of each professional whose NPI is active in the registry, written to ``target``.

    The day of the newest delivery decides what has ended, so a rerun over the same tables gives the same directory.
    """
    rosters = {version: read_table(spark, root, f"professional_v{version}") for version in (5, 6)}
    stamps = rosters[5].select("time_folder").unionByName(rosters[6].select("time_folder"))
    today = stamps.agg(publishing.delivered_day(F.substring(F.max("time_folder"), 1, 8))).scalar()
    target = target or fresh_path(spark, "provider-directory")
    publishing.directory_entries(rosters, read_table(spark, root, "provider_registry"), today).write.parquet(target)
    return spark.read.parquet(target)


def billing_master(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The published billing table: who bills for which location under which TIN, and where claims are remitted to.

    Under ``target``: ``billing``; ``address_master``, extended by every practice, facility and claim-remit address;
    ``rejected``, the rows without an NPI.
    """
    target = target or fresh_path(spark, "billing-master")
    tables = layout_tables(spark, root)
    found = layout_addresses(tables) | {"claim_remit": address_candidates(tables["professional_v5"], CLAIM_REMIT)}
    master_path = os.path.join(target, "address_master")
    extend_address_master(read_table(spark, root, "address_master"), found).write.parquet(master_path)
    offers = None
    for layout, df in (tables | {"facility_v5": facility_v5_view(tables["facility_v5"])}).items():
        part = publishing.billing_offers(layout, df)
        offers = part if offers is None else offers.unionByName(part)
    lacking = is_blank(F.col("plt_npi"))
    offers.where(lacking).select("layout", "filepath", "modtime", "row_in_file", "plt_npi", F.lit("no NPI").alias("reason")
                                 ).write.parquet(os.path.join(target, "rejected"))
    path = os.path.join(target, "billing")
    publishing.billing_master(offers.where(~lacking), spark.read.parquet(master_path)).select(*BILLING_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names).

def _crosswalk(role: str, line2: str | None = None) -> str:
    parts = (f"{role}_address_line1", line2 or "NULL", f"{role}_city", f"{role}_state", f"{role}_zip_code")
    return "concat_ws('|', " + ", ".join(f"upper(trim(COALESCE({c}, '')))" for c in parts) + ")"


_NEWEST = "time_folder DESC NULLS LAST, modtime DESC NULLS LAST, filepath DESC NULLS LAST, row_in_file DESC NULLS LAST"
_DAY = """CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')
               WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
                    try_strptime(regexp_replace(d, '/([0-9]{2})$', '/20\\1'), '%m/%d/%Y')
               WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d')
               WHEN regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(d, '%d-%m-%Y')
               WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d') END"""
_YES = "COALESCE(lower(trim({})) IN ('y', 'yes', 'true'), false)"
_DIRECTORY_COLUMNS = f"""provider_npi AS npi, {_crosswalk('practice', 'practice_address_line2')} AS cw, master_profile, first_name,
    last_name, specialty, speciality, accepting_new_patients, hide_in_directory, split_part(trim(end_date), ' ', 1) AS d,
    time_folder, modtime, filepath, row_in_file"""

PROVIDER_DIRECTORY_SQL = f"""
WITH stacked AS (
    SELECT 5 AS v, {_DIRECTORY_COLUMNS} FROM professional_v5 WHERE trim(practice_address_line1) <> ''
    UNION ALL SELECT 6, {_DIRECTORY_COLUMNS} FROM professional_v6 WHERE trim(practice_address_line1) <> ''
), today AS (
    SELECT strptime(left(max(time_folder), 8), '%Y%m%d') AS day
    FROM (SELECT time_folder FROM professional_v5 UNION ALL SELECT time_folder FROM professional_v6)
), counting AS (
    SELECT * FROM stacked WHERE npi IN (SELECT npi FROM provider_registry WHERE npi_deactivation_date IS NULL)
    QUALIFY row_number() OVER (PARTITION BY npi, cw, master_profile ORDER BY {_NEWEST}, v DESC) = 1
), visible AS (
    SELECT *, row_number() OVER (PARTITION BY npi, cw ORDER BY {_NEWEST}, v DESC) AS place
    FROM (SELECT *, bool_or({_YES.format('hide_in_directory')}) OVER (PARTITION BY npi, cw) AS hidden FROM counting)
    WHERE NOT hidden AND NOT COALESCE({_DAY} < (SELECT day FROM today), false)
)
SELECT npi, cw AS crosswalk_address, any_value(first_name) FILTER (place = 1) AS first_name,
       any_value(last_name) FILTER (place = 1) AS last_name,
       list_sort(list_distinct(list_filter(flatten(list([trim(specialty), trim(speciality)])), lambda s: s <> ''))) AS specialties,
       bool_or({_YES.format('accepting_new_patients')}) AS accepting_new_patients
FROM visible GROUP BY npi, cw
"""

_PART = r"trim(regexp_replace(regexp_replace(upper({}), '[^\p{{L}}\p{{N}} ]', '', 'g'), ' +', ' ', 'g'))"
_FACILITY_LINE1 = "COALESCE(" + ", ".join(f"CASE WHEN trim({c}) <> '' THEN {c} END" for c in (
    "facility_address_line1", "facility_address_line_1", "facility_address", "facility_address1")) + ")"
_NO_REMIT = ", ".join(f"NULL AS {c}" for c in (*publishing.REMIT, "remit_cw"))
_COMMON = "master_profile AS tpid, time_folder, modtime, filepath, row_in_file, filename"
_PRACTICE_CW = f"CASE WHEN trim(practice_address_line1) <> '' THEN {_crosswalk('practice', 'practice_address_line2')} END AS cw"
_FACILITY_CW = f"CASE WHEN trim(facility_address_line1) <> '' THEN {_crosswalk('facility', 'facility_address_line2')} END AS cw"

BILLING_MASTER_SQL = f"""
WITH stacked AS (
    SELECT '1' AS entity_type_code, provider_npi AS plt_npi, 'provider' AS tin_type, tin AS raw_tin, {_COMMON}, {_PRACTICE_CW},
           {', '.join(publishing.REMIT)},
           CASE WHEN trim(claim_remit_address_line1) <> '' THEN {_crosswalk('claim_remit')} END AS remit_cw FROM professional_v5
    UNION ALL SELECT '1', provider_npi, 'provider', tin, {_COMMON}, {_PRACTICE_CW}, {_NO_REMIT} FROM professional_v6
    UNION ALL SELECT '1', provider_npi, 'practice', practice_tin, {_COMMON}, {_PRACTICE_CW}, {_NO_REMIT} FROM professional_v6
    UNION ALL SELECT '2', practice_npi, 'practice', tin, {_COMMON}, {_FACILITY_CW}, {_NO_REMIT}
              FROM (SELECT * REPLACE ({_FACILITY_LINE1} AS facility_address_line1) FROM facility_v5)
    UNION ALL SELECT '2', practice_npi, 'practice', tin, {_COMMON}, {_FACILITY_CW}, {_NO_REMIT} FROM facility_v6
), golden AS (
    SELECT crosswalk_address AS cw, golden_address_id AS id FROM address_master
    UNION ALL SELECT cw, sha256(concat_ws('|', {', '.join(_PART.format(f"split_part(cw, '|', {i})") for i in range(1, 5))},
                                          left({_PART.format("split_part(cw, '|', 5)")}, 5)))
    FROM (SELECT cw FROM stacked UNION SELECT remit_cw FROM stacked)
    WHERE cw IS NOT NULL AND cw NOT IN (SELECT crosswalk_address FROM address_master)
), keyed AS (
    SELECT s.*, g.id AS place, NULLIF(ltrim(regexp_replace(raw_tin, '[^0-9]', '', 'g'), '0'), '') AS tin
    FROM stacked s LEFT JOIN golden g USING (cw) WHERE trim(plt_npi) <> ''
), newest AS (
    SELECT * FROM keyed WHERE tin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plt_npi, tpid, place, tin ORDER BY {_NEWEST}, tin_type) = 1
), remits AS (
    SELECT * FROM keyed WHERE tin IS NOT NULL AND remit_cw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plt_npi, tpid, place, tin ORDER BY {_NEWEST}) = 1
)
SELECT n.entity_type_code, n.plt_npi, n.tpid, n.place AS fk_practice_golden_address_id, n.tin, n.tin_type,
       {', '.join(f'r.{c}' for c in publishing.REMIT)}, g.id AS fk_claim_remit_golden_address_id,
       n.time_folder AS meta_time_folder, n.filename AS meta_file_name,
       concat(n.plt_npi, '##', COALESCE(n.tpid, ''), '##', COALESCE(n.place, ''), '##', n.tin) AS nk_plbt
FROM newest n LEFT JOIN remits r ON n.plt_npi = r.plt_npi AND n.tpid IS NOT DISTINCT FROM r.tpid
     AND n.place IS NOT DISTINCT FROM r.place AND n.tin = r.tin
LEFT JOIN golden g ON g.cw = r.remit_cw
"""
