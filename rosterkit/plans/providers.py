"""Jobs that build the provider table and repair the identifiers in it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.text import is_blank
from rosterkit.operators import providers
from rosterkit.operators.addresses import extend_address_master
from rosterkit.plans.entities import layout_addresses
from rosterkit.plans.merging import facility_v5_view, facility_v6_view, professional_view
from rosterkit.plans.profiles import layout_tables
from rosterkit.session import fresh_path, read_table, stored

VIEWS = {"professional_v5": lambda df: professional_view(df, False), "professional_v6": lambda df: professional_view(df, True),
         "facility_v5": facility_v5_view, "facility_v6": facility_v6_view}
MASTER_COLUMNS = ("provider_category", "plbt_npi", "fk_practice_golden_address_id", "master_profile", "plbt_tin", "nk_plbt",
                  "first_name", "last_name", "dob", "specialty", "facility_name_dba", "practice_address_line1",
                  "practice_address_line2", "practice_city", "practice_state", "practice_zip_code", "end_date", "time_folder")


def provider_offers(tables: dict[str, DataFrame], master: DataFrame, target: str) -> DataFrame:
    """The newest row of each version per provider, location, partner and TIN, from the four layout tables.

    Written under ``target``: ``rejected``, the rows without an NPI; ``report``, how many rows of each layout were read,
    kept, superseded and rejected.
    """
    spark = master.sparkSession
    rows = None
    for layout, df in tables.items():
        part = providers.provider_rows(layout, VIEWS[layout](df))
        rows = part if rows is None else rows.unionByName(part)
    lacking = is_blank(F.col("plbt_npi"))
    rows.where(lacking).select("layout", "filepath", "modtime", "row_in_file", "plbt_npi", F.lit("no NPI").alias("reason")
                               ).write.parquet(os.path.join(target, "rejected"))
    offers = stored(providers.newest_offers(rows.where(~lacking), master), "provider-offers")
    used = None
    for side, version in (("old", 5), ("new", 6)):
        part = offers.groupBy(F.concat("provider_category", F.lit(f"_v{version}")).alias("layout")).agg(
            F.count(side).alias("kept"), (F.sum(f"{side}_rows") - F.count(side)).alias("superseded"))
        used = part if used is None else used.unionByName(part)
    rejected = spark.read.parquet(os.path.join(target, "rejected")).groupBy("layout").agg(F.count("*").alias("rejected"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    report = used.join(rejected, "layout", "full_outer").select("layout", count("kept"), count("superseded"), count("rejected"))
    report.withColumn("read", F.col("kept") + F.col("superseded") + F.col("rejected")).write.parquet(os.path.join(target, "report"))
    return offers


def build_provider_master(tables: dict[str, DataFrame], master: DataFrame, target: str) -> DataFrame:
    """Write one row per provider, location, partner and TIN to ``<target>/providers``, beside what
    :func:`provider_offers` writes, and return them."""
    path = os.path.join(target, "providers")
    providers.merged_providers(provider_offers(tables, master, target)).write.parquet(path)
    return master.sparkSession.read.parquet(path)


def provider_master(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The published provider table: every NPI at every location delivered, from both versions of both rosters."""
    tables = layout_tables(spark, root)
    master = stored(extend_address_master(read_table(spark, root, "address_master"), layout_addresses(tables)), "address-master")
    return build_provider_master(tables, master, target or fresh_path(spark, "provider-master")).select(*MASTER_COLUMNS)


def repair_npis(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace missing, mistyped and placeholder NPIs of professionals by the one the registry confirms for the person.

    Writes the rows to ``<target>/rows`` and their number per roster and status to ``<target>/report``.
    """
    target = target or fresh_path(spark, "repaired-npis")
    rosters = {name: read_table(spark, root, name) for name in ("professional_v5", "professional_v6")}
    path = os.path.join(target, "rows")
    providers.repair_npis(rosters, read_table(spark, root, "provider_registry")).write.parquet(path)
    rows = spark.read.parquet(path)
    rows.groupBy("layout", "npi_status").agg(F.count("*").alias("rows")).write.parquet(os.path.join(target, "report"))
    return rows


# Reference SQL (DuckDB, tables as views under their names).

def _first(*names: str) -> str:
    return "COALESCE(" + ", ".join(f"CASE WHEN trim({n}) <> '' THEN {n} END" for n in names) + ")"


_CROSSWALK = "concat_ws('|', " + ", ".join(f"upper(trim(COALESCE({c}, '')))" for c in ("l1", "l2", "city", "st", "zip")) + ")"
_PART = r"trim(regexp_replace(regexp_replace(upper(COALESCE({}, '')), '[^\p{{L}}\p{{N}} ]', '', 'g'), ' +', ' ', 'g'))"
_NEWEST = "time_folder DESC NULLS LAST, modtime DESC NULLS LAST, filepath DESC NULLS LAST, row_in_file DESC NULLS LAST"
_KEY = "cat, npi, golden, master_profile, tin"


def _side(category: str, version: int) -> str:
    if category == "professional":
        new = version == 6
        return f"""SELECT 'professional' AS cat, {version} AS v, provider_npi AS npi, master_profile,
            {_first('tin', 'practice_tin') if new else 'tin'} AS raw_tin, first_name, last_name,
            {_first('dob', 'birthdate') if new else 'dob'} AS dob, {_first('specialty', 'speciality')} AS specialty, NULL AS name,
            practice_address_line1 AS l1, practice_address_line2 AS l2, practice_city AS city, practice_state AS st,
            practice_zip_code AS zip, end_date, time_folder, modtime, filepath, row_in_file FROM professional_v{version}"""
    old = version == 5
    line1 = _first("facility_address_line1", "facility_address_line_1", "facility_address", "facility_address1")
    return f"""SELECT 'facility', {version}, practice_npi, master_profile, tin, NULL, NULL, NULL, NULL,
        {_first('facility_name_dba', 'facility_name') if old else 'facility_name_dba'}, {line1 if old else 'facility_address_line1'},
        {'facility_address_line2'}, facility_city, facility_state, facility_zip_code, end_date, time_folder, modtime,
        filepath, row_in_file FROM facility_v{version}"""


PROVIDER_MASTER_SQL = f"""
WITH stacked AS ({' UNION ALL '.join(_side(c, v) for c in ('professional', 'facility') for v in (5, 6))}
), keyed AS (
    SELECT *, NULLIF(ltrim(regexp_replace(raw_tin, '[^0-9]', '', 'g'), '0'), '') AS tin,
           CASE WHEN trim(l1) <> '' THEN {_CROSSWALK} END AS cw
    FROM stacked
), new_places AS (
    SELECT cw, sha256(concat_ws('|', {', '.join(_PART.format(f'min({c})') for c in ('l1', 'l2', 'city', 'st'))},
                                left({_PART.format('min(zip)')}, 5))) AS golden
    FROM keyed WHERE cw IS NOT NULL AND cw NOT IN (SELECT crosswalk_address FROM address_master) GROUP BY cw
), placed AS (
    SELECT k.*, COALESCE(m.golden_address_id, n.golden) AS golden FROM keyed k
    LEFT JOIN address_master m ON m.crosswalk_address = k.cw LEFT JOIN new_places n ON n.cw = k.cw
    WHERE trim(npi) <> ''
), newest AS (
    SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY {_KEY}, v ORDER BY {_NEWEST}) = 1
), sides AS (
    SELECT *, count(*) OVER key = 2 AS paired,
           COALESCE(max(CASE WHEN v = 6 THEN time_folder END) OVER key > max(CASE WHEN v = 5 THEN time_folder END) OVER key, false) AS newer
    FROM newest WINDOW key AS (PARTITION BY {_KEY})
), chosen AS (
    SELECT {_KEY}, paired, bool_or(newer) AS newer, any_value(n) FILTER (v = 5) AS o, any_value(n) FILTER (v = 6) AS n
    FROM (SELECT *, sides AS n FROM sides) GROUP BY {_KEY}, paired
)
SELECT cat AS provider_category, npi AS plbt_npi, golden AS fk_practice_golden_address_id, master_profile, tin AS plbt_tin,
       concat(npi, '##', COALESCE(golden, ''), '##', COALESCE(master_profile, ''), '##', COALESCE(tin, '')) AS nk_plbt,
       {', '.join(f"CASE WHEN paired THEN COALESCE(n.{c}, o.{c}) WHEN o IS NULL THEN n.{c} ELSE o.{c} END AS {c}"
                  for c in ('first_name', 'last_name', 'dob', 'specialty'))},
       CASE WHEN newer OR o IS NULL THEN n.name ELSE o.name END AS facility_name_dba,
       {', '.join(f"CASE WHEN newer OR o IS NULL OR (paired AND cat = 'facility') THEN n.{a} ELSE o.{a} END AS {b}"
                  for a, b in zip(('l1', 'l2', 'city', 'st', 'zip', 'end_date'),
                                  ('practice_address_line1', 'practice_address_line2', 'practice_city', 'practice_state',
                                   'practice_zip_code', 'end_date')))},
       CASE WHEN newer OR o IS NULL THEN n.time_folder ELSE o.time_folder END AS time_folder
FROM chosen
"""
