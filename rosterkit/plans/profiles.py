"""Profiles and delivery reports over the loaded roster tables, plus the
submission-record and public-registry lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.text import fold_name, is_blank
from rosterkit.operators import profile as prof
from rosterkit.operators.enrich import attach_request_metadata as attach_requests
from rosterkit.operators.enrich import enrich_from_registry as add_registry
from rosterkit.operators.enrich import latest_requests
from rosterkit.operators.sketches import approx_distinct_per_group, heavy_hitters
from rosterkit.session import read_table
from rosterkit.sources.files import lookup_table

LAYOUTS = ("professional_v5", "professional_v6", "facility_v5", "facility_v6")


def layout_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four loaded layout tables by name."""
    return {name: read_table(spark, root, name) for name in LAYOUTS}


def npi_column(layout: str) -> str:
    """The NPI a layout is keyed by: the provider's for professionals, the practice's for facilities."""
    return "provider_npi" if layout.startswith("professional") else "practice_npi"


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dedup-key profile of the v5 professional roster (with and without TIN)."""
    p5 = read_table(spark, root, "professional_v5")
    return prof.key_profile(p5, ["provider_npi", "practice_address_line1", "master_profile"], "tin")


# The census divisions of the United States and their states.
CENSUS_DIVISIONS = {
    "New England": "CT MA ME NH RI VT",
    "Middle Atlantic": "NJ NY PA",
    "East North Central": "IL IN MI OH WI",
    "West North Central": "IA KS MN MO ND NE SD",
    "South Atlantic": "DC DE FL GA MD NC SC VA WV",
    "East South Central": "AL KY MS TN",
    "West South Central": "AR LA OK TX",
    "Mountain": "AZ CO ID MT NM NV UT WY",
    "Pacific": "AK CA HI OR WA",
}
STATE_DIVISIONS = [(state, division) for division, states in CENSUS_DIVISIONS.items() for state in states.split()]


def providers_by_census_division(spark: SparkSession, root: str) -> DataFrame:
    """How far each partner's professional network reaches: roster rows and distinct NPIs per census division.

    Practice states outside the list, or missing, count under a NULL division.
    """
    rows = None
    for name in ("professional_v5", "professional_v6"):
        df = read_table(spark, root, name).select("master_profile", F.nullif(F.trim("provider_npi"), F.lit("")).alias("npi"),
                                                  F.upper(F.trim("practice_state")).alias("state"))
        rows = df if rows is None else rows.unionByName(df)
    divisions = lookup_table(spark, STATE_DIVISIONS, "state string, division string")
    return (rows.join(F.broadcast(divisions), "state", "left").groupBy("division", "master_profile")
            .agg(F.count(F.lit(1)).alias("roster_rows"), F.countDistinct("npi").alias("providers")))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per layout and column: total rows and filled rows."""
    return prof.column_profile(layout_tables(spark, root))


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files that reached the loader more than 30 days after their stamp."""
    stacked = prof.stack_layouts(layout_tables(spark, root), {
        "filepath": "filepath", "time_folder": "time_folder", "modtime": "modtime"})
    return prof.late_deliveries(stacked, 30).select("layout", "filepath", "time_folder", "modtime", "lateness_days")


def partner_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per layout, partner and stamp: files, rows, distinct NPIs and rows lacking an NPI."""
    stacked = prof.stack_layouts(layout_tables(spark, root), {
        "master_profile": "master_profile", "time_folder": "time_folder", "filepath": "filepath",
        "npi": lambda layout: F.col(npi_column(layout))})
    return prof.partner_delivery_summary(stacked)


def duplicate_file_loads(spark: SparkSession, root: str) -> DataFrame:
    """Files whose rows were loaded more than once."""
    stacked = prof.stack_layouts(layout_tables(spark, root), {
        "filepath": "filepath", "modtime": "modtime", "row_in_file": "row_in_file"})
    return prof.duplicate_file_loads(stacked).select("layout", "filepath", "modtime", "rows", "distinct_rows")


def attach_request_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each v6 roster row with its file's latest submission record."""
    p6 = read_table(spark, root, "professional_v6").select("filename", "filepath", "row_in_file")
    out = attach_requests(p6, read_table(spark, root, "roster_requests"))
    return out.select("filename", "filepath", "row_in_file", "request_id", "roster_type", "roster_format",
                      "execution_status", "request_created")


def files_without_successful_request(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files whose latest submission did not succeed or is missing."""
    stacked = prof.stack_layouts(layout_tables(spark, root), {"filename": "filename"})
    files = stacked.groupBy("layout", "filename").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    latest = latest_requests(read_table(spark, root, "roster_requests")).select(
        "file_name", F.col("execution_status").alias("latest_status"))
    joined = files.join(latest, files["filename"] == latest["file_name"], "left")
    return joined.where(~F.col("latest_status").eqNullSafe(F.lit("Succeeded"))).select(
        "layout", "filename", "rows", "latest_status")


def registry_fields() -> dict:
    """Registry columns added to roster rows: output name to registry column or expression."""
    return {
        "registry_entity_type_code": "entity_type_code",
        "registry_last_name": "provider_last_name",
        "registry_first_name": "provider_first_name",
        "registry_taxonomy_code_1": "healthcare_provider_taxonomy_code_1",
        "registry_enumeration_date": F.try_to_date(F.col("provider_enumeration_date"), "M/d/yyyy"),
        "registry_deactivated": F.col("npi_deactivation_date").isNotNull(),
    }


def enrich_from_registry(spark: SparkSession, root: str) -> DataFrame:
    """v5 roster rows with public-registry fields by NPI and a found flag."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "provider_npi")
    fields = registry_fields()
    out = add_registry(p5, read_table(spark, root, "provider_registry"), fields, spread=("filepath", "row_in_file"))
    return out.select("filepath", "row_in_file", "provider_npi", "registry_found", *fields)


def name_mismatches(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (NPI, last name) roster pairs whose folded name differs from the registry's.

    Rows are first reduced to distinct pairs with their counts, so the Python
    name folding sees each pair once.
    """
    pairs = (roster.where(F.col("provider_npi").isNotNull() & F.col("last_name").isNotNull())
             .groupBy("provider_npi", "last_name").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    reg = registry.where(F.col("provider_last_name").isNotNull()).select(
        F.col("npi"), F.col("provider_last_name").alias("registry_last_name"))
    joined = pairs.join(reg, pairs["provider_npi"] == reg["npi"], "inner")
    differs = fold_name(F.col("last_name")) != fold_name(F.col("registry_last_name"))
    return joined.where(differs).select("npi", F.col("last_name").alias("roster_last_name"),
                                        "registry_last_name", "rows")


def registry_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Roster NPIs whose last name differs from the registry's after folding case, accents and spaces."""
    return name_mismatches(read_table(spark, root, "professional_v5"), read_table(spark, root, "provider_registry"))


def approx_distinct_npis_per_partner(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-blank provider NPIs per partner (HyperLogLog++, 1% standard error)."""
    p5 = read_table(spark, root, "professional_v5")
    npi = F.col("provider_npi")
    return approx_distinct_per_group(p5, "master_profile", F.when(~is_blank(npi), npi), 0.01, "npi_estimate")


def approx_top_npis(spark: SparkSession, root: str) -> DataFrame:
    """NPIs holding at least 1% of the v5 rows, with estimated row counts."""
    return heavy_hitters(read_table(spark, root, "professional_v5"), "provider_npi", 0.01,
                         value_name="npi", count_name="est_rows")


# Reference SQL (DuckDB, tables as views under their names).

_STACKED = """
WITH stacked AS (
    SELECT 'professional_v5' AS layout, filepath, modtime, time_folder, master_profile, filename, row_in_file,
           provider_npi AS npi FROM professional_v5
    UNION ALL SELECT 'professional_v6', filepath, modtime, time_folder, master_profile, filename, row_in_file,
           provider_npi FROM professional_v6
    UNION ALL SELECT 'facility_v5', filepath, modtime, time_folder, master_profile, filename, row_in_file,
           practice_npi FROM facility_v5
    UNION ALL SELECT 'facility_v6', filepath, modtime, time_folder, master_profile, filename, row_in_file,
           practice_npi FROM facility_v6
)
"""

DEDUP_KEY_PROFILE_SQL = """
WITH full_key AS (
    SELECT provider_npi, practice_address_line1, master_profile, tin, COUNT(*) AS n
    FROM professional_v5 GROUP BY ALL
), short_key AS (
    SELECT provider_npi, practice_address_line1, master_profile, COUNT(*) AS v, SUM(n) AS n
    FROM full_key GROUP BY ALL
)
SELECT CAST(SUM(n) AS BIGINT) AS total_rows, CAST(SUM(v) AS BIGINT) AS keys_with_tin,
       COUNT(*) AS keys_without_tin, CAST(SUM(v) - COUNT(*) AS BIGINT) AS surplus_tins,
       COUNT_IF(v >= 2) AS conflicting_keys
FROM short_key
"""

LATE_FILES_SQL = _STACKED + """
, files AS (SELECT DISTINCT layout, filepath, time_folder, modtime FROM stacked)
, late AS (
    SELECT *, CAST(floor((modtime - epoch_ms(CAST(try_strptime(substr(time_folder, 1, 8), '%Y%m%d') AS TIMESTAMP)))
                         / 86400000.0) AS INTEGER) AS lateness_days
    FROM files
)
SELECT layout, filepath, time_folder, modtime, lateness_days FROM late WHERE lateness_days > 30
"""

PARTNER_DELIVERIES_SQL = _STACKED + """
SELECT layout, master_profile, time_folder,
       COUNT(DISTINCT filepath) AS file_count, COUNT(*) AS row_count,
       COUNT(DISTINCT CASE WHEN TRIM(npi) <> '' THEN npi END) AS distinct_npis,
       COUNT_IF(npi IS NULL OR TRIM(npi) = '') AS blank_npi_rows
FROM stacked GROUP BY layout, master_profile, time_folder
"""

REPEATED_FILE_LOADS_SQL = _STACKED + """
SELECT layout, filepath, modtime, COUNT(*) AS "rows", COUNT(DISTINCT row_in_file) AS distinct_rows
FROM stacked GROUP BY layout, filepath, modtime
HAVING COUNT(*) > COUNT(DISTINCT row_in_file)
"""

_LATEST_REQUESTS = """
, requests AS (
    SELECT *, COALESCE(try_strptime(request_create_datetime, '%Y-%m-%dT%H:%M:%SZ'),
                       try_strptime(request_create_datetime, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(request_create_datetime, '%m/%d/%Y %H:%M:%S')) AS request_created
    FROM roster_requests
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name
                                     ORDER BY request_created DESC NULLS LAST, request_id DESC NULLS LAST) AS rn
        FROM requests) WHERE rn = 1
)
"""

REQUEST_METADATA_SQL = "WITH unused AS (SELECT 1)" + _LATEST_REQUESTS + """
SELECT p.filename, p.filepath, p.row_in_file, l.request_id, l.roster_type, lower(l.roster_format) AS roster_format,
       l.execution_status, l.request_created
FROM professional_v6 p LEFT JOIN latest l ON p.filename = l.file_name
"""

UNSUCCESSFUL_FILES_SQL = _STACKED + _LATEST_REQUESTS + """
, files AS (SELECT layout, filename, COUNT(*) AS "rows" FROM stacked GROUP BY layout, filename)
SELECT f.layout, f.filename, f."rows", l.execution_status AS latest_status
FROM files f LEFT JOIN latest l ON f.filename = l.file_name
WHERE l.execution_status IS DISTINCT FROM 'Succeeded'
"""

REGISTRY_ENRICHED_SQL = """
SELECT p.filepath, p.row_in_file, p.provider_npi, r.npi IS NOT NULL AS registry_found,
       r.entity_type_code AS registry_entity_type_code, r.provider_last_name AS registry_last_name,
       r.provider_first_name AS registry_first_name, r.healthcare_provider_taxonomy_code_1 AS registry_taxonomy_code_1,
       CAST(try_strptime(r.provider_enumeration_date, '%m/%d/%Y') AS DATE) AS registry_enumeration_date,
       CASE WHEN r.npi IS NOT NULL THEN r.npi_deactivation_date IS NOT NULL END AS registry_deactivated
FROM professional_v5 p LEFT JOIN provider_registry r ON p.provider_npi = r.npi
"""

PROVIDERS_BY_DIVISION_SQL = f"""
WITH divisions (state, division) AS (VALUES {", ".join(map(str, STATE_DIVISIONS))}),
rows AS (
    SELECT master_profile, provider_npi, practice_state FROM professional_v5
    UNION ALL SELECT master_profile, provider_npi, practice_state FROM professional_v6
)
SELECT division, master_profile, COUNT(*) AS roster_rows, COUNT(DISTINCT NULLIF(TRIM(provider_npi), '')) AS providers
FROM rows LEFT JOIN divisions ON state = UPPER(TRIM(practice_state))
GROUP BY division, master_profile
"""
