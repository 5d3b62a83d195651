"""Provider history across deliveries and TIN conflicts per provider.

``provider_history`` keeps, for each provider and partner, the stretches of
deliveries in which the tracked attributes stayed the same.  Rows are first
reduced to the newest row per provider, partner and delivery stamp (a partial
group limit), so the per-provider window that finds the changes sees at most
one row per delivery, however many rows a provider holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions.addresses import PRACTICE, crosswalk_key
from rosterkit.functions.identifiers import tin_key
from rosterkit.functions.text import first_non_blank
from rosterkit.operators.profile import stack_layouts
from rosterkit.operators.ranking import latest_per_key, newest_first
from rosterkit.plans.profiles import layout_tables, npi_column
from rosterkit.session import read_table

HISTORY_KEY = ("provider_npi", "master_profile")
TRACKED = ("specialty", "fk_practice_crosswalk_address", "tin_key", "end_date")


def professional_facts(p5: DataFrame, p6: DataFrame) -> DataFrame:
    """Both professional versions with the tracked attributes derived the same way.

    Rows whose NPI is NULL or blank belong to no known provider and are left out.
    """
    def facts(df: DataFrame, tin_cols: list[str]) -> DataFrame:
        return df.select(
            "provider_npi", "master_profile", "time_folder", "modtime", "filepath", "row_in_file",
            first_non_blank(F.col("specialty"), F.col("speciality")).alias("specialty"),
            crosswalk_key(*PRACTICE.parts()).alias("fk_practice_crosswalk_address"),
            tin_key(first_non_blank(*[F.col(c) for c in tin_cols])).alias("tin_key"),
            "end_date")
    both = facts(p5, ["tin"]).unionByName(facts(p6, ["tin", "practice_tin"]))
    return both.where(F.trim("provider_npi") != "")


def attribute_history(facts: DataFrame) -> DataFrame:
    """Stretches of unchanged tracked attributes per provider and partner.

    Rows without a delivery stamp cannot be placed in time and are left out.
    ``valid_to`` is the stamp of the next stretch, NULL for the current one.
    """
    dated = facts.where(F.col("time_folder").isNotNull())
    per_delivery = latest_per_key(dated, [*HISTORY_KEY, "time_folder"],
                                  newest_first(["modtime", "filepath", "row_in_file"]))
    w = Window.partitionBy(*HISTORY_KEY).orderBy("time_folder")
    state = F.struct(*[F.col(c) for c in TRACKED])
    marked = per_delivery.withColumn("__state", state).withColumn(
        "__changed", F.coalesce(~F.lag("__state").over(w).eqNullSafe(F.col("__state")), F.lit(True)).cast("int"))
    marked = marked.withColumn("__stretch", F.sum("__changed").over(w))
    stretches = marked.groupBy(*HISTORY_KEY, "__stretch").agg(
        F.first("__state").alias("__state"), F.min("time_folder").alias("valid_from"),
        F.count(F.lit(1)).cast("long").alias("deliveries"))
    w2 = Window.partitionBy(*HISTORY_KEY).orderBy("__stretch")
    return stretches.select(
        *HISTORY_KEY, *[F.col(f"__state.{c}").alias(c) for c in TRACKED], "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"), "deliveries")


def provider_history(spark: SparkSession, root: str) -> DataFrame:
    """Attribute history of every professional provider and partner across v5 and v6 deliveries."""
    facts = professional_facts(read_table(spark, root, "professional_v5"), read_table(spark, root, "professional_v6"))
    return attribute_history(facts)


def tin_conflicts_by_npi(spark: SparkSession, root: str) -> DataFrame:
    """NPIs with more than one TIN key in one partner's deliveries, one row per key."""
    facts = professional_facts(read_table(spark, root, "professional_v5"), read_table(spark, root, "professional_v6"))
    keyed = facts.where(F.col("tin_key").isNotNull())
    per_tin = keyed.groupBy(*HISTORY_KEY, "tin_key").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.min("time_folder").alias("first_time_folder"),
        F.max("time_folder").alias("last_time_folder"))
    counts = per_tin.groupBy(*HISTORY_KEY).agg(F.count(F.lit(1)).cast("long").alias("tin_keys")).where(
        F.col("tin_keys") > 1)
    return per_tin.join(counts, list(HISTORY_KEY)).select(
        F.col("provider_npi").alias("npi"), "master_profile", "tin_key", "rows", "first_time_folder",
        "last_time_folder", "tin_keys")


# Reference SQL (DuckDB, tables as views under their names).

_FACTS = r"""
WITH facts AS (
    SELECT provider_npi, master_profile, time_folder, modtime, filepath, row_in_file,
        COALESCE(CASE WHEN TRIM(specialty) <> '' THEN specialty END,
                 CASE WHEN TRIM(speciality) <> '' THEN speciality END) AS specialty,
        upper(trim(coalesce(practice_address_line1, ''))) || '|' || upper(trim(coalesce(practice_address_line2, '')))
          || '|' || upper(trim(coalesce(practice_city, ''))) || '|' || upper(trim(coalesce(practice_state, '')))
          || '|' || upper(trim(coalesce(practice_zip_code, ''))) AS fk_practice_crosswalk_address,
        NULLIF(regexp_replace(regexp_replace(CASE WHEN TRIM(tin) <> '' THEN tin END, '[^0-9]', '', 'g'), '^0+', ''), '')
          AS tin_key,
        end_date
    FROM professional_v5
    WHERE TRIM(provider_npi) <> ''
    UNION ALL
    SELECT provider_npi, master_profile, time_folder, modtime, filepath, row_in_file,
        COALESCE(CASE WHEN TRIM(specialty) <> '' THEN specialty END,
                 CASE WHEN TRIM(speciality) <> '' THEN speciality END),
        upper(trim(coalesce(practice_address_line1, ''))) || '|' || upper(trim(coalesce(practice_address_line2, '')))
          || '|' || upper(trim(coalesce(practice_city, ''))) || '|' || upper(trim(coalesce(practice_state, '')))
          || '|' || upper(trim(coalesce(practice_zip_code, ''))),
        NULLIF(regexp_replace(regexp_replace(COALESCE(CASE WHEN TRIM(tin) <> '' THEN tin END,
                                                      CASE WHEN TRIM(practice_tin) <> '' THEN practice_tin END),
                                             '[^0-9]', '', 'g'), '^0+', ''), ''),
        end_date
    FROM professional_v6
    WHERE TRIM(provider_npi) <> ''
)
"""

PROVIDER_HISTORY_SQL = _FACTS + """
, per_delivery AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_npi, master_profile, time_folder
            ORDER BY modtime DESC NULLS LAST, filepath DESC NULLS LAST, row_in_file DESC NULLS LAST) AS rn
        FROM facts WHERE time_folder IS NOT NULL) WHERE rn = 1
), marked AS (
    SELECT *, CASE WHEN (lag(specialty) OVER w IS NOT DISTINCT FROM specialty)
                    AND (lag(fk_practice_crosswalk_address) OVER w IS NOT DISTINCT FROM fk_practice_crosswalk_address)
                    AND (lag(tin_key) OVER w IS NOT DISTINCT FROM tin_key)
                    AND (lag(end_date) OVER w IS NOT DISTINCT FROM end_date)
                    AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS changed
    FROM per_delivery WINDOW w AS (PARTITION BY provider_npi, master_profile ORDER BY time_folder)
), numbered AS (
    SELECT *, SUM(changed) OVER (PARTITION BY provider_npi, master_profile ORDER BY time_folder) AS stretch
    FROM marked
), stretches AS (
    SELECT provider_npi, master_profile, stretch, first(specialty) AS specialty,
           first(fk_practice_crosswalk_address) AS fk_practice_crosswalk_address, first(tin_key) AS tin_key,
           first(end_date) AS end_date, MIN(time_folder) AS valid_from, COUNT(*) AS deliveries
    FROM numbered GROUP BY provider_npi, master_profile, stretch
)
SELECT provider_npi, master_profile, specialty, fk_practice_crosswalk_address, tin_key, end_date, valid_from,
       lead(valid_from) OVER (PARTITION BY provider_npi, master_profile ORDER BY stretch) AS valid_to, deliveries
FROM stretches
"""

TIN_CONFLICTS_SQL = _FACTS + """
, per_tin AS (
    SELECT provider_npi, master_profile, tin_key, COUNT(*) AS "rows", MIN(time_folder) AS first_time_folder,
           MAX(time_folder) AS last_time_folder
    FROM facts WHERE provider_npi IS NOT NULL AND tin_key IS NOT NULL
    GROUP BY provider_npi, master_profile, tin_key
), counts AS (
    SELECT provider_npi, master_profile, COUNT(*) AS tin_keys FROM per_tin
    GROUP BY provider_npi, master_profile HAVING COUNT(*) > 1
)
SELECT p.provider_npi AS npi, p.master_profile, p.tin_key, p."rows", p.first_time_folder, p.last_time_folder,
       c.tin_keys
FROM per_tin p JOIN counts c
  ON p.provider_npi = c.provider_npi AND p.master_profile IS NOT DISTINCT FROM c.master_profile
"""


def dropped_from_latest(facts: DataFrame) -> DataFrame:
    """NPIs a partner sent in earlier deliveries but left out of its latest one.

    A partner's roster is a full list, so an NPI missing from the newest
    delivery is an implied termination.  ``deliveries_missed`` counts the
    partner's deliveries after the last one holding the NPI.  Stamps are ranked
    per partner (one row per delivery), so no NPI is paired with stamps.
    """
    dated = facts.where(F.col("time_folder").isNotNull() & (F.trim(F.col("provider_npi")) != ""))
    stamps = dated.select("master_profile", "time_folder").distinct()
    ranked = stamps.withColumn("__pos", F.dense_rank().over(Window.partitionBy("master_profile").orderBy("time_folder")))
    latest = ranked.groupBy("master_profile").agg(F.max("__pos").alias("__last_pos"),
                                                  F.max("time_folder").alias("latest_time_folder"))
    seen = dated.groupBy("master_profile", "provider_npi").agg(F.max("time_folder").alias("last_seen_time_folder"))
    pos = ranked.select("master_profile", F.col("time_folder").alias("last_seen_time_folder"), "__pos")
    joined = seen.join(latest, "master_profile").join(pos, ["master_profile", "last_seen_time_folder"])
    return joined.where(F.col("last_seen_time_folder") < F.col("latest_time_folder")).select(
        "master_profile", F.col("provider_npi").alias("npi"), "last_seen_time_folder", "latest_time_folder",
        (F.col("__last_pos") - F.col("__pos")).cast("long").alias("deliveries_missed"))


def dropped_providers(spark: SparkSession, root: str) -> DataFrame:
    """Professional NPIs each partner left out of its latest delivery (v5 and v6 rosters)."""
    facts = professional_facts(read_table(spark, root, "professional_v5"), read_table(spark, root, "professional_v6"))
    return dropped_from_latest(facts)


DROPPED_PROVIDERS_SQL = _FACTS + """
, dated AS (SELECT * FROM facts WHERE time_folder IS NOT NULL AND TRIM(provider_npi) <> ''),
stamps AS (
    SELECT master_profile, time_folder,
           dense_rank() OVER (PARTITION BY master_profile ORDER BY time_folder) AS pos
    FROM (SELECT DISTINCT master_profile, time_folder FROM dated)
), latest AS (
    SELECT master_profile, MAX(pos) AS last_pos, MAX(time_folder) AS latest_time_folder FROM stamps
    GROUP BY master_profile
), seen AS (
    SELECT master_profile, provider_npi, MAX(time_folder) AS last_seen_time_folder FROM dated
    GROUP BY master_profile, provider_npi
)
SELECT s.master_profile, s.provider_npi AS npi, s.last_seen_time_folder, l.latest_time_folder,
       CAST(l.last_pos - p.pos AS BIGINT) AS deliveries_missed
FROM seen s JOIN latest l ON s.master_profile = l.master_profile
JOIN stamps p ON p.master_profile = s.master_profile AND p.time_folder = s.last_seen_time_folder
WHERE s.last_seen_time_folder < l.latest_time_folder
"""


def deactivated_in_deliveries(stacked: DataFrame, registry: DataFrame) -> DataFrame:
    """Deliveries that still send an NPI the registry had deactivated by the delivery day.

    ``stacked`` holds layout, npi, master_profile and time_folder.  The
    delivery day is the stamp's first 8 characters read as ``yyyyMMdd``;
    the deactivation date is read as ``M/d/yyyy``.  Rows are counted per
    (layout, NPI, partner) first, so the registry join sees distinct NPIs.
    """
    day = F.try_to_date(F.substring("time_folder", 1, 8), "yyyyMMdd")
    per_delivery = stacked.where(F.col("npi").isNotNull() & day.isNotNull()).groupBy(
        "layout", "npi", "master_profile", "time_folder").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    reg = registry.select(F.col("npi").alias("__reg_npi"), "replacement_npi",
                          F.try_to_date(F.col("npi_deactivation_date"), "M/d/yyyy").alias("deactivation_date"))
    reg = reg.where(F.col("deactivation_date").isNotNull())
    joined = per_delivery.join(reg, per_delivery["npi"] == reg["__reg_npi"])
    late = joined.where(F.try_to_date(F.substring("time_folder", 1, 8), "yyyyMMdd") >= F.col("deactivation_date"))
    return late.groupBy("layout", "npi", "master_profile", "deactivation_date", "replacement_npi").agg(
        F.sum("rows").cast("long").alias("rows"), F.min("time_folder").alias("first_time_folder"),
        F.max("time_folder").alias("last_time_folder"))


def deactivated_npis_in_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Professional and facility deliveries sending NPIs deactivated in the registry by then."""
    stacked = stack_layouts(layout_tables(spark, root), {
        "npi": lambda layout: F.col(npi_column(layout)), "master_profile": "master_profile",
        "time_folder": "time_folder"})
    return deactivated_in_deliveries(stacked, read_table(spark, root, "provider_registry"))


DEACTIVATED_IN_DELIVERIES_SQL = """
WITH stacked AS (
    SELECT 'professional_v5' AS layout, provider_npi AS npi, master_profile, time_folder FROM professional_v5
    UNION ALL SELECT 'professional_v6', provider_npi, master_profile, time_folder FROM professional_v6
    UNION ALL SELECT 'facility_v5', practice_npi, master_profile, time_folder FROM facility_v5
    UNION ALL SELECT 'facility_v6', practice_npi, master_profile, time_folder FROM facility_v6
), reg AS (
    SELECT npi, replacement_npi, CAST(try_strptime(npi_deactivation_date, '%m/%d/%Y') AS DATE) AS deactivation_date
    FROM provider_registry
)
SELECT s.layout, s.npi, s.master_profile, r.deactivation_date, r.replacement_npi, COUNT(*) AS "rows",
       MIN(s.time_folder) AS first_time_folder, MAX(s.time_folder) AS last_time_folder
FROM stacked s JOIN reg r ON s.npi = r.npi
WHERE r.deactivation_date IS NOT NULL
  AND CAST(try_strptime(substr(s.time_folder, 1, 8), '%Y%m%d') AS DATE) >= r.deactivation_date
GROUP BY s.layout, s.npi, s.master_profile, r.deactivation_date, r.replacement_npi
"""
