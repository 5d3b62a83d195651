"""Jobs that keep the address master tidy and list where providers can be found."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.addresses import CLAIM_REMIT, FACILITY, MAILING, PRACTICE, role_crosswalk
from rosterkit.functions.text import first_non_blank, is_blank
from rosterkit.operators.addresses import compact_master, same_places
from rosterkit.plans.merging import facility_v5_view
from rosterkit.plans.profiles import layout_tables
from rosterkit.session import fresh_path, read_table, stored


def address_master_compaction(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Give every place in the address master one golden ID, however often and in whatever spelling it occurs.

    Writes the compacted master to ``<target>/master`` and to ``<target>/crosswalk`` each retired ID with the one that
    replaces it, so that tables holding old IDs can follow.  Compacting the result again changes nothing.
    """
    target = target or fresh_path(spark, "address-master")
    master = read_table(spark, root, "address_master_raw")
    places = stored(same_places(master), "places")
    places.where("golden_address_id <> surviving_id").select(
        F.col("golden_address_id").alias("retired_golden_address_id"), F.col("surviving_id").alias("golden_address_id")
    ).write.parquet(os.path.join(target, "crosswalk"))
    path = os.path.join(target, "master")
    compact_master(master, places).write.parquet(path)
    return spark.read.parquet(path).select(
        "crosswalk_address", "golden_address_id", "retired_golden_address_id", "address_line1", "address_line2",
        "city", "state", "zip_code", "first_time_folder")


def provider_address_book(spark: SparkSession, root: str) -> DataFrame:
    """Every practice, facility, mailing and claim-remit address under which a provider was delivered, and when.

    ``is_current`` marks the addresses of the provider's newest delivery in that role.
    """
    tables = layout_tables(spark, root)
    facilities = facility_v5_view(tables["facility_v5"])
    mailing = first_non_blank(F.col("mailing_address_line1"), F.col("mailing_address_1"))
    rows = None
    for df, role, npi in ((tables["professional_v5"], PRACTICE, "provider_npi"), (tables["professional_v6"], PRACTICE, "provider_npi"),
                          (tables["professional_v5"], CLAIM_REMIT, "provider_npi"), (facilities, FACILITY, "practice_npi"),
                          (tables["facility_v6"], FACILITY, "practice_npi"),
                          (facilities.withColumn("mailing_address_line1", mailing), MAILING, "practice_npi")):
        part = df.where(~is_blank(F.col(npi))).select(F.col(npi).alias("npi"), F.lit(role.name).alias("role"),
                                                      role_crosswalk(role).alias("crosswalk_address"), "time_folder")
        rows = part if rows is None else rows.unionByName(part)
    known = stored(rows.where("crosswalk_address is not null").groupBy("npi", "role", "crosswalk_address").agg(
        F.min("time_folder").alias("first_time_folder"), F.max("time_folder").alias("last_time_folder"),
        F.count("*").alias("row_count")), "provider-addresses")
    newest = known.groupBy("npi", "role").agg(F.max("last_time_folder").alias("newest"))
    master = read_table(spark, root, "address_master").select("crosswalk_address", "golden_address_id")
    return known.join(newest, ["npi", "role"]).join(master, "crosswalk_address", "left").select(
        "npi", "role", "crosswalk_address", "golden_address_id", "first_time_folder", "last_time_folder", "row_count",
        F.coalesce(F.col("last_time_folder") == F.col("newest"), F.lit(False)).alias("is_current"))


# Reference SQL (DuckDB, tables as views under their names).

COMPACTED_MASTER_SQL = r"""
WITH RECURSIVE plain AS (
    SELECT *, trim(regexp_replace(regexp_replace(upper(concat_ws(' ', address_line1, address_line2)), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS street,
           trim(regexp_replace(regexp_replace(upper(concat_ws(' ', address_line1, city, left(zip_code, 5))), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS place
    FROM address_master_raw
), marked AS (
    SELECT *, left(zip_code, 5) AS zip5,
           list_filter(string_split(street, ' '), lambda w: regexp_matches(w, '[0-9]') OR len(w) = 1) AS marks,
           list_distinct(list_transform(range(1, len(place) - 1), lambda i: substr(place, i, 3))) AS grams
    FROM plain
), texts AS (SELECT DISTINCT golden_address_id AS id, zip5, marks, place, grams FROM marked
), near AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM texts a JOIN texts b USING (zip5, marks)
    WHERE a.place = b.place OR len(list_intersect(a.grams, b.grams)) >=
          0.8 * (len(a.grams) + len(b.grams) - len(list_intersect(a.grams, b.grams)))
), reach(a, b) AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reach r JOIN near n ON r.b = n.a
), kept AS (
    SELECT a, arg_min(golden_address_id, row(first_time_folder, golden_address_id)) AS id
    FROM reach JOIN address_master_raw ON golden_address_id = b GROUP BY a
)
SELECT crosswalk_address, id AS golden_address_id, CASE WHEN id <> golden_address_id THEN golden_address_id END AS retired_golden_address_id,
       address_line1, address_line2, city, state, zip_code, first_time_folder
FROM address_master_raw JOIN kept ON a = golden_address_id
"""

_CROSSWALK = "concat_ws('|', " + ", ".join(f"upper(trim(COALESCE({c}, '')))" for c in ("l1", "l2", "city", "st", "zip")) + ")"


def _first(*names: str) -> str:
    return "COALESCE(" + ", ".join(f"CASE WHEN trim({n}) <> '' THEN {n} END" for n in names) + ")"


ADDRESS_BOOK_SQL = f"""
WITH stacked(npi, role, l1, l2, city, st, zip, time_folder) AS (
    SELECT provider_npi, 'practice', practice_address_line1, practice_address_line2, practice_city, practice_state,
           practice_zip_code, time_folder FROM professional_v5
    UNION ALL SELECT provider_npi, 'practice', practice_address_line1, practice_address_line2, practice_city, practice_state,
           practice_zip_code, time_folder FROM professional_v6
    UNION ALL SELECT provider_npi, 'claim_remit', claim_remit_address_line1, NULL, claim_remit_city, claim_remit_state,
           claim_remit_zip_code, time_folder FROM professional_v5
    UNION ALL SELECT practice_npi, 'facility', {_first('facility_address_line1', 'facility_address_line_1', 'facility_address', 'facility_address1')},
           facility_address_line2, facility_city, facility_state, facility_zip_code, time_folder FROM facility_v5
    UNION ALL SELECT practice_npi, 'facility', facility_address_line1, facility_address_line2, facility_city, facility_state,
           facility_zip_code, time_folder FROM facility_v6
    UNION ALL SELECT practice_npi, 'mailing', {_first('mailing_address_line1', 'mailing_address_1')}, NULL, mailing_address_city,
           mailing_address_state, mailing_address_zip_code, time_folder FROM facility_v5
), book AS (
    SELECT npi, role, {_CROSSWALK} AS crosswalk_address, min(time_folder) AS first_time_folder,
           max(time_folder) AS last_time_folder, count(*) AS row_count
    FROM stacked WHERE trim(npi) <> '' AND trim(l1) <> '' GROUP BY ALL
)
SELECT npi, role, b.crosswalk_address, golden_address_id, b.first_time_folder, last_time_folder, row_count,
       COALESCE(last_time_folder = max(last_time_folder) OVER (PARTITION BY npi, role), false) AS is_current
FROM book b LEFT JOIN address_master m ON m.crosswalk_address = b.crosswalk_address
"""
