"""Provider entities: one provider table over professionals and facilities,
billing rows per TIN, and upserts into the published provider table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.addresses import FACILITY, PRACTICE, AddressRole
from rosterkit.functions.identifiers import natural_key, tin_key
from rosterkit.functions.text import first_non_blank
from rosterkit.operators.addresses import attach_address_ids
from rosterkit.operators.ranking import DELIVERY_ORDER, latest_per_key, newest_first, number_within

PROVIDER_COLUMNS = ("provider_category", "entity_type_code", "plbt_npi", "provider_npi", "practice_npi",
                    "fk_practice_crosswalk_address", "fk_practice_golden_address_id", "practice_address_line1",
                    "practice_address_line2", "practice_city", "practice_state", "practice_zip_code",
                    "master_profile", "plbt_tin", "nk_plbt", "filename", "row_in_file")


def _as_practice(role: AddressRole) -> list:
    src = [role.line1, role.line2, role.city, role.state, role.zip_code]
    dst = [PRACTICE.line1, PRACTICE.line2, PRACTICE.city, PRACTICE.state, PRACTICE.zip_code]
    return [(F.col(s) if s else F.lit(None).cast("string")).alias(d) for s, d in zip(src, dst)]


def unify_entities(professionals: DataFrame, facilities: DataFrame, master: DataFrame) -> DataFrame:
    """Stack professionals (entity type 1) and facilities (type 2) as providers.

    Facilities take ``practice_npi`` as their NPI and move their ``facility_*``
    address into the ``practice_*`` columns.  Address keys come from the
    master; ``nk_plbt`` joins NPI, golden ID, partner and TIN with ``##``.
    """
    pro = professionals.select(
        F.lit("professional").alias("provider_category"), F.lit("1").alias("entity_type_code"),
        F.col("provider_npi").alias("plbt_npi"), "provider_npi", "practice_npi",
        *_as_practice(PRACTICE), "master_profile", F.col("tin").alias("plbt_tin"),
        "filename", "row_in_file")
    fac = facilities.select(
        F.lit("facility").alias("provider_category"), F.lit("2").alias("entity_type_code"),
        F.col("practice_npi").alias("plbt_npi"), F.lit(None).cast("string").alias("provider_npi"), "practice_npi",
        *_as_practice(FACILITY), "master_profile", F.col("tin").alias("plbt_tin"),
        "filename", "row_in_file")
    both = pro.unionByName(fac)
    keyed = attach_address_ids(both, master, [PRACTICE], spread=["filename", "row_in_file", "plbt_npi"])
    keyed = keyed.withColumn("nk_plbt", natural_key(F.col("plbt_npi"), F.col("fk_practice_golden_address_id"),
                                                   F.col("master_profile"), F.col("plbt_tin")))
    return keyed.select(*PROVIDER_COLUMNS)


BILLING_KEY = ("plt_npi", "tpid", "fk_practice_golden_address_id", "tin")


def billing_rows(professionals: DataFrame, facilities: DataFrame, master: DataFrame) -> DataFrame:
    """One billing row per NPI, partner, practice address and TIN.

    A professional row yields a ``provider`` row from ``tin`` and a ``practice``
    row from ``practice_tin``; a facility row a ``practice`` row from ``tin``.
    TINs are trimmed, blank ones yield nothing, and equal TINs on one row keep
    only ``practice``.  Per billing key the newest delivery wins, ``practice``
    before ``provider``.
    """
    spread = ["filepath", "row_in_file"]
    pro = attach_address_ids(professionals, master, [PRACTICE], spread=spread)
    fac = attach_address_ids(facilities, master, [FACILITY], spread=spread).withColumnRenamed(
        "fk_facility_golden_address_id", "fk_practice_golden_address_id")
    common = ["time_folder", "modtime", "filepath", "row_in_file", "master_profile", "filename",
              "fk_practice_golden_address_id"]
    p_tin, p_ptin = F.trim(F.col("tin")), F.trim(F.col("practice_tin"))
    pro_rows = pro.select(*common, F.lit("1").alias("entity_type_code"), F.col("provider_npi").alias("plt_npi"),
                          F.explode(F.array(
                              F.struct(F.when(p_tin != p_ptin, p_tin).when(p_ptin.isNull(), p_tin).alias("tin"),
                                       F.lit("provider").alias("tin_type")),
                              F.struct(p_ptin.alias("tin"), F.lit("practice").alias("tin_type")))).alias("__b"))
    f_tin = F.trim(F.col("tin"))
    fac_rows = fac.select(*common, F.lit("2").alias("entity_type_code"), F.col("practice_npi").alias("plt_npi"),
                          F.struct(f_tin.alias("tin"), F.lit("practice").alias("tin_type")).alias("__b"))
    rows = pro_rows.unionByName(fac_rows).select(
        *common, "entity_type_code", "plt_npi", F.col("__b.tin").alias("tin"), F.col("__b.tin_type").alias("tin_type"))
    rows = rows.where(F.col("tin").isNotNull() & (F.col("tin") != ""))
    order = newest_first(DELIVERY_ORDER) + [F.col("tin_type").asc()]
    kept = latest_per_key(rows.withColumnRenamed("master_profile", "tpid"), BILLING_KEY, order)
    return kept.select(
        "entity_type_code", "plt_npi", "tpid", "fk_practice_golden_address_id", "tin", "tin_type",
        F.col("time_folder").alias("meta_time_folder"), F.col("filename").alias("meta_file_name"),
        natural_key(*[F.col(c) for c in BILLING_KEY]).alias("nk_plbt"))


CURRENT_COLUMNS = ("plt_id", "plt_npi", "provider_npi", "entity_type_code", "tpid", "tin", "tin_type",
                   "fk_practice_golden_address_id", "meta_time_folder", "meta_modtime")


def upsert_providers(current: DataFrame, source: DataFrame) -> DataFrame:
    """Apply the newest source rows to the published provider table.

    Source rows (non-blank NPI) are keyed by (NPI, partner, TIN key of the
    first non-blank of ``tin``/``practice_tin``) and reduced to the newest per
    key.  A target row whose key (``plt_npi``, ``tpid``, TIN key of ``tin``)
    matches takes the source stamps when the source stamp is strictly newer (a
    NULL target stamp is older; a NULL source stamp never wins).  Each
    unmatched source key is inserted with a new ``plt_id`` after the largest
    existing one.  Keys match with NULL equal to NULL, so applying the same
    source twice changes nothing.
    """
    src = source.where(F.trim(F.col("provider_npi")) != "").withColumn(
        "__tin_key", tin_key(first_non_blank(F.col("tin"), F.col("practice_tin"))))
    src = latest_per_key(src, ["provider_npi", "master_profile", "__tin_key"], newest_first(DELIVERY_ORDER))
    src = src.select(F.col("provider_npi").alias("__s_npi"), F.col("master_profile").alias("__s_tpid"),
                     F.col("__tin_key").alias("__s_tin_key"), F.col("time_folder").alias("__s_tf"),
                     F.col("modtime").alias("__s_mt"))
    tgt = current.withColumn("__t_tin_key", tin_key(F.col("tin")))
    cond = (F.col("plt_npi").eqNullSafe(F.col("__s_npi")) & F.col("tpid").eqNullSafe(F.col("__s_tpid"))
            & F.col("__t_tin_key").eqNullSafe(F.col("__s_tin_key")))
    j = tgt.join(src, cond, "left")
    target_tf = F.col("meta_time_folder")
    newer = F.col("__s_tf").isNotNull() & (target_tf.isNull() | (F.col("__s_tf") > target_tf))
    updated = j.select(
        *[F.col(c) for c in CURRENT_COLUMNS if c not in ("meta_time_folder", "meta_modtime")],
        F.when(newer, F.col("__s_tf")).otherwise(F.col("meta_time_folder")).alias("meta_time_folder"),
        F.when(newer, F.col("__s_mt")).otherwise(F.col("meta_modtime")).alias("meta_modtime"),
    ).select(*CURRENT_COLUMNS)

    keys = current.select(F.col("plt_npi").alias("__k_npi"), F.col("tpid").alias("__k_tpid"),
                          tin_key(F.col("tin")).alias("__k_tin_key"))
    kcond = (F.col("__s_npi").eqNullSafe(F.col("__k_npi")) & F.col("__s_tpid").eqNullSafe(F.col("__k_tpid"))
             & F.col("__s_tin_key").eqNullSafe(F.col("__k_tin_key")))
    fresh = src.join(keys, kcond, "left_anti")
    fresh = number_within(fresh, [], [F.col("__s_npi").asc_nulls_first(), F.col("__s_tpid").asc_nulls_first(),
                                      F.col("__s_tin_key").asc_nulls_first()], "__seq")
    base = current.agg(F.coalesce(F.max("plt_id"), F.lit(0)).alias("m")).scalar()
    inserted = fresh.select(
        (base + F.col("__seq")).cast("long").alias("plt_id"),
        F.col("__s_npi").alias("plt_npi"), F.col("__s_npi").alias("provider_npi"),
        F.lit("1").alias("entity_type_code"), F.col("__s_tpid").alias("tpid"),
        F.lpad(F.col("__s_tin_key"), 9, "0").alias("tin"), F.lit("provider").alias("tin_type"),
        F.lit(None).cast("string").alias("fk_practice_golden_address_id"),
        F.col("__s_tf").alias("meta_time_folder"), F.col("__s_mt").alias("meta_modtime"))
    return updated.unionByName(inserted)
