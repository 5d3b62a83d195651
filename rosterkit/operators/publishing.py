"""The directory that members search, and the billing table with its claim-remit addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.addresses import CLAIM_REMIT, FACILITY, PRACTICE, role_crosswalk
from rosterkit.functions.identifiers import natural_key, tin_key
from rosterkit.functions.text import is_blank
from rosterkit.operators.addresses import spread_null_key
from rosterkit.operators.entities import BILLING_KEY
from rosterkit.operators.ranking import DELIVERY_ORDER

# Shapes of an end date and the order in which its groups are year, month and day.
DAY_SHAPES = ((r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$", (3, 1, 2)), (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3)),
              (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", (3, 2, 1)), (r"^(\d{4})(\d{2})(\d{2})$", (1, 2, 3)))
REMIT = ("claim_remit_name", "claim_remit_address_line1", "claim_remit_city", "claim_remit_state", "claim_remit_zip_code")


def says_yes(c: Column) -> Column:
    """Whether the text is y, yes or true in any case; False for NULL."""
    return F.coalesce(F.lower(F.trim(c)).isin("y", "yes", "true"), F.lit(False))


def delivered_day(c: Column) -> Column:
    """The day a roster date names, without any time of day; NULL for other text and for days that don't exist.

    Years of two digits lie in this century.
    """
    text = F.substring_index(F.trim(c), " ", 1)
    days = []
    for shape, order in DAY_SHAPES:
        year, month, day = (F.regexp_extract(text, shape, i) for i in order)
        year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
        days.append(F.when(text.rlike(shape), F.concat_ws("-", year, month, day).try_cast("date")))
    return F.coalesce(*days)


def directory_entries(rosters: Mapping[int, DataFrame], registry: DataFrame, today: Column) -> DataFrame:
    """One row per NPI and address where a registered professional can be found on the day ``today``.

    ``rosters`` maps a layout's version to its rows.  Each partner counts with its newest row for the NPI and address, in
    a tie the one of the higher version.  One partner's wish to hide an address hides it; ended rows don't count otherwise.
    """
    facts = ("first_name", "last_name", "specialty", "speciality", "accepting_new_patients", "hide_in_directory", "end_date")
    rows = None
    for version, df in rosters.items():
        part = df.select(F.col("provider_npi").alias("npi"), role_crosswalk(PRACTICE).alias("crosswalk_address"), "master_profile",
                         F.struct(*DELIVERY_ORDER, F.lit(version).alias("version"), *facts).alias("row"))
        rows = part if rows is None else rows.unionByName(part)
    # Partial maxima leave one row per key and task before the shuffle, however often a provider is sent.
    counting = rows.where("npi is not null and crosswalk_address is not null").groupBy(
        "npi", "crosswalk_address", "master_profile").agg(F.max("row").alias("row"))
    active = registry.where(is_blank(F.col("npi_deactivation_date"))).select("npi")
    ended = F.coalesce(delivered_day(F.col("row.end_date")) < today, F.lit(False))
    current = F.when(~F.col("ended"), F.col("row"))
    named = F.filter(F.array(F.trim("row.specialty"), F.trim("row.speciality")), lambda s: s != "")
    return counting.join(active, "npi", "left_semi").withColumn("ended", ended).groupBy("npi", "crosswalk_address").agg(
        F.max(current).alias("newest"), F.bool_or(says_yes(F.col("row.hide_in_directory"))).alias("hidden"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(~F.col("ended"), named))))).alias("specialties"),
        F.bool_or(~F.col("ended") & says_yes(F.col("row.accepting_new_patients"))).alias("accepting_new_patients"),
    ).where("newest is not null and not hidden").select(
        "npi", "crosswalk_address", "newest.first_name", "newest.last_name", "specialties", "accepting_new_patients")


def billing_offers(layout: str, df: DataFrame) -> DataFrame:
    """What each row of a layout says about billing: an array ``tins`` of (type, TIN key), the place and the remit address.

    The first line of a facility's address is already folded from its spellings.
    """
    professional = layout.startswith("professional")
    tins = [("provider" if professional else "practice", "tin")] + [("practice", "practice_tin")] * (layout == "professional_v6")
    remit = F.struct(*REMIT, role_crosswalk(CLAIM_REMIT).alias("crosswalk_address")) if REMIT[0] in df.columns else F.lit(None).cast(
        "struct<" + ",".join(f"{c}:string" for c in (*REMIT, "crosswalk_address")) + ">")
    return df.select(
        F.lit(layout).alias("layout"), F.lit("1" if professional else "2").alias("entity_type_code"),
        F.col("provider_npi" if professional else "practice_npi").alias("plt_npi"), F.col("master_profile").alias("tpid"),
        role_crosswalk(PRACTICE if professional else FACILITY).alias("crosswalk_address"),
        F.array(*[F.struct(F.lit(kind).alias("tin_type"), tin_key(F.col(c)).alias("tin")) for kind, c in tins]).alias("tins"),
        remit.alias("remit"), *DELIVERY_ORDER, "filename")


def billing_master(offers: DataFrame, master: DataFrame) -> DataFrame:
    """One row per NPI, partner, location and TIN from :func:`billing_offers`, NULL equal to NULL.

    The newest row decides, in a tie the practice's TIN before the provider's; the remit address comes from the
    newest row that has one.
    """
    places = master.select("crosswalk_address", "golden_address_id")
    join_key = spread_null_key(F.col("crosswalk_address"), F.col("filepath"), F.col("row_in_file"))
    placed = offers.withColumn("join_key", join_key).join(
        places.select(F.col("crosswalk_address").alias("join_key"), F.col("golden_address_id").alias("fk_practice_golden_address_id")),
        "join_key", "left")
    rows = placed.select("*", F.inline("tins")).where("tin is not null")
    order = [*DELIVERY_ORDER, (F.col("tin_type") == "practice").alias("practice_first")]
    has_remit = F.col("remit.crosswalk_address").isNotNull()
    kept = rows.groupBy(*BILLING_KEY).agg(
        F.max(F.struct(*order, "entity_type_code", "tin_type", "filename")).alias("newest"),
        F.max(F.when(has_remit, F.struct(*order, "remit"))).getField("remit").alias("remit"))
    key = natural_key(*[F.col(c) for c in BILLING_KEY])
    remit_key = spread_null_key(F.col("remit.crosswalk_address"), key)
    return kept.withColumn("join_key", remit_key).join(
        places.select(F.col("crosswalk_address").alias("join_key"), F.col("golden_address_id").alias("fk_claim_remit_golden_address_id")),
        "join_key", "left").select(
        "newest.entity_type_code", *BILLING_KEY, "newest.tin_type", *[f"remit.{c}" for c in REMIT], "fk_claim_remit_golden_address_id",
        F.col("newest.time_folder").alias("meta_time_folder"), F.col("newest.filename").alias("meta_file_name"), key.alias("nk_plbt"))
