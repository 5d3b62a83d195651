"""One provider table from all roster versions, and NPIs repaired through the person they belong to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.addresses import FACILITY, PRACTICE, AddressRole, crosswalk_key
from rosterkit.functions.identifiers import natural_key, tin_key
from rosterkit.functions.text import fold_name, is_blank
from rosterkit.operators.addresses import spread_null_key
from rosterkit.operators.ranking import DELIVERY_ORDER

ADDRESS = (PRACTICE.line1, PRACTICE.line2, PRACTICE.city, PRACTICE.state, PRACTICE.zip_code)
FACTS = ("first_name", "last_name", "dob", "specialty", "facility_name_dba", *ADDRESS, "end_date", "time_folder")
PROVIDER_KEY = ("provider_category", "plbt_npi", "fk_practice_golden_address_id", "master_profile", "plbt_tin")
# Where both versions know a provider, these come from the newer layout; all others from the later delivery.
NEW_IF_PRESENT = {"professional": ("first_name", "last_name", "dob", "specialty")}
NEW_ALWAYS = {"facility": ("end_date", *ADDRESS)}


def provider_rows(layout: str, df: DataFrame) -> DataFrame:
    """Roster rows of one layout (synonyms already folded) with common columns and the address's crosswalk key."""
    category, version = layout.split("_v")
    role: AddressRole = PRACTICE if category == "professional" else FACILITY
    npi = "provider_npi" if category == "professional" else "practice_npi"
    address = dict(zip(ADDRESS, role.parts()))
    fact = lambda c: address.get(c, F.col(c) if c in df.columns else F.lit(None).cast("string"))
    own = {"professional": set(FACTS) - {"facility_name_dba"}, "facility": {"facility_name_dba", *ADDRESS, "end_date", "time_folder"}}
    return df.select(
        F.lit(layout).alias("layout"), F.lit(category).alias("provider_category"), F.lit(int(version)).alias("version"),
        F.col(npi).alias("plbt_npi"), "master_profile", tin_key(F.col("tin")).alias("plbt_tin"),
        F.when(~is_blank(F.col(role.line1)), crosswalk_key(*role.parts())).alias("crosswalk_address"),
        *[(fact(c) if c in own[category] else F.lit(None).cast("string")).alias(c) for c in FACTS],
        "modtime", "filename", "filepath", "row_in_file")


def newest_offers(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Per provider key: the newest row of each layout version, as the structs ``old`` and ``new``, and how many rows each had.

    Keys match with NULL equal to NULL.  One aggregation finds both, with partial results before the shuffle, so a
    hot NPI doesn't burden a single task.
    """
    join_key = spread_null_key(F.col("crosswalk_address"), F.col("filepath"), F.col("row_in_file"))
    places = master.select(F.col("crosswalk_address").alias("join_key"),
                           F.col("golden_address_id").alias("fk_practice_golden_address_id"))
    placed = rows.withColumn("join_key", join_key).join(places, "join_key", "left")
    ordered = [c for c in DELIVERY_ORDER if c != "time_folder"]
    offer = F.struct("time_folder", *ordered, "filename", *[c for c in FACTS if c != "time_folder"])
    newest = lambda version: F.max(F.when(F.col("version") == version, offer))
    return placed.groupBy(*PROVIDER_KEY).agg(
        newest(5).alias("old"), newest(6).alias("new"),
        F.count_if(F.col("version") == 5).alias("old_rows"), F.count_if(F.col("version") == 6).alias("new_rows"))


def merged_providers(offers: DataFrame) -> DataFrame:
    """One row per provider key from both versions' offers, with its natural key and the file it mostly comes from.

    A professional's name, birth date and specialty come from version 6 unless NULL there, a facility's end date and address from
    version 6; everything else from the version delivered last, in a tie from version 5.
    """
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    newer = F.col("old").isNull() | F.coalesce(F.col("new.time_folder") > F.col("old.time_folder"), F.lit(False))

    def value(c: str) -> Column:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        chosen = F.when(newer, new).otherwise(old)
        for categories, ruled in ((NEW_IF_PRESENT, F.coalesce(new, old)), (NEW_ALWAYS, new)):
            for category, columns in categories.items():
                if c in columns:
                    chosen = F.when(both & (F.col("provider_category") == category), ruled).otherwise(chosen)
        return chosen.alias(c)

    key = natural_key(*[F.col(c) for c in PROVIDER_KEY[1:]])
    return offers.select(*PROVIDER_KEY, key.alias("nk_plbt"), *[value(c) for c in FACTS], value("filename"), value("row_in_file"))


def person_key(ssn: Column, folded_last_name: Column) -> Column:
    """Digits of the SSN and the folded last name; NULL without either."""
    digits = F.regexp_replace(ssn, "[^0-9]", "")
    return F.when((digits != "") & (folded_last_name != ""), F.concat_ws("#", digits, folded_last_name))


def repair_npis(rosters: Mapping[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Every roster row with its NPI confirmed, repaired or left as it is.

    An NPI is confirmed if the registry has it under the row's last name.  Any other is replaced if the rows
    of the same person, in all rosters, have exactly one confirmed NPI.  A placeholder NPI that many people share is
    never confirmed, so each person gets their own.  Last names are folded: case, accents and spacing don't count.
    """
    rows = None
    for layout, df in rosters.items():
        part = df.select(F.lit(layout).alias("layout"), "filepath", "modtime", "row_in_file", "provider_npi", "ssn", "last_name")
        rows = part if rows is None else rows.unionByName(part)
    place = [F.col("filepath"), F.col("row_in_file")]
    rows = rows.withColumn("folded", fold_name(F.col("last_name"))).withColumn(
        "person", person_key(F.col("ssn"), F.col("folded")))
    known = registry.select(F.col("npi").alias("known_npi"), fold_name(F.col("provider_last_name")).alias("known_name"))
    known = known.where("known_name <> ''").select("known_npi", "known_name", F.lit(True).alias("confirmed"))
    checked = rows.join(known, (F.col("provider_npi") == F.col("known_npi")) & (F.col("folded") == F.col("known_name")), "left")
    people = checked.where("confirmed and person is not null").groupBy(F.col("person").alias("known_person")).agg(
        F.min("provider_npi").alias("npi"), F.max("provider_npi").alias("other"))
    one = people.where("npi = other").select("known_person", F.col("npi").alias("person_npi"))
    found = checked.withColumn("join_person", spread_null_key(F.when(F.col("confirmed").isNull(), F.col("person")), *place)).join(
        one, F.col("join_person") == F.col("known_person"), "left")
    status = F.when(F.col("confirmed"), "confirmed").when(F.col("person_npi").isNotNull(), "repaired").otherwise("unresolved")
    return found.select("layout", "filepath", "modtime", "row_in_file", "provider_npi",
                        F.coalesce("person_npi", "provider_npi").alias("repaired_npi"), status.alias("npi_status"))
