"""Address master maintenance and address keys on roster rows."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.addresses import (AddressRole, crosswalk_key, golden_id, normal_part, role_crosswalk,
                                           tidy_part)
from rosterkit.functions.text import is_blank
from rosterkit.operators.graph import linked_components
from rosterkit.operators.similarity import similar_text_pairs
from rosterkit.session import stored

MASTER_COLUMNS = ("crosswalk_address", "golden_address_id", "address_line1", "address_line2", "city",
                  "state", "zip_code", "legacy_ulid", "first_time_folder")


def spread_null_key(key: Column, *spread: Column) -> Column:
    """A join key whose NULLs are replaced by distinct values that match nothing.

    Rows without a key cannot match, but a shuffle join would still send every
    one of them to the partition of NULL.  Giving each a value derived from
    its own columns (prefixed by a control character no real key starts with)
    spreads them over all partitions.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), F.xxhash64(*spread).cast("string")))


def attach_address_ids(df: DataFrame, master: DataFrame, roles: Sequence[AddressRole],
                       spread: Sequence[str] | None = None) -> DataFrame:
    """Add ``fk_<role>_crosswalk_address`` and ``fk_<role>_golden_address_id`` per role.

    The crosswalk key is NULL when the role's first line is blank; the golden ID
    comes from the master row with that crosswalk (left join: the row count
    never changes, the master being unique on its crosswalk).

    Every role's join moves whole rows.  Rows without an address in a later
    role, often most of them, take no part in that role's join; ``df`` is
    evaluated once for either kind.
    """
    m = master.select("crosswalk_address", "golden_address_id")
    spread_cols = [F.col(c) for c in (spread or df.columns)]
    out = df
    for i, role in enumerate(roles):
        cw = f"fk_{role.name}_crosswalk_address"
        gid = f"fk_{role.name}_golden_address_id"
        join_key = f"__{role.name}_join_key"
        has_address = role_crosswalk(role).isNotNull()
        rows = out.where(has_address) if i else out
        mr = m.select(F.col("crosswalk_address").alias(join_key), F.col("golden_address_id").alias("__found_id"))
        joined = rows.withColumn(join_key, spread_null_key(role_crosswalk(role), *spread_cols)).join(mr, join_key, "left")
        joined = joined.withColumns({cw: role_crosswalk(role), gid: F.col("__found_id")}).drop(join_key, "__found_id")
        if i:
            none = F.lit(None).cast("string")
            joined = joined.unionByName(out.where(~has_address).withColumns({cw: none, gid: none}))
        out = joined
    return out


def address_candidates(df: DataFrame, role: AddressRole, line1: Column | None = None,
                       stamp: str = "time_folder") -> DataFrame:
    """Addresses of one table: crosswalk, the five parts and the delivery stamp.

    ``line1`` overrides the role's first line (e.g. a folded synonym).  Rows
    whose first line is blank are skipped.
    """
    parts = role.parts()
    if line1 is not None:
        parts[0] = line1
    names = ["address_line1", "address_line2", "city", "state", "zip_code"]
    staged = df.select(*[p.alias(n) for p, n in zip(parts, names)], F.col(stamp).alias("time_folder"))
    staged = staged.where(~is_blank(F.col("address_line1")))
    return staged.withColumn("crosswalk_address", crosswalk_key(*[F.col(n) for n in names]))


def new_addresses(master: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One master row per crosswalk found in ``sources`` but not in the master, and ``found_in``, the sources holding it.

    ``sources`` maps a name to :func:`address_candidates` output.  A new row has
    upper-cased trimmed parts (empty ones NULL), a content-derived golden ID,
    no legacy ID and the smallest non-NULL stamp it was seen with.
    """
    cands = None
    for i, df in enumerate(sources.values()):
        df = df.withColumn("source", F.lit(1 << i))  # one bit for each source
        cands = df if cands is None else cands.unionByName(df)
    names = ["address_line1", "address_line2", "city", "state", "zip_code"]
    found = cands.groupBy("crosswalk_address").agg(
        *[F.min(F.col(n)).alias(n) for n in names],
        F.min("time_folder").alias("first_time_folder"), F.bit_or("source").alias("source"))
    new = found.join(master.select("crosswalk_address"), "crosswalk_address", "left_anti")
    held = [F.when(F.col("source").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(sources)]
    return new.select(
        "crosswalk_address",
        golden_id(*[F.col(n) for n in names]).alias("golden_address_id"),
        *[tidy_part(F.col(n)).alias(n) for n in names],
        F.lit(None).cast("string").alias("legacy_ulid"),
        "first_time_folder",
        F.array_compact(F.array(*held)).alias("found_in"),
    )


def extend_address_master(master: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """The master, its rows and IDs unchanged, plus the :func:`new_addresses` of ``sources``."""
    return master.select(*MASTER_COLUMNS).unionByName(new_addresses(master, sources).drop("found_in"))


def place_marks(line: Column) -> Column:
    """The words of a street line that tell neighbours apart: those with a digit or of one character."""
    words = F.split(normal_part(line), " ")
    return F.array_join(F.filter(words, lambda w: w.rlike(r"\p{N}") | (F.length(w) == 1)), " ")


def same_places(master: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Golden IDs of one place, mapped to the one that stays: golden_address_id, surviving_id.

    Two rows are one place if they share a golden ID, or if their 5-digit ZIP and their
    :func:`place_marks` are equal and line 1 with the city is nearly the same text; also through other rows.
    The ID first seen stays, of equally old ones the smallest.
    """
    part = lambda name: F.coalesce(F.col(name), F.lit(""))
    zip5 = F.substring(part("zip_code"), 1, 5)
    rows = stored(master.select(
        "golden_address_id", "first_time_folder", zip5.alias("zip5"),
        place_marks(F.concat_ws(" ", "address_line1", "address_line2")).alias("marks"),
        normal_part(F.concat_ws(" ", "address_line1", "city", zip5)).alias("text")), "address-texts")
    block = ["zip5", "marks"]
    places = stored(rows.groupBy(*block, "text").agg(F.min("golden_address_id").alias("hub")), "address-places")
    near = similar_text_pairs(places, "text", min_similarity, block)
    for side in "ab":
        near = near.join(places.select(*block, F.col("text").alias(f"text_{side}"), F.col("hub").alias(f"hub_{side}")),
                         [*block, f"text_{side}"])
    links = rows.join(places, [*block, "text"]).select("golden_address_id", "hub").union(near.select("hub_a", "hub_b"))
    found = stored(linked_components(links, "golden_address_id", "hub"), "address-groups")
    ids = rows.groupBy("golden_address_id").agg(F.min("first_time_folder").alias("first"))
    first = (found.join(ids, F.col("node") == F.col("golden_address_id")).groupBy("component")
             .agg(F.min(F.struct(F.col("first").isNull(), "first", "golden_address_id")).alias("kept")))
    return found.join(first, "component").select(F.col("node").alias("golden_address_id"),
                                                 F.col("kept.golden_address_id").alias("surviving_id"))


def compact_master(master: DataFrame, places: DataFrame) -> DataFrame:
    """The master with one golden ID for each place; ``retired_golden_address_id`` holds the old ID where it changed."""
    old, new = F.col("golden_address_id"), F.coalesce("surviving_id", "golden_address_id")
    joined = master.join(places, "golden_address_id", "left")
    return joined.select(*[new.alias(c) if c == "golden_address_id" else F.col(c) for c in master.columns],
                         F.when(old != new, old).alias("retired_golden_address_id"))
