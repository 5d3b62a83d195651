"""Merging an old and a new version of a roster table.

One full outer join on the key (plain equality, so a NULL key part never
matches) produces matched, old-only and new-only rows under one schema.
Presence is read from flags added to each side, never from key columns, so a
new-only row keeps its own values.

Per-column survivorship rules for matched rows:

================  ==========================================================
``newest``        the new side iff its stamp is strictly greater; a tie or a
                  NULL stamp takes the old side; the winner's NULL is kept
``new_if_present`` the new value unless it is NULL, else the old value
``new``           always the new value
``old``           always the old value
================  ==========================================================

Unmatched rows keep their own side's values; a column their side lacks gets
the pad value.  ``lineage`` joins both file names for a match.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("newest", "new_if_present", "new", "old")


def merge_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], rules: Mapping[str, str], *,
                   time_col: str = "time_folder", lineage: tuple[str, str] | None = ("filename", "lineage_filename"),
                   lineage_sep: str = " ++ ", pad: Mapping[str, str | None] | None = None,
                   matched_only: bool = False, distinct: bool = True, unique_keys: bool = False) -> DataFrame:
    """Merge ``old`` and ``new`` on ``keys``.

    ``rules`` maps each output column (other than keys) to a rule name.  ``pad``
    maps a column to the value rows lacking it get (default NULL).  With
    ``matched_only`` only keys on both sides are returned.  Output columns:
    lineage (if any), keys, then ``rules`` in order.

    Equal output rows are reduced to one if ``distinct``.  ``unique_keys`` promises
    that no side repeats a key (NULL parts counting as equal): then only rows
    with a NULL in their key can be equal, and only those are compared.
    """
    if distinct and unique_keys:
        whole = reduce(and_, [F.col(k).isNotNull() for k in keys])
        options = dict(time_col=time_col, lineage=lineage, lineage_sep=lineage_sep, pad=pad, matched_only=matched_only)
        merged = merge_versions(old.where(whole), new.where(whole), keys, rules, distinct=False, **options)
        return merged.unionByName(merge_versions(old.where(~whole), new.where(~whole), keys, rules, **options))
    for c, r in rules.items():
        if r not in RULES:
            raise ValueError(f"unknown rule {r!r} for column {c}")
    pad = dict(pad or {})
    need = set(keys) | set(rules) | {time_col}
    if lineage:
        need.add(lineage[0])

    def side(df: DataFrame, tag: str) -> DataFrame:
        cols = [F.col(c).alias(f"__{tag}_{c}") for c in df.columns if c in need]
        return df.select(*cols, F.lit(True).alias(f"__{tag}"))

    o, n = side(old, "o"), side(new, "n")
    cond = [F.col(f"__o_{k}") == F.col(f"__n_{k}") for k in keys]
    joined = o.join(n, cond, "inner" if matched_only else "full_outer")

    def val(tag: str, c: str, df: DataFrame) -> Column:
        return F.col(f"__{tag}_{c}") if c in df.columns else F.lit(pad.get(c)).cast("string")

    has_o, has_n = F.col("__o").isNotNull(), F.col("__n").isNotNull()
    matched = has_o & has_n
    new_wins = F.coalesce(val("n", time_col, new) > val("o", time_col, old), F.lit(False))

    def pick(c: str, rule: str) -> Column:
        ov, nv = val("o", c, old), val("n", c, new)
        if rule == "newest":
            m = F.when(new_wins, nv).otherwise(ov)
        elif rule == "new_if_present":
            m = F.coalesce(nv, ov)
        elif rule == "new":
            m = nv
        else:
            m = ov
        own_o = ov if c in old.columns else F.lit(pad.get(c)).cast("string")
        own_n = nv if c in new.columns else F.lit(pad.get(c)).cast("string")
        return F.when(matched, m).when(has_o, own_o).otherwise(own_n)

    out = []
    if lineage:
        src, name = lineage
        ol, nl = F.col(f"__o_{src}"), F.col(f"__n_{src}")
        out.append(F.when(matched, F.concat(ol, F.lit(lineage_sep), nl))
                   .when(has_o, ol).otherwise(nl).alias(name))
    for k in keys:
        out.append(F.when(has_o, F.col(f"__o_{k}")).otherwise(F.col(f"__n_{k}")).alias(k))
    for c, r in rules.items():
        out.append(pick(c, r).alias(c))
    result = joined.select(*out)
    return result.distinct() if distinct else result


def merge_matched(old: DataFrame, new: DataFrame, keys: Sequence[str], rules: Mapping[str, str], **kw) -> DataFrame:
    """Inner merge: only keys present in both versions, one row per matched key pair."""
    return merge_versions(old, new, keys, rules, matched_only=True, distinct=False, **kw)
