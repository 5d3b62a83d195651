"""Keyed comparison of two versions of a table.

Each key on either side gets a label:

* ``Absent``     - only in the expected table
* ``Unexpected`` - only in the outcome table
* ``!=``         - on both sides, some other column differs (NULL equals NULL)
* ``✓``          - on both sides, all other columns equal

The result holds ``diff``, the key columns, then ``Expected_<c>`` and
``Outcome_<c>`` for every other column.  One full outer join on the key; the
keys must be unique on each side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ABSENT = "Absent"
UNEXPECTED = "Unexpected"
CHANGED = "!="
SAME = "✓"


def _check_schemas(expected: DataFrame, outcome: DataFrame) -> None:
    e = [(f.name, f.dataType) for f in expected.schema.fields]
    o = [(f.name, f.dataType) for f in outcome.schema.fields]
    if sorted(e, key=lambda x: x[0]) != sorted(o, key=lambda x: x[0]):
        raise ValueError(f"tables differ in columns or types: {e} vs {o}")


class RepeatedKeys(ValueError):
    """Raised when a compared table holds a key more than once."""


def _check_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise RepeatedKeys(f"{side} table repeats keys, e.g. {[r.asDict() for r in repeated]}")


def diff_tables(expected: DataFrame, outcome: DataFrame, keys: Sequence[str] = (),
                sparse: bool = False, check_keys: bool = False) -> DataFrame:
    """Label every key; with ``sparse`` show only differing values of ``!=`` rows.

    An empty ``keys`` compares whole rows.  ``check_keys`` first verifies, with
    one aggregation per side, that no key repeats (a repeated key would pair
    rows arbitrarily).
    """
    _check_schemas(expected, outcome)
    keys = list(keys) or list(expected.columns)
    if check_keys:
        _check_unique(expected, keys, "expected")
        _check_unique(outcome, keys, "outcome")
    values = [c for c in expected.columns if c not in keys]
    e = expected.select(*[F.col(k).alias(f"__ek{i}") for i, k in enumerate(keys)],
                        *[F.col(c).alias(f"__ev{j}") for j, c in enumerate(values)],
                        F.lit(True).alias("__e"))
    o = outcome.select(*[F.col(k).alias(f"__ok{i}") for i, k in enumerate(keys)],
                       *[F.col(c).alias(f"__ov{j}") for j, c in enumerate(values)],
                       F.lit(True).alias("__o"))
    cond = [F.col(f"__ek{i}").eqNullSafe(F.col(f"__ok{i}")) for i in range(len(keys))]
    j = e.join(o, cond, "full_outer")
    both = F.col("__e").isNotNull() & F.col("__o").isNotNull()
    same_each = [F.col(f"__ev{i}").eqNullSafe(F.col(f"__ov{i}")) for i in range(len(values))]
    all_same = F.lit(True)
    for s in same_each:
        all_same = all_same & s
    label = (F.when(both & all_same, F.lit(SAME)).when(both, F.lit(CHANGED))
             .when(F.col("__e").isNotNull(), F.lit(ABSENT)).otherwise(F.lit(UNEXPECTED)))
    cols = [label.alias("diff")]
    for i, k in enumerate(keys):
        cols.append(F.when(F.col("__e").isNotNull(), F.col(f"__ek{i}")).otherwise(F.col(f"__ok{i}")).alias(k))
    for i, c in enumerate(values):
        ev, ov = F.col(f"__ev{i}"), F.col(f"__ov{i}")
        if sparse:
            show = ~both | ~same_each[i]
            ev, ov = F.when(show, ev), F.when(show, ov)
        cols += [ev.alias(f"Expected_{c}"), ov.alias(f"Outcome_{c}")]
    return j.select(*cols)


def diff_mostly_equal(expected: DataFrame, outcome: DataFrame, keys: Sequence[str], groups: int = 4096) -> DataFrame:
    """:func:`diff_tables` for large tables that hardly differ: only groups of keys that changed are shuffled.

    Keys fall into ``groups`` by hash.  Row counts and checksums of each group, a few bytes each, tell which groups
    are equal on both sides; their rows are labelled where they are, and only the others are joined.
    """
    _check_schemas(expected, outcome)
    values = [c for c in expected.columns if c not in keys]
    group = F.pmod(F.xxhash64(*keys), F.lit(groups))
    row = F.xxhash64(*keys, *values).cast("decimal(38,0)")
    sums = [df.groupBy(group.alias("group")).agg(F.struct(F.count("*"), F.sum(row)).alias(side))
            for df, side in ((expected, "e"), (outcome, "o"))]
    changed = [r["group"] for r in sums[0].join(sums[1], "group", "full_outer").where("not (e <=> o)").select("group").collect()]
    differs = group.isin(changed) if changed else F.lit(False)
    same = expected.where(~differs).select(F.lit(SAME).alias("diff"), *keys, *[
        F.col(c).alias(f"{side}_{c}") for c in values for side in ("Expected", "Outcome")])
    return same.unionByName(diff_tables(expected.where(differs), outcome.where(differs), keys))


def diff_sparse(expected: DataFrame, outcome: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`diff_tables` showing only the values that differ."""
    return diff_tables(expected, outcome, keys, sparse=True)


class TablesDiffer(AssertionError):
    """Raised by :func:`diff_summary` in gate mode when the tables differ."""


def diff_summary(expected: DataFrame, outcome: DataFrame, keys: Sequence[str] = (),
                 fail: bool = False, show_rows: int = 1000) -> DataFrame:
    """Keys per label.  With ``fail``, raise showing up to ``show_rows`` differing rows."""
    diffs = diff_tables(expected, outcome, keys)
    summary = diffs.groupBy("diff").agg(F.count(F.lit(1)).alias("keys"))
    if fail:
        bad = diffs.where(F.col("diff") != SAME).limit(show_rows).collect()
        if bad:
            lines = "\n".join(str(r.asDict()) for r in bad)
            counts = {r["diff"]: r["keys"] for r in summary.collect()}
            raise TablesDiffer(f"tables differ: {counts}\nfirst {len(bad)} differing rows:\n{lines}")
    return summary
