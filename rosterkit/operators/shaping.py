"""Row filters, projections and column reshaping."""

from __future__ import annotations

import re
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rosterkit.functions.identifiers import positive_long
from rosterkit.functions.text import first_non_blank, is_blank


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is a whole 64-bit integer above zero (text is checked, not cast blindly)."""
    return df.where(positive_long(F.col(col)))


def project(df: DataFrame, mapping: Mapping[str, str | Column], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``{output: source column or expression}``, casting outputs named in ``types``.

    Casts use ``try_cast``, so text that does not fit becomes NULL.
    """
    types = types or {}
    cols = []
    for out, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        if out in types:
            c = c.try_cast(types[out])
        cols.append(c.alias(out))
    return df.select(*cols)


def exclude_batch(df: DataFrame, col: str, stamp: str) -> DataFrame:
    """Drop rows of one delivery stamp; rows with a NULL stamp drop too."""
    return df.where(F.col(col) != F.lit(stamp))


def point_lookup(df: DataFrame, key: str, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (a literal or a Column such as a scalar subquery)."""
    v = value if isinstance(value, Column) else F.lit(value)
    out = df.where(F.col(key) == v)
    return out.select(*columns) if columns else out


def blank_nulls(df: DataFrame) -> DataFrame:
    """NULL becomes ``''`` in every string column; other columns and all rows stay."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill("", subset=text_cols) if text_cols else df


_JUNK = re.compile(r"^(?:[0-9].*|unnamed_[0-9]+)$")


def snake_case(name: str) -> str:
    """Lower case; each run of characters other than a-z and 0-9 becomes ``_``; edges trimmed."""
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Give a table unique snake_case column names.

    A name that normalises to nothing becomes ``unnamed_<position>``; the
    second, third ... use of a name gets ``1``, ``2`` ... appended.  Only the
    schema changes, so this costs nothing at run time.
    """
    names = [snake_case(c) or f"unnamed_{i + 1}" for i, c in enumerate(df.columns)]
    unique = [n if names[:i].count(n) == 0 else f"{n}{names[:i].count(n)}" for i, n in enumerate(names)]
    return df.toDF(*unique)


def union_distinct(*tables: DataFrame) -> DataFrame:
    """SQL ``UNION``: stack tables aligned by column name and remove duplicate rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.distinct()


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct values of ``keys`` (NULL is one value)."""
    return df.select(*keys).distinct()


def drop_junk_columns(df: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """Drop digit-led columns, ``unnamed_<digits>`` columns and any listed in ``deny``."""
    drop = [c for c in df.columns if _JUNK.match(c) or c in set(deny)]
    return df.drop(*drop) if drop else df


def fold_synonyms(df: DataFrame, synonyms: Mapping[str, Sequence[str]], drop_variants: bool = False) -> DataFrame:
    """Each canonical column takes the first non-blank of itself and its variants, in order.

    Missing variant columns are skipped.  With ``drop_variants`` the variant
    columns are removed afterwards.
    """
    present = set(df.columns)
    folded = {}
    for canon, variants in synonyms.items():
        names = [c for c in [canon, *variants] if c in present]
        folded[canon] = first_non_blank(*[F.col(c) for c in names]) if names else F.lit(None).cast("string")
    out = df.withColumns(folded)
    if drop_variants:
        extra = [v for vs in synonyms.values() for v in vs if v in present and v not in synonyms]
        out = out.drop(*extra)
    return out


def conform(df: DataFrame, target: StructType, pad: str | None = None) -> DataFrame:
    """Project onto ``target``'s columns and types in its order.

    A column ``df`` lacks is filled with ``pad`` (cast to the column's type);
    columns only in ``df`` are dropped.  One ``select``, however wide.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in have:
            c = F.col(f.name) if have[f.name] == f.dataType else F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(pad).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]], reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad) by named failing conditions.

    ``rules`` is ``[(reason, condition_that_flags_a_bad_row), ...]``.  Bad rows
    carry ``reasons``, the failed reasons in rule order.  Every row lands in
    exactly one output.
    """
    flagged = df.withColumn(
        reasons,
        F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                 lambda x: x.isNotNull()),
    )
    bad = flagged.where(F.size(reasons) > 0)
    good = flagged.where(F.size(reasons) == 0).drop(reasons)
    return good, bad


def identifier_rules(npi: str = "provider_npi", tin: str = "tin") -> list[tuple[str, Column]]:
    """Default quarantine rules for roster identifiers."""
    n = F.col(npi)
    return [
        ("npi_missing", is_blank(n)),
        ("npi_malformed", ~is_blank(n) & ~F.trim(n).rlike(r"^[0-9]{10}$")),
        ("tin_missing", is_blank(F.col(tin))),
    ]
