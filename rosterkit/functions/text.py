"""Text expressions: delimited-line splitting, header names, blanks and synonyms."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Python workers receive this module's functions by value, so executors need
# no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"  # byte-order mark as decoded from UTF-8


def _field_regex(sep: str, quote: str) -> str:
    # Applied to the line with one separator put in front, so every field match
    # starts with a separator and is never empty.
    s = re.escape(sep)
    q = re.escape(quote)
    # Possessive repeats need no stack, whatever the length of a field.  A doubled quote belongs to the
    # field only if a quote that can close it follows.
    return f"{s}({q}(?:[^{q}]++|{q}{q}(?=[^{q}]*+{q}))*+{q}|[^{s}]*+)"


def split_delimited(line: Column, sep: str = ",", quote: str = '"', empty_as_null: bool = True) -> Column:
    """Split a delimited line into an array of fields.

    A field wrapped in ``quote`` may hold ``sep``; a doubled quote inside it
    stands for one quote, and the wrapping quotes are removed.  With
    ``empty_as_null`` an empty unquoted field is NULL while a quoted empty
    field stays ``''``.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_regex(sep, quote)), 1)
    q = F.lit(quote)

    def unquote(f: Column) -> Column:
        quoted = f.startswith(q) & f.endswith(q) & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), F.lit(quote * 2), q)
        plain = F.when(f == "", F.lit(None).cast("string")).otherwise(f) if empty_as_null else f
        return F.when(quoted, inner).otherwise(plain)

    return F.transform(raw, unquote)


def strip_bom(c: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(c, "^" + BOM, "")


def snake_name(c: Column) -> Column:
    """Lower case; each run of characters other than a-z and 0-9 becomes ``_``; edges trimmed."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def unique_names(names: Column) -> Column:
    """Make an array of names unique.

    An empty name becomes ``unnamed_<1-based position>``; the second, third ...
    use of a name gets ``1``, ``2`` ... appended.  Should that still repeat a
    name (``npi, npi, npi1``), the later one also gets ``_<position>``.  Runs
    inside one row, so a header never needs a shuffle.
    """
    def seen_before(arr: Column, n: Column, i: Column) -> Column:
        return F.size(F.filter(F.slice(arr, 1, i), lambda x: x == n))

    filled = F.transform(names, lambda n, i: F.when(n == "", F.concat(F.lit("unnamed_"), (i + 1).cast("string")))
                         .otherwise(n))
    numbered = F.transform(
        filled,
        lambda n, i: F.when(seen_before(filled, n, i) == 0, n)
        .otherwise(F.concat(n, seen_before(filled, n, i).cast("string"))),
    )
    return F.transform(
        numbered,
        lambda n, i: F.when(seen_before(numbered, n, i) == 0, n)
        .otherwise(F.concat(n, F.lit("_"), (i + 1).cast("string"))),
    )


def is_blank(c: Column) -> Column:
    """NULL, or empty after trimming."""
    return c.isNull() | (F.trim(c) == "")


def blank_as_null(c: Column) -> Column:
    """The value unchanged, or NULL when it is blank."""
    return F.when(~is_blank(c), c)


def first_non_blank(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty after trimming, unchanged; else NULL."""
    return F.coalesce(*[blank_as_null(c) for c in cols])


def fold_name_text(value: str | None) -> str | None:
    """Unicode NFKD, combining marks removed, upper case, white space collapsed and trimmed."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.upper().split())


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_name_text, na_action="ignore")


def fold_name(c: Column) -> Column:
    """:func:`fold_name_text` as an Arrow-batched pandas UDF; Spark has no Unicode
    decomposition of its own."""
    return pandas_udf(_fold_series, "string")(c)

