"""Identifier expressions: TIN matching keys, NPI check digits and natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tin_key(c: Column) -> Column:
    """Matching key of a TIN: keep ASCII digits only, drop leading zeros; NULL if nothing is left."""
    digits = F.regexp_replace(F.regexp_replace(c, "[^0-9]", ""), "^0+", "")
    return F.when(digits != "", digits)


def positive_long(c: Column) -> Column:
    """True when the text is a whole signed 64-bit integer above zero.

    Only an optional sign and ASCII digits are accepted, so spaces, dashes and
    fractions fail; leading zeros are fine.
    """
    whole = c.rlike(r"^[+-]?[0-9]+$")
    return F.coalesce(whole & (F.when(whole, c).try_cast("long") > 0), F.lit(False))


def whole_long(c: Column) -> Column:
    """The text as a 64-bit integer when it is exactly a sign and digits; else NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c).try_cast("long")


def npi_is_valid(c: Column) -> Column:
    """True for ten ASCII digits starting with 1 or 2 whose check digit passes.

    The check is the Luhn sum over the prefix ``80840`` followed by the ten
    digits: from the right, every second digit is doubled (minus 9 above 9).
    """
    full = F.concat(F.lit("80840"), c)
    digits = F.transform(F.split(F.reverse(full), ""), lambda d: d.try_cast("int"))
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 1, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    shape = c.rlike(r"^[12][0-9]{9}$")
    return F.coalesce(shape & (F.when(shape, total) % 10 == 0), F.lit(False))


def natural_key(*parts: Column, sep: str = "##") -> Column:
    """Join key parts with ``sep``, writing NULL parts as ``''`` so parts never shift."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
