"""Address keys.

* The *crosswalk* key is the address as written: each part trimmed and
  upper-cased, NULL written as ``''``, parts joined with ``|``.
* The *golden* ID of a new address is the lower-case hex SHA-256 of its
  normalised parts (see :func:`golden_id`), so the same address always gets the
  same ID whatever run or partitioning produced it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import is_blank


@dataclass(frozen=True)
class AddressRole:
    """Column names of one address on a row; ``line2`` may be absent."""

    name: str
    line1: str
    line2: str | None
    city: str
    state: str
    zip_code: str

    def parts(self) -> list[Column]:
        cols = [self.line1, self.line2, self.city, self.state, self.zip_code]
        return [F.col(c) if c else F.lit(None).cast("string") for c in cols]


PRACTICE = AddressRole("practice", "practice_address_line1", "practice_address_line2",
                       "practice_city", "practice_state", "practice_zip_code")
CLAIM_REMIT = AddressRole("claim_remit", "claim_remit_address_line1", None,
                          "claim_remit_city", "claim_remit_state", "claim_remit_zip_code")
MAILING = AddressRole("mailing", "mailing_address_line1", None, "mailing_address_city", "mailing_address_state", "mailing_address_zip_code")
FACILITY = AddressRole("facility", "facility_address_line1", "facility_address_line2",
                       "facility_city", "facility_state", "facility_zip_code")


def crosswalk_key(*parts: Column) -> Column:
    """Address as written: trimmed, upper-cased parts joined with ``|``; NULL as ``''``."""
    return F.concat_ws("|", *[F.upper(F.trim(F.coalesce(p, F.lit("")))) for p in parts])


def role_crosswalk(role: AddressRole) -> Column:
    """Crosswalk key of a role, NULL when its first line is blank."""
    return F.when(~is_blank(F.col(role.line1)), crosswalk_key(*role.parts()))


def normal_part(c: Column) -> Column:
    """Upper case, only letters, digits and single spaces."""
    text = F.regexp_replace(F.upper(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N} ]", "")
    return F.trim(F.regexp_replace(text, " +", " "))


def golden_id(line1: Column, line2: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """Content-derived address ID: SHA-256 of the normalised parts joined with ``|``.

    Each part is upper-cased, stripped of characters other than letters, digits
    and spaces, its space runs collapsed and trimmed; the ZIP is then cut to
    five characters.
    """
    zip5 = F.substring(normal_part(zip_code), 1, 5)
    text = F.concat_ws("|", normal_part(line1), normal_part(line2), normal_part(city),
                       normal_part(state), zip5)
    return F.sha2(text, 256)


def tidy_part(c: Column) -> Column:
    """Upper-cased, trimmed part; NULL when empty."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)
