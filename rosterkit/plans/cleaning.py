"""Cleaning jobs over single roster tables: dates, identifiers, blanks,
synonyms, junk columns, conforming, quarantine and column encryption."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import crypto, dates
from rosterkit.functions.identifiers import npi_is_valid, tin_key
from rosterkit.operators.shaping import (blank_nulls as fill_blanks, conform, drop_junk_columns as drop_junk,
                                         fold_synonyms as fold, identifier_rules, quarantine)
from rosterkit.session import fresh_path, read_table
from rosterkit.sinks.files import write_parquet

# Birth-date formats seen in roster files, in the order they are tried.
DOB_FORMATS = ("yyyyMMdd", "MM/dd/yyyy", "yyyy-MM-dd", "dd-MM-yyyy", "M/d/yy")
DOB_PIVOT = 30

# Facility column spellings: canonical name, then its variants in order of preference.
FACILITY_SYNONYMS = {
    "facility_address_line1": ("facility_address_line_1", "facility_address", "facility_address1"),
    "facility_name_dba": ("facility_name",),
    "organization_name": ("organization_name_legal_entity",),
    "mailing_address_line1": ("mailing_address_1", "mailing_address_line_1"),
}


def standardize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates of the v5 roster as ``yyyyMMdd`` text."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "dob")
    return dates.standardize_dates(p5, ["dob"], DOB_FORMATS, pivot=DOB_PIVOT, suffix="_std")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates of the v5 roster as dates."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "dob")
    return dates.parse_dates(p5, ["dob"], DOB_FORMATS, pivot=DOB_PIVOT, suffix="_date")


def expand_short_years(spark: SparkSession, root: str) -> DataFrame:
    """v6 start dates read as ``M/d/yy`` with pivot 30."""
    p6 = read_table(spark, root, "professional_v6").select("filepath", "row_in_file", "start_date")
    out = dates.expand_short_years(p6, ["start_date"], sep="/", pivot=DOB_PIVOT, suffix="_std")
    return out.withColumnRenamed("start_date_std", "start_std")


def flag_valid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Month/day/year birth dates flagged as real days or not."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "dob")
    return dates.flag_valid_dates(p5, "dob")


def parse_leading_dates(spark: SparkSession, root: str) -> DataFrame:
    """v5 start dates parsed from the text before the first space."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "start_date")
    return dates.parse_leading_dates(p5, ["start_date"], suffix="_day").withColumnRenamed("start_date_day", "start_day")


def reformat_dates(spark: SparkSession, root: str) -> DataFrame:
    """v5 start dates re-rendered as ``MM/dd/yyyy``."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "start_date")
    return dates.reformat_dates(p5, ["start_date"], suffix="_us").withColumnRenamed("start_date_us", "start_us")


def clean_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """TIN matching keys beside the raw TIN."""
    p5 = read_table(spark, root, "professional_v5")
    return p5.select("filepath", "row_in_file", "tin", tin_key(F.col("tin")).alias("tin_key"))


def validate_npis(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct NPI with its check-digit validity and row count."""
    p5 = read_table(spark, root, "professional_v5")
    counts = p5.where(F.col("provider_npi").isNotNull()).groupBy(F.col("provider_npi").alias("npi")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"))
    return counts.select("npi", npi_is_valid(F.col("npi")).alias("is_valid"), "row_count")


def blank_nulls(spark: SparkSession, root: str) -> DataFrame:
    """The v6 roster with NULL text written as ``''``."""
    return fill_blanks(read_table(spark, root, "professional_v6"))


def fold_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Facility columns folded from their variant spellings."""
    f5 = read_table(spark, root, "facility_v5")
    return fold(f5, FACILITY_SYNONYMS).select("filepath", "row_in_file", *FACILITY_SYNONYMS)


def drop_junk_columns(spark: SparkSession, root: str) -> DataFrame:
    """The v5 facility roster without digit-led and ``unnamed_N`` columns."""
    return drop_junk(read_table(spark, root, "facility_v5"))


def conform_to_target(spark: SparkSession, root: str) -> DataFrame:
    """The v6 professional roster on the v5 column list, padded with ``''``."""
    target = read_table(spark, root, "professional_v5").schema
    return conform(read_table(spark, root, "professional_v6"), target, pad="")


def quarantine_bad_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write good rows and bad rows (with reasons) of the v5 roster; return the bad rows."""
    out = out or fresh_path(spark, "quarantine")
    good, bad = quarantine(read_table(spark, root, "professional_v5"), identifier_rules())
    write_parquet(good, os.path.join(out, "good"))
    write_parquet(bad, os.path.join(out, "errors"))
    back = spark.read.parquet(os.path.join(out, "errors"))
    return back.select("filepath", "row_in_file", "provider_npi", "tin", "reasons")


# Spark redacts settings whose names hold "secret" in logs and event logs.
PASSPHRASE_CONF = "spark.rosterkit.cipher.secret.passphrase"
SALT_CONF = "spark.rosterkit.cipher.secret.salt"


def roster_key(spark: SparkSession) -> bytes:
    """The column key: PBKDF2 of the passphrase and salt set in the session's configuration.

    Without them it fails: what an unknown key encrypts could never be read again.
    """
    phrase, salt = spark.conf.get(PASSPHRASE_CONF, None), spark.conf.get(SALT_CONF, None)
    if not phrase or not salt:
        raise ValueError(f"set {PASSPHRASE_CONF} and {SALT_CONF} to encrypt or decrypt columns")
    return crypto.derive_key(phrase, salt)


def encrypt_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """SSNs of the v5 roster encrypted with AES-256-GCM as upper-case hex."""
    p5 = read_table(spark, root, "professional_v5").select("filepath", "row_in_file", "ssn")
    out = crypto.encrypt_columns(p5, ["ssn"], key or roster_key(spark), suffix="_enc")
    return out.select("filepath", "row_in_file", "ssn_enc")


# Reference SQL (DuckDB, tables as views under their names).

TIN_KEYS_SQL = """
SELECT filepath, row_in_file, tin,
       NULLIF(regexp_replace(regexp_replace(tin, '[^0-9]', '', 'g'), '^0+', ''), '') AS tin_key
FROM professional_v5
"""

# Leftmost match of each birth-date format, then its parts read back out of the match.
_DOB_PARTS = r"""
WITH hits AS (
    SELECT filepath, row_in_file, dob,
        regexp_extract(dob, '([12][0-9]{3})(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])', 0) AS h1,
        regexp_extract(dob, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([12][0-9]{3})', 0) AS h2,
        regexp_extract(dob, '([12][0-9]{3})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])', 0) AS h3,
        regexp_extract(dob, '(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-([12][0-9]{3})', 0) AS h4,
        regexp_extract(dob, '([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})', 0) AS h5
    FROM professional_v5
), ymd AS (
    SELECT filepath, row_in_file, dob, h1, h2, h3, h4, h5,
        h1 AS c1,
        substr(h2, 7, 4) || substr(h2, 1, 2) || substr(h2, 4, 2) AS c2,
        replace(h3, '-', '') AS c3,
        substr(h4, 7, 4) || substr(h4, 4, 2) || substr(h4, 1, 2) AS c4,
        (CASE WHEN TRY_CAST(regexp_extract(h5, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 3) AS INTEGER) <= 30
              THEN '20' ELSE '19' END)
          || regexp_extract(h5, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 3)
          || lpad(regexp_extract(h5, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 1), 2, '0')
          || lpad(regexp_extract(h5, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 2), 2, '0') AS c5
    FROM hits
), std AS (
    SELECT filepath, row_in_file, dob, COALESCE(
        CASE WHEN h1 <> '' AND try_strptime(c1, '%Y%m%d') IS NOT NULL THEN c1 END,
        CASE WHEN h2 <> '' AND try_strptime(c2, '%Y%m%d') IS NOT NULL THEN c2 END,
        CASE WHEN h3 <> '' AND try_strptime(c3, '%Y%m%d') IS NOT NULL THEN c3 END,
        CASE WHEN h4 <> '' AND try_strptime(c4, '%Y%m%d') IS NOT NULL THEN c4 END,
        CASE WHEN h5 <> '' AND try_strptime(c5, '%Y%m%d') IS NOT NULL THEN c5 END) AS dob_std
    FROM ymd
)
"""

DOB_TEXT_SQL = _DOB_PARTS + "SELECT filepath, row_in_file, dob, dob_std FROM std"

DOB_DATE_SQL = _DOB_PARTS + """
SELECT filepath, row_in_file, dob, CAST(strptime(dob_std, '%Y%m%d') AS DATE) AS dob_date FROM std
"""

START_SHORT_YEAR_SQL = r"""
WITH hits AS (
    SELECT filepath, row_in_file, start_date,
        regexp_extract(start_date, '([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})', 0) AS h
    FROM professional_v6
), parts AS (
    SELECT filepath, row_in_file, start_date, h,
        regexp_extract(h, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 1) AS m,
        regexp_extract(h, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 2) AS d,
        regexp_extract(h, '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{2})$', 3) AS y
    FROM hits
), txt AS (
    SELECT *, (CASE WHEN TRY_CAST(y AS INTEGER) <= 30 THEN '20' ELSE '19' END) || y || lpad(m, 2, '0')
              || lpad(d, 2, '0') AS c
    FROM parts
)
SELECT filepath, row_in_file, start_date,
       CASE WHEN h <> '' AND try_strptime(c, '%Y%m%d') IS NOT NULL THEN c END AS start_std
FROM txt
"""

DOB_MDY_VALID_SQL = r"""
WITH p AS (
    SELECT filepath, row_in_file, dob,
        CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) AS m,
        CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) AS d,
        CAST(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) AS y
    FROM professional_v5
    WHERE regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT filepath, row_in_file, dob,
    COALESCE(d >= 1 AND d <= CASE WHEN m IN (1, 3, 5, 7, 8, 10, 12) THEN 31
                                  WHEN m IN (4, 6, 9, 11) THEN 30
                                  WHEN m = 2 AND ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0) THEN 29
                                  WHEN m = 2 THEN 28 END, false) AS is_valid
FROM p
"""

START_DAY_SQL = r"""
SELECT filepath, row_in_file, start_date,
    CASE WHEN regexp_full_match(split_part(start_date, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(split_part(start_date, ' ', 1), '%Y-%m-%d') AS DATE) END AS start_day
FROM professional_v5
"""

START_US_SQL = r"""
SELECT filepath, row_in_file, start_date,
    strftime(CASE WHEN regexp_full_match(split_part(start_date, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(split_part(start_date, ' ', 1), '%Y-%m-%d') AS DATE) END,
             '%m/%d/%Y') AS start_us
FROM professional_v5
"""

NPI_CHECK_SQL = """
WITH c AS (
    SELECT provider_npi AS npi, COUNT(*) AS row_count FROM professional_v5
    WHERE provider_npi IS NOT NULL GROUP BY provider_npi
), d AS (
    SELECT npi, row_count, reverse('80840' || npi) AS r FROM c
)
SELECT npi,
    COALESCE(regexp_full_match(npi, '[12][0-9]{9}') AND list_sum(list_transform(range(15), lambda i:
        CASE WHEN i % 2 = 1 THEN
            CASE WHEN 2 * TRY_CAST(substr(r, i + 1, 1) AS INTEGER) > 9 THEN 2 * TRY_CAST(substr(r, i + 1, 1) AS INTEGER) - 9
                 ELSE 2 * TRY_CAST(substr(r, i + 1, 1) AS INTEGER) END
        ELSE TRY_CAST(substr(r, i + 1, 1) AS INTEGER) END)) % 10 = 0, false) AS is_valid,
    row_count
FROM d
"""

V6_BLANKED_SQL = """
SELECT COALESCE(COLUMNS(lambda c: c NOT IN ('hc', 'modtime', 'row_in_file')), ''), hc, modtime, row_in_file
FROM professional_v6
"""

FACILITY_FOLDED_SQL = """
SELECT filepath, row_in_file,
    COALESCE(CASE WHEN TRIM(facility_address_line1) <> '' THEN facility_address_line1 END,
             CASE WHEN TRIM(facility_address_line_1) <> '' THEN facility_address_line_1 END,
             CASE WHEN TRIM(facility_address) <> '' THEN facility_address END,
             CASE WHEN TRIM(facility_address1) <> '' THEN facility_address1 END) AS facility_address_line1,
    COALESCE(CASE WHEN TRIM(facility_name_dba) <> '' THEN facility_name_dba END,
             CASE WHEN TRIM(facility_name) <> '' THEN facility_name END) AS facility_name_dba,
    COALESCE(CASE WHEN TRIM(organization_name) <> '' THEN organization_name END,
             CASE WHEN TRIM(organization_name_legal_entity) <> '' THEN organization_name_legal_entity END)
        AS organization_name,
    COALESCE(CASE WHEN TRIM(mailing_address_line1) <> '' THEN mailing_address_line1 END,
             CASE WHEN TRIM(mailing_address_1) <> '' THEN mailing_address_1 END) AS mailing_address_line1
FROM facility_v5
"""

FACILITY_WITHOUT_JUNK_SQL = "SELECT * EXCLUDE (unnamed_56, unnamed_57) FROM facility_v5"

V6_ON_V5_COLUMNS_SQL = """
SELECT provider_npi, '' AS practice_npi, tin, first_name, middle_name, last_name, dob, ssn,
       '' AS gender, '' AS degree, specialty, speciality, '' AS practice_name_dba,
       practice_address_line1, practice_address_line2, practice_city, practice_state, practice_zip_code,
       '' AS practice_telephone, '' AS claim_remit_name, '' AS claim_remit_address_line1,
       '' AS claim_remit_city, '' AS claim_remit_state, '' AS claim_remit_zip_code,
       start_date, end_date, accepting_new_patients, employed, hide_in_directory,
       '' AS language_1, '' AS services_offered_text_or_url, '' AS unnamed_183,
       filename, iops_trading_partner_id, iops_roster_type, iops_request_create_datetime,
       filepath, hc, modtime, time_folder, master_profile, row_in_file, iops_roster_format
FROM professional_v6
"""

BAD_IDENTIFIER_ROWS_SQL = r"""
WITH r AS (
    SELECT filepath, row_in_file, provider_npi, tin,
        list_filter([
            CASE WHEN provider_npi IS NULL OR TRIM(provider_npi) = '' THEN 'npi_missing' END,
            CASE WHEN NOT (provider_npi IS NULL OR TRIM(provider_npi) = '')
                      AND NOT regexp_full_match(TRIM(provider_npi), '[0-9]{10}') THEN 'npi_malformed' END,
            CASE WHEN tin IS NULL OR TRIM(tin) = '' THEN 'tin_missing' END], lambda x: x IS NOT NULL) AS reasons
    FROM professional_v5
)
SELECT * FROM r WHERE len(reasons) > 0
"""
