"""The whole roster consolidation: raw files to deduplicated, merged provider,
billing, address and error tables, published as files and catalog tables.

Steps:

1. load raw files not yet in the layout tables, fold their drifting header
   names onto layout columns, and append them to the matching layout;
   rows of unknown layout, and the list of files whose header can't be split, get tables of their own;
2. route rows with missing or malformed identifiers to an error table;
3. keep the newest row per key in each layout;
4. extend the address master with new addresses;
5. merge v5 and v6 professionals (per-column rules) and facilities;
6. build one provider table with every location delivered, derive billing rows and
   flag NPIs the public registry lacks;
7. publish every table as Parquet and as a catalog table.

Every step is a DataFrame plan.  The parsed new files and every published
table are written to the output folder and read back by later steps, which
cuts the plans' lineage between steps; the layout tables themselves are never
copied.
"""

from __future__ import annotations

import os
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.addresses import CLAIM_REMIT, PRACTICE
from rosterkit.functions.text import first_non_blank, is_blank
from rosterkit.operators.addresses import attach_address_ids, extend_address_master
from rosterkit.operators.entities import billing_rows
from rosterkit.operators.merge import merge_versions
from rosterkit.operators.providers import merged_providers
from rosterkit.operators.ranking import newest_delivery
from rosterkit.operators.shaping import identifier_rules, quarantine
from rosterkit.operators.enrich import attach_request_metadata, enrich_from_registry
from rosterkit.plans.entities import layout_addresses
from rosterkit.plans.merging import (FACILITY_KEY, FACILITY_RULES, PROFESSIONAL_KEY, PROFESSIONAL_RULES,
                                     PROFESSIONAL_V5_KEY, facility_v5_view, facility_v6_view, professional_view)
from rosterkit.plans.profiles import LAYOUTS, npi_column
from rosterkit.plans.providers import provider_offers
from rosterkit.session import fresh_path, read_table
from rosterkit.sinks.tables import write_catalog_table
from rosterkit.sources import ingest as ing
from rosterkit.sources.lineage import stamp_from_path

# Header names (after normalisation) that feed each layout column, in order of preference.
PROFESSIONAL_FIELDS: Mapping[str, Sequence[str]] = {
    "provider_npi": ("provider_npi", "npi"),
    "practice_npi": ("practice_npi", "group_npi"),
    "tin": ("tin", "billing_tin", "tax_id"),
    "first_name": ("first_name", "firstname"),
    "last_name": ("last_name", "last_name_legal", "lastname"),
    "dob": ("dob", "date_of_birth", "birthdate"),
    "specialty": ("specialty", "speciality", "primary_specialty"),
    "practice_address_line1": ("practice_address_line1", "practice_address_line_1", "practice_address"),
    "practice_city": ("practice_city", "city"),
    "practice_state": ("practice_state", "state"),
    "practice_zip_code": ("practice_zip_code", "zip_code", "zip"),
    "start_date": ("start_date", "effective_date"),
}
FACILITY_FIELDS: Mapping[str, Sequence[str]] = {
    "practice_npi": ("practice_npi", "group_npi", "npi"),
    "tin": ("tin", "billing_tin", "tax_id"),
    "facility_name_dba": ("facility_name_dba", "facility_name"),
    "facility_address_line1": ("facility_address_line1", "practice_address_line1", "practice_address_line_1",
                               "practice_address"),
    "facility_city": ("facility_city", "practice_city", "city"),
    "facility_state": ("facility_state", "practice_state", "state"),
    "facility_zip_code": ("facility_zip_code", "practice_zip_code", "zip_code", "zip"),
    "start_date": ("start_date", "effective_date"),
}
LINEAGE = ("filename", "filepath", "time_folder", "master_profile")
# A file whose name tells no version and whose header has any of these names is a version-6 layout.
V6_MARKS = ("birthdate", "practice_tin", "network", "caqh")
PARTNER_SEGMENT = r"(?:^|/)(TP[0-9]+)(?:/|$)"


def fold_fields(rows: DataFrame, fields: Mapping[str, Sequence[str]]) -> list:
    """Layout columns from the ``fields`` map: first non-blank of each column's header names."""
    m = F.col("fields")
    out = []
    for col, names in fields.items():
        vals = [F.element_at(m, F.lit(n)) for n in names]
        out.append(F.coalesce(*[F.when(~is_blank(v), v) for v in vals]).alias(col))
    return out


def tag_new_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Parsed rows of new files with their file's header names attached."""
    names = headers.select(*ing.FILE_KEY, F.col("names").alias("__names"))
    return rows.join(names, list(ing.FILE_KEY))


def conform_new_files(tagged: DataFrame, targets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of new files (from :func:`tag_new_rows`) as rows of the four layout tables
    (absent columns NULL)."""
    path = F.col("file_path")
    marked = F.arrays_overlap("__names", F.array(*map(F.lit, V6_MARKS)))
    named = F.regexp_extract(F.lower(F.substring_index(path, "/", -1)), r"_v([56])(?:[^0-9]|$)", 1)
    is_v6 = F.when(named != "", named == "6").otherwise(marked)  # the file's name tells; else its header does
    lineage = [
        F.substring_index(path, "/", -1).alias("filename"), path.alias("filepath"),
        F.hash(path).alias("hc"), F.col("modtime"), stamp_from_path(path).alias("time_folder"),
        F.regexp_extract(path, PARTNER_SEGMENT, 1).alias("master_profile"), F.col("row_in_file"),
    ]
    out = {}
    for layout, kind, fields, v6 in (("professional_v5", "professional", PROFESSIONAL_FIELDS, False),
                                     ("professional_v6", "professional", PROFESSIONAL_FIELDS, True),
                                     ("facility_v5", "facility", FACILITY_FIELDS, False),
                                     ("facility_v6", "facility", FACILITY_FIELDS, True)):
        picked = tagged.where((F.col("layout") == kind) & (is_v6 if v6 else ~is_v6))
        target = targets[layout]
        same = {f.name: (f.name,) for f in target.schema.fields if f.dataType.typeName() == "string"
                and f.name not in LINEAGE}
        shaped = picked.select(*fold_fields(picked, {**same, **fields}), *lineage)
        cols = []
        for f in target.schema.fields:
            cols.append(F.col(f.name).cast(f.dataType) if f.name in shaped.columns
                        else F.lit(None).cast(f.dataType).alias(f.name))
        out[layout] = shaped.select(*cols)
    return out


def _publish(spark: SparkSession, df: DataFrame, out: str, name: str, catalog_prefix: str,
             counts: dict[str, int]) -> DataFrame:
    """Write ``df`` as catalog table and files; record its row count from the written files."""
    path = os.path.join(out, name)
    write_catalog_table(df, f"{catalog_prefix}{name}", path)
    back = spark.read.parquet(path)
    counts[name] = back.count()
    return back


def consolidate(spark: SparkSession, root: str, out: str, catalog_prefix: str = "roster_") -> DataFrame:
    """Run the consolidation over the tables in ``root``; publish under ``out``.

    Returns one row per published table with its row count.
    """
    tables = {name: read_table(spark, root, name) for name in LAYOUTS}
    lines = read_table(spark, root, "roster_lines")

    # 1. New raw files, parsed once, folded onto the layouts.
    loaded = ing.loaded_files(list(tables.values()))
    new_lines = ing.new_file_lines(lines, loaded)
    parsed_path = os.path.join(out, "_staged", "new_rows")
    tag_new_rows(ing.ingest_lines(new_lines), ing.headers(new_lines)).write.mode("overwrite").parquet(parsed_path)
    extra = conform_new_files(spark.read.parquet(parsed_path), tables)
    staged = {name: df.unionByName(extra[name]) for name, df in tables.items()}

    v6_tin = first_non_blank(F.col("tin"), F.col("practice_tin"))
    staged["professional_v6"] = staged["professional_v6"].withColumn("tin", v6_tin)

    published = {}
    counts: dict[str, int] = {}
    parsed = spark.read.parquet(parsed_path)
    unknown = parsed.where(~F.col("layout").isin("professional", "facility")).drop("__names")
    _publish(spark, unknown, out, "unknown_layout", catalog_prefix, counts)
    _publish(spark, ing.fused_headers(new_lines), out, "unsplit_headers", catalog_prefix, counts)
    # 2. Errors, 3. dedup.
    errors = None
    clean = {}
    for name, df in staged.items():
        good, bad = quarantine(df, identifier_rules(npi_column(name), "tin"))
        bad = bad.select(F.lit(name).alias("layout"), "filepath", "row_in_file", npi_column(name), "tin", "reasons")
        bad = bad.withColumnRenamed(npi_column(name), "npi")
        errors = bad if errors is None else errors.unionByName(bad)
        clean[name] = good
    published["roster_errors"] = _publish(spark, errors, out, "roster_errors", catalog_prefix, counts)
    dedup = {
        "professional_v5": newest_delivery(clean["professional_v5"], PROFESSIONAL_V5_KEY),
        "professional_v6": newest_delivery(clean["professional_v6"], ["provider_npi", "master_profile", "tin"]),
        "facility_v5": newest_delivery(facility_v5_view(clean["facility_v5"]), FACILITY_KEY),
        "facility_v6": newest_delivery(facility_v6_view(clean["facility_v6"]), FACILITY_KEY),
    }
    for name, df in dedup.items():
        published[f"{name}_dedup"] = _publish(spark, df, out, f"{name}_dedup", catalog_prefix, counts)
    dd = {name: published[f"{name}_dedup"] for name in dedup}

    # 4. Address master.
    master = read_table(spark, root, "address_master")
    sources = layout_addresses(staged)
    published["address_master"] = _publish(spark, extend_address_master(master, sources), out, "address_master",
                                           catalog_prefix, counts)
    master2 = published["address_master"]

    # 5. Merges.
    p5 = newest_delivery(professional_view(dd["professional_v5"], False), PROFESSIONAL_KEY)
    p6 = newest_delivery(professional_view(dd["professional_v6"], True), PROFESSIONAL_KEY)
    published["professional_merged"] = _publish(
        spark, merge_versions(p5, p6, PROFESSIONAL_KEY, PROFESSIONAL_RULES, unique_keys=True), out,
        "professional_merged", catalog_prefix, counts)
    published["facility_merged"] = _publish(
        spark, merge_versions(dd["facility_v5"], dd["facility_v6"], FACILITY_KEY, FACILITY_RULES, pad={"network": ""},
                              unique_keys=True), out, "facility_merged", catalog_prefix, counts)

    # 6. Providers, billing, registry flags.
    providers = merged_providers(provider_offers(staged, master2, os.path.join(out, "_staged", "providers")))
    providers = attach_request_metadata(providers, read_table(spark, root, "roster_requests"))
    providers = enrich_from_registry(providers, read_table(spark, root, "provider_registry"), {},
                                     key="plbt_npi", found="in_registry", spread=("filename", "row_in_file"))
    published["providers"] = _publish(spark, providers, out, "providers", catalog_prefix, counts)
    published["billing"] = _publish(spark, billing_rows(dd["professional_v6"], dd["facility_v6"], master2), out,
                                    "billing", catalog_prefix, counts)
    claim = attach_address_ids(dd["professional_v5"], master2, [PRACTICE, CLAIM_REMIT],
                               spread=["filepath", "row_in_file"])
    published["professional_addresses"] = _publish(spark, claim, out, "professional_addresses", catalog_prefix,
                                                   counts)

    # 7. Report: row counts of the written tables.
    return spark.createDataFrame(list(counts.items()), "table string, rows bigint")


def roster_consolidation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consolidate all roster deliveries; returns row counts of the published tables."""
    return consolidate(spark, root, out or fresh_path(spark, "consolidated"))
