"""Files of unknown layout, files delivered again, submission records and the compacted address master."""

import csv
import random
from collections import Counter

from pyspark.sql import functions as F

from rosterkit.operators.addresses import compact_master, same_places
from rosterkit.plans.addresses import address_master_compaction
from rosterkit.plans.deliveries import redelivered_file_changes, unknown_layout_rows
from rosterkit.sources import versions

LINES = "file_path string, modtime long, line_no int, line string"


def lines_of(spark, files):
    """``files`` maps (path, modification time) to the text of a made-up file."""
    return spark.createDataFrame([(*key, n, line) for key, text in files.items()
                                  for n, line in enumerate(text.split("\n"), 1)], LINES)


def test_each_line_is_split_by_the_delimiter_that_fits_its_header(spark):
    files = {
        ("pipes", 1): "﻿NPI|Last Name|City\n1|Doe|\"A|B\"\n\n2|Roe, Jr.|C\n1|Doe|\"A|B\"",
        ("mixed", 1): "Provider NPI|City,ST|ZIP\n1,Elm,01001\n2|Elm|01002",
        ("other", 1): "a,b\n1,2\n3|4",
        ("one", 1): "Name\nx,y\nz|w",
        ("usual", 1): "npi,city\n1,Elm",
    }
    got = {(r.file_path, r.row_in_file): (r.layout, r.fields) for r in versions.unknown_rows(lines_of(spark, files)).collect()}
    assert got == {
        ("pipes", 1): ("professional", {"npi": "1", "last_name": "Doe", "city": "A|B"}),
        ("pipes", 3): ("professional", {"npi": "2", "last_name": "Roe, Jr.", "city": "C"}),
        ("pipes", 4): ("professional", {"npi": "1", "last_name": "Doe", "city": "A|B"}),
        ("mixed", 1): ("professional", {"provider_npi": "1", "city_st": "Elm", "zip": "01001"}),
        ("mixed", 2): ("professional", {"provider_npi": "2", "city_st": "Elm", "zip": "01002"}),
        ("other", 1): ("unknown", {"a": "1", "b": "2"}), ("other", 2): ("unknown", {"a": "3", "b": "4"}),
        ("one", 1): ("unknown", {"name": "x,y"}), ("one", 2): ("unknown", {"name": "z|w"}),
    }


def test_a_file_without_its_first_line_keeps_its_rows(spark):
    lines = lines_of(spark, {("cut", 1): "npi,city\n1,Elm\n2,Oak"}).where("line_no > 1")
    assert sorted(r.fields["unnamed_1"] for r in versions.unknown_rows(lines).collect()) == ["1,Elm", "2,Oak"]


def test_no_line_of_an_unknown_file_is_lost(spark, sf_small, tmp_path):
    rows = unknown_layout_rows(spark, sf_small, str(tmp_path / "out"))
    lines = spark.read.parquet(f"{sf_small}/roster_redeliveries.parquet").union(
        spark.read.parquet(f"{sf_small}/roster_lines.parquet")).join(rows, ["file_path", "modtime"], "left_semi")
    assert rows.count() == lines.where("line_no > 1 and line <> ''").count()
    written = spark.read.parquet(str(tmp_path / "out/loaded")).count() + spark.read.parquet(str(tmp_path / "out/unknown")).count()
    assert written == rows.count()


def contents(rows):
    """By file and version: how often each row occurs, whatever its column order."""
    found = {}
    for r in rows.collect():
        content = frozenset((k, v) for k, v in r.fields.items() if v is not None)
        found.setdefault(r.file_path, {}).setdefault(r.modtime, Counter())[content] += 1
    return found


def test_changes_lead_from_the_first_version_to_the_newest(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/roster_redeliveries.parquet")
    every = contents(versions.parse_any(lines, versions.file_headers(lines)))
    changes = redelivered_file_changes(spark, sf_small, str(tmp_path / "out")).collect()
    assert changes and {r.change for r in changes} == {"added", "removed"}
    current = contents(spark.read.parquet(str(tmp_path / "out/current")))
    for path, known in every.items():
        state = Counter(known[min(known)])
        for r in sorted((r for r in changes if r.file_path == path), key=lambda r: r.modtime):
            state[frozenset(r.fields.items())] += r.copies if r.change == "added" else -r.copies
        assert all(n >= 0 for n in state.values()) and +state == current[path][max(known)]


def test_order_delimiter_and_header_case_change_nothing(spark):
    files = {("f", 1): 'NPI,City\n1,"Elm"\n2,Oak\n2,Oak', ("f", 2): "city|npi\nOak|2\nElm|1\nOak|2",
             ("f", 3): "city|npi\nOak|2\nelm|1", ("f", 4): "city|npi", ("g", 9): "npi,city\n1,Elm"}
    lines = lines_of(spark, files)
    got = versions.version_changes(versions.parse_any(lines, versions.file_headers(lines)), versions.file_versions(lines))
    assert sorted((r.modtime, r.previous_modtime, r.change, r.fields["city"], r.copies) for r in got.collect()) == [
        (3, 2, "added", "elm", 1), (3, 2, "removed", "Elm", 1), (3, 2, "removed", "Oak", 1),
        (4, 3, "removed", "Oak", 1), (4, 3, "removed", "elm", 1)]


MASTER = "crosswalk_address string, golden_address_id string, address_line1 string, address_line2 string, city string, zip_code string, first_time_folder string"


def test_spellings_of_a_place_share_one_id_and_neighbours_do_not(spark):
    rows = [("c1", "g5", "12 Main Street", "Suite 200", "Port Elm", "01001", "2019"),
            ("c2", "g2", "12 Main Street.", "Ste 200", "Port Elm", "01001-1234", "2020"),
            ("c3", "g3", "12 Main Street, Suite 200", None, "Port Elm", "01001", "2019"),
            ("c4", "g4", "14 Main Street", "Suite 200", "Port Elm", "01001", "2018"),
            ("c5", "g6", "12 Main Street", "Suite 201", "Port Elm", "01001", "2018"),
            ("c6", "g7", "12 Main Street", "Suite 200", "Port Elm", "01002", "2018"),
            ("c7", "g2", "somewhere else", None, "Oak", "09999", None)]
    master = spark.createDataFrame(rows, MASTER)
    once = compact_master(master, same_places(master))
    ids = {r.crosswalk_address: (r.golden_address_id, r.retired_golden_address_id) for r in once.collect()}
    assert ids == {"c1": ("g5", None), "c2": ("g5", "g2"), "c3": ("g5", "g3") if ids["c3"][1] else ("g3", None),
                   "c4": ("g4", None), "c5": ("g6", None), "c6": ("g7", None), "c7": ("g5", "g2")}


def test_compacting_twice_changes_nothing(spark, sf_small):
    once = address_master_compaction(spark, sf_small)
    assert once.where("retired_golden_address_id is not null").count() > 0
    assert same_places(once).where("golden_address_id <> surviving_id").count() == 0
    assert once.agg(F.count("*"), F.countDistinct("crosswalk_address")).first()[:] == (once.count(),) * 2
