"""Attribute history and dropped providers on rows built for the test."""

from __future__ import annotations

from rosterkit.plans.history import attribute_history, dropped_from_latest, professional_facts

SCHEMA = ("provider_npi string, master_profile string, time_folder string, modtime long, filepath string, "
          "row_in_file int, specialty string, fk_practice_crosswalk_address string, tin_key string, end_date string")


def _row(npi, tp, stamp, spec, tin="1", modtime=1, row=1):
    return (npi, tp, stamp, modtime, "f", row, spec, "A|B", tin, None)


def test_history_stretches(spark):
    rows = [_row("1", "TP1", "20200101", "x"), _row("1", "TP1", "20200108", "x"),
            _row("1", "TP1", "20200115", "y"), _row("1", "TP1", "20200115", "x", modtime=0),
            _row("1", "TP1", "20200122", "x"), _row("1", "TP1", None, "z"),
            _row("2", "TP1", "20200101", None), _row("2", "TP1", "20200108", None)]
    got = sorted(tuple(r) for r in attribute_history(spark.createDataFrame(rows, SCHEMA))
                 .select("provider_npi", "specialty", "valid_from", "valid_to", "deliveries").collect())
    assert got == [("1", "x", "20200101", "20200115", 2), ("1", "x", "20200122", None, 1),
                   ("1", "y", "20200115", "20200122", 1), ("2", None, "20200101", None, 2)]


def test_dropped_providers(spark):
    rows = [_row("1", "TP1", "20200101", "x"), _row("2", "TP1", "20200101", "x"), _row("2", "TP1", "20200108", "x"),
            _row("3", "TP1", "20200115", "x"), _row(" ", "TP1", "20200101", "x"), _row("4", "TP2", "20200101", "x"),
            _row("5", "TP1", None, "x")]
    got = sorted(tuple(r) for r in dropped_from_latest(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("TP1", "1", "20200101", "20200115", 2), ("TP1", "2", "20200108", "20200115", 1)]


def test_deactivated_in_deliveries(spark):
    from rosterkit.plans.history import deactivated_in_deliveries

    stacked = spark.createDataFrame([
        ("professional_v5", "1", "TP1", "20200101T000000000"), ("professional_v5", "1", "TP1", "20200301T000000000"),
        ("professional_v5", "1", "TP1", "20200301T000000000"), ("facility_v6", "2", "TP2", "20190101T000000000"),
        ("professional_v6", "3", "TP1", None), ("professional_v6", None, "TP1", "20200301T000000000"),
    ], "layout string, npi string, master_profile string, time_folder string")
    registry = spark.createDataFrame([("1", "2/1/2020", "9"), ("2", "1/1/2020", None), ("3", "1/1/2000", None),
                                      ("4", "junk", None)],
                                     "npi string, npi_deactivation_date string, replacement_npi string")
    got = [tuple(r) for r in deactivated_in_deliveries(stacked, registry).collect()]
    import datetime as dt
    assert got == [("professional_v5", "1", "TP1", dt.date(2020, 2, 1), "9", 2, "20200301T000000000",
                    "20200301T000000000")]


def test_rows_without_an_npi_belong_to_no_provider(spark):
    kinds = "provider_npi string, tin string, practice_tin string, specialty string, speciality string, " \
        "master_profile string, time_folder string, modtime long, filepath string, row_in_file int, end_date string, " \
        "practice_address_line1 string, practice_address_line2 string, practice_city string, practice_state string, " \
        "practice_zip_code string"
    rows = spark.createDataFrame([(npi, *[None] * 15) for npi in ("1", None, "", "  ")], kinds)
    assert [r.provider_npi for r in professional_facts(rows, rows).collect()] == ["1", "1"]
