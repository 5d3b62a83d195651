"""Upserts into the published provider table, on rows built for the test."""

from __future__ import annotations

CURRENT = ("plt_id long, plt_npi string, provider_npi string, entity_type_code string, tpid string, tin string, "
           "tin_type string, fk_practice_golden_address_id string, meta_time_folder string, meta_modtime long")
SOURCE = ("provider_npi string, master_profile string, tin string, practice_tin string, time_folder string, "
          "modtime long, filepath string, row_in_file int")


def _professionals(spark, rows):
    cols = ["provider_npi", "master_profile", "tin", "practice_tin", "practice_npi", "practice_address_line1",
            "practice_address_line2", "practice_city", "practice_state", "practice_zip_code", "time_folder",
            "modtime", "filepath", "row_in_file", "filename"]
    schema = ", ".join(f"{c} {'long' if c == 'modtime' else 'int' if c == 'row_in_file' else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_billing_rows_rules(spark):
    from rosterkit.operators.entities import billing_rows

    # Made-up providers for the test.
    pro = _professionals(spark, [
        ("1", "TP1", " 111 ", "111", "9", "1 A", None, "C", "S", "Z", "20200101", 1, "f", 1, "a.csv"),
        ("2", "TP1", "222", " ", "9", "", None, "C", "S", "Z", "20200101", 1, "f", 2, "a.csv"),
        ("2", "TP1", "222", None, "9", "", None, "C", "S", "Z", "20200108", 1, "f", 3, "b.csv"),
    ])
    fac = spark.createDataFrame([("7", "TP1", "333", "1 A", None, "C", "S", "Z", "20200101", 1, "g", 1, "c.csv")],
                                "practice_npi string, master_profile string, tin string, facility_address_line1 string, "
                                "facility_address_line2 string, facility_city string, facility_state string, "
                                "facility_zip_code string, time_folder string, modtime long, filepath string, "
                                "row_in_file int, filename string")
    master = spark.createDataFrame([("1 A||C|S|Z", "gid1")], "crosswalk_address string, golden_address_id string")
    got = sorted(tuple(r) for r in billing_rows(pro, fac, master).select(
        "plt_npi", "tin", "tin_type", "fk_practice_golden_address_id", "meta_file_name", "nk_plbt").collect())
    assert got == [("1", "111", "practice", "gid1", "a.csv", "1##TP1##gid1##111"),
                   ("2", "222", "provider", None, "b.csv", "2##TP1####222"),
                   ("7", "333", "practice", "gid1", "c.csv", "7##TP1##gid1##333")]


def test_unify_moves_facility_address_into_practice_columns(spark):
    from rosterkit.operators.entities import unify_entities

    pro = _professionals(spark, [("1", "TP1", "111", None, "9", "1 A", None, "C", "S", "Z", "2020", 1, "f", 1, "a")])
    fac = spark.createDataFrame([("7", "TP1", "333", "1 A", None, "C", "S", "Z", "c", 4)],
                                "practice_npi string, master_profile string, tin string, facility_address_line1 string, "
                                "facility_address_line2 string, facility_city string, facility_state string, "
                                "facility_zip_code string, filename string, row_in_file int")
    master = spark.createDataFrame([("1 A||C|S|Z", "gid1")], "crosswalk_address string, golden_address_id string")
    got = {r["plbt_npi"]: r for r in unify_entities(pro, fac, master).collect()}
    assert got["7"]["provider_category"] == "facility" and got["7"]["entity_type_code"] == "2"
    assert got["7"]["provider_npi"] is None and got["7"]["practice_address_line1"] == "1 A"
    assert got["7"]["nk_plbt"] == "7##gid1##TP1##333" and got["1"]["nk_plbt"] == "1##gid1##TP1##111"
