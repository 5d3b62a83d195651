"""Address keys and NULL-key spreading."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rosterkit.functions.addresses import CLAIM_REMIT, PRACTICE, crosswalk_key, golden_id, role_crosswalk
from rosterkit.operators.addresses import attach_address_ids, spread_null_key


def test_crosswalk_and_golden_id(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(" 12 Main St. ", None, "port elm", "me", "01972-1234"),
                                ("12 MAIN ST", "", "PORT ELM", "ME", "01972")],
                               "l1 string, l2 string, city string, state string, zip string")
    parts = [F.col(c) for c in df.columns]
    rows = df.select(crosswalk_key(*parts).alias("cw"), golden_id(*parts).alias("gid")).collect()
    assert rows[0]["cw"] == "12 MAIN ST.||PORT ELM|ME|01972-1234"
    assert rows[1]["cw"] == "12 MAIN ST||PORT ELM|ME|01972"
    want = hashlib.sha256("12 MAIN ST||PORT ELM|ME|01972".encode("utf-8")).hexdigest()
    assert rows[0]["gid"] == rows[1]["gid"] == want


def test_blank_first_line_gives_no_key(spark):
    cols = [PRACTICE.line1, PRACTICE.line2, PRACTICE.city, PRACTICE.state, PRACTICE.zip_code]
    df = spark.createDataFrame([("  ", "x", "c", "s", "z"), (None, "x", "c", "s", "z"), ("1 A", None, "c", "s", "z")],
                               ", ".join(f"{c} string" for c in cols))
    got = [r["k"] for r in df.select(role_crosswalk(PRACTICE).alias("k")).collect()]
    assert got == [None, None, "1 A||C|S|Z"]


def test_spread_keys_are_distinct_and_match_nothing(spark):
    df = spark.range(1000).select(F.lit(None).cast("string").alias("k"), F.col("id"))
    keys = df.select(spread_null_key(F.col("k"), F.col("id")).alias("s"))
    assert keys.distinct().count() == 1000
    assert keys.where(~F.col("s").startswith("\u0000")).count() == 0
    kept = spark.createDataFrame([("a", 1)], "k string, id long").select(spread_null_key(F.col("k"), F.col("id")))
    assert kept.first()[0] == "a"


def test_extend_master_keeps_ids_and_adds_new(spark):
    from rosterkit.functions.addresses import PRACTICE
    from rosterkit.operators.addresses import MASTER_COLUMNS, address_candidates, extend_address_master

    master = spark.createDataFrame([("1 A||C|S|Z", "old-id", "1 A", None, "C", "S", "Z", "u", "2019")],
                                   ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    cols = [PRACTICE.line1, PRACTICE.line2, PRACTICE.city, PRACTICE.state, PRACTICE.zip_code, "time_folder"]
    # Made-up roster addresses.
    roster = spark.createDataFrame([("1 a ", None, "c", "s", "z", "2020"), ("2 B.", "", "c", "s", "12345-6789", "2021"),
                                    ("2 b.", None, "C", "S", "12345-6789", None), ("  ", None, "c", "s", "z", "2020"),
                                    ("2 B.", None, "C", "S", "12345-6789", "2019")],
                                   ", ".join(f"{c} string" for c in cols))
    out = {r["crosswalk_address"]: r for r in
           extend_address_master(master, {"roster": address_candidates(roster, PRACTICE)}).collect()}
    assert set(out) == {"1 A||C|S|Z", "2 B.||C|S|12345-6789"}
    assert out["1 A||C|S|Z"]["golden_address_id"] == "old-id"
    new = out["2 B.||C|S|12345-6789"]
    assert new["golden_address_id"] == hashlib.sha256("2 B||C|S|12345".encode("utf-8")).hexdigest()
    assert (new["address_line1"], new["address_line2"], new["zip_code"]) == ("2 B.", None, "12345-6789")
    assert new["first_time_folder"] == "2019" and new["legacy_ulid"] is None


def test_new_addresses_name_their_sources(spark):
    from rosterkit.operators.addresses import MASTER_COLUMNS, new_addresses

    master = spark.createDataFrame([("old",) * len(MASTER_COLUMNS)], ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    cols = ["address_line1", "address_line2", "city", "state", "zip_code", "time_folder", "crosswalk_address"]
    # Made-up roster addresses.
    rows = lambda *keys: spark.createDataFrame([("1 A", None, "c", "s", "z", "2020", k) for k in keys],
                                               ", ".join(f"{c} string" for c in cols))
    found = new_addresses(master, {"first": rows("x", "old", "x"), "second": rows("y", "x")})
    assert {r["crosswalk_address"]: r["found_in"] for r in found.collect()} == {"x": ["first", "second"], "y": ["second"]}


def test_only_rows_with_a_remit_address_are_joined_for_it(spark):
    # Made-up rows: both addresses, a blank or missing remit address, none at all, one repeated row.
    cols = [c for role in (PRACTICE, CLAIM_REMIT) for c in (role.line1, role.city)]
    parts = {c: F.lit(None).cast("string") for role in (PRACTICE, CLAIM_REMIT)
             for c in (role.line2, role.state, role.zip_code) if c}
    rows = spark.createDataFrame([(1, "1 a", "c", "2 b", "c"), (2, "1 a", "c", " ", "c"), (3, "1 A", "C", None, None),
                                  (4, None, None, None, None), (5, None, None, "2 b", "c"), (5, None, None, "2 b", "c"),
                                  (6, "9 z", "c", "9 z", "c")], "id int, " + ", ".join(f"{c} string" for c in cols))
    keys = ["1 A||C||", "2 B||C||"]
    master = spark.createDataFrame(list(zip(keys, "pr")), "crosswalk_address string, golden_address_id string")
    got = attach_address_ids(rows.withColumns(parts), master, [PRACTICE, CLAIM_REMIT])
    added = [f"fk_{role.name}_{c}" for role in (PRACTICE, CLAIM_REMIT) for c in ("crosswalk_address", "golden_address_id")]
    assert got.columns[-4:] == added
    (p, r), z = keys, "9 Z||C||"
    assert sorted(map(tuple, got.select("id", *added).collect()), key=lambda row: row[0]) == [
        (1, p, "p", r, "r"), (2, p, "p", None, None), (3, p, "p", None, None), (4, None, None, None, None),
        (5, None, None, r, "r"), (5, None, None, r, "r"), (6, z, None, z, None)]
    assert "Union" in got._jdf.queryExecution().optimizedPlan().toString()  # of joined rows and those that need no join
