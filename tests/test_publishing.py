"""The delivery gate, the member directory and the billing table on small rows made up for the tests."""

import datetime
import random

from pyspark.sql import functions as F

from rosterkit.operators import gate, publishing
from rosterkit.plans.deliveries import delivery_gate
from rosterkit.plans.publishing import billing_master


def brute_force_gate(rows):
    sent = {}
    for partner, stamp, npi in rows:
        sent.setdefault((partner, stamp), set()).update([npi.strip()] if npi and npi.strip() else [])
    bases = {}
    for partner, stamp in sorted(sent, key=lambda d: (d[0], d[1] is None, d[1] or "")):
        npis = sent[partner, stamp]
        if stamp is None:
            yield partner, stamp, len(npis), None, None, None, "held"
            continue
        base = bases.get(partner)
        kept = None if base is None else len(npis & sent[partner, base])
        held = base is not None and 2 * kept < len(sent[partner, base])
        yield partner, stamp, len(npis), base, None if base is None else len(sent[partner, base]), kept, "held" if held else "accepted"
        if not held:
            bases[partner] = stamp


def test_gate_equals_judging_one_delivery_after_the_other(spark):
    rng = random.Random(5)
    rows = [("Q", None, "1"), ("Q", None, " "), ("E", "01", ""), ("E", "02", "1"), ("E", "03", None), ("E", "04", "1 ")]
    for partner in "ABCDEFGH":
        known = [str(n) for n in range(30)]
        for week in range(10, 40):
            share = rng.choice([1, 1, 0.9, 0.6, 0.45, 0.1])
            if rng.random() < 0.1:  # other providers from here on
                known = [str(rng.randrange(60)) for _ in range(30)]
            rows += [(partner, str(week), n) for n in known if rng.random() < share] + [(partner, str(week), "")]
    df = spark.createDataFrame(rows + rows[:50], "master_profile string, time_folder string, npi string")
    got = gate.judge_deliveries(gate.delivered_npis({"made_up": (df, "npi")})).drop("layout")
    want = sorted(brute_force_gate(rows), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want
    held = [r for r in want if r[-1] == "held"]
    assert len(held) > 20 and any(a[3] == b[3] and a[3] for a, b in zip(held, held[1:]))  # several held against one base


def test_gate_parts_the_rows(spark, odd, tmp_path):
    verdicts = delivery_gate(spark, odd, str(tmp_path / "out"))
    for layout in ("professional_v5", "facility_v5"):
        rows, parted = spark.read.parquet(f"{odd}/{layout}.parquet"), spark.read.parquet(str(tmp_path / f"out/rows/{layout}"))
        assert parted.drop("verdict").exceptAll(rows).isEmpty() and parted.count() == rows.count()
        assert parted.select("verdict").distinct().count() == verdicts.where(F.col("layout") == layout).select("verdict").distinct().count()


def test_delivered_days(spark):
    days = {"1/2/2020": (2020, 1, 2), "01/02/20": (2020, 1, 2), "2020-1-2": (2020, 1, 2), "02-01-2020": (2020, 1, 2), "20200102": (2020, 1, 2),
            " 1/2/2020 10:15": (2020, 1, 2), "2/30/2020": None, "00/00/0000": None, "N/A": None, "": None, None: None, "1/2/202": None,
            "2020-13-01": None}
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = {r.d: r.day for r in df.select("d", publishing.delivered_day(F.col("d")).alias("day")).collect()}
    assert got == {d: day and datetime.date(*day) for d, day in days.items()}


ROSTER = """provider_npi string, master_profile string, practice_address_line1 string, practice_address_line2 string, practice_city string,
    practice_state string, practice_zip_code string, time_folder string, modtime long, filepath string, row_in_file int, first_name string,
    last_name string, specialty string, speciality string, accepting_new_patients string, hide_in_directory string, end_date string"""


def roster_row(npi, partner, street, stamp, first="A", specialty=None, accepting=None, hide=None, end=None):
    return (npi, partner, street, None, "C", "S", "1", stamp, 1, "f", 1, first, "L", specialty, " x ", accepting, hide, end)


def test_directory_hides_ends_and_merges(spark):
    v5 = [roster_row("1", "P", "a", "1", "old", "b", "yes"), roster_row("1", "P", "a", "2", "tied"), roster_row("1", "Q", "A ", "1", "q", "c", " Y"),
          roster_row("1", "P", "hidden", "2"), roster_row("1", "Q", "hidden", "1", hide="TRUE", end="1/1/2019"),
          roster_row("1", "P", "ended", "2", end="12/31/2019"), roster_row("1", "P", "open", "2", end="1/1/2020"),
          roster_row("2", "P", "a", "1"), roster_row("3", "P", "a", "1"), roster_row(None, "P", "a", "1"), roster_row("1", "P", " ", "1")]
    v6 = [roster_row("1", "P", "a", "2", "new", "")]
    registry = spark.createDataFrame([("1", None), ("2", "1/1/2015")], "npi string, npi_deactivation_date string")
    got = publishing.directory_entries({5: spark.createDataFrame(v5, ROSTER), 6: spark.createDataFrame(v6, ROSTER)}, registry,
                                       F.lit("2020-01-01").cast("date"))
    assert sorted(map(tuple, got.collect())) == [
        ("1", "A||C|S|1", "new", "L", ["c", "x"], True), ("1", "OPEN||C|S|1", "A", "L", ["x"], False)]


def test_billing_addresses_are_in_the_written_master(spark, odd, tmp_path):
    billing = billing_master(spark, odd, str(tmp_path / "out"))
    master = spark.read.parquet(str(tmp_path / "out/address_master"))
    for c in ("fk_practice_golden_address_id", "fk_claim_remit_golden_address_id"):
        ids = billing.where(F.col(c).isNotNull()).select(F.col(c).alias("golden_address_id"))
        assert not ids.isEmpty() and ids.join(master, "golden_address_id", "left_anti").isEmpty()
    rejected = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert rejected.where("trim(plt_npi) <> ''").isEmpty() and not rejected.isEmpty()
