"""The provider table and repaired NPIs."""

import re

from pyspark.sql import functions as F

from rosterkit.functions.text import fold_name_text
from rosterkit.operators import providers
from rosterkit.plans.profiles import LAYOUTS, npi_column
from rosterkit.plans.providers import provider_master, repair_npis


def test_every_row_is_kept_superseded_or_rejected(spark, odd, tmp_path):
    found = provider_master(spark, odd, str(tmp_path / "out"))
    report = {r.layout: r for r in spark.read.parquet(str(tmp_path / "out/report")).collect()}
    for layout in LAYOUTS:
        rows = spark.read.parquet(f"{odd}/{layout}.parquet")
        assert report[layout].read == rows.count()
        named = rows.where(F.trim(npi_column(layout)) != "")
        assert report[layout].rejected == rows.count() - named.count()
        npis = named.select(F.col(npi_column(layout)).alias("plbt_npi"), "master_profile")
        assert npis.join(found, ["plbt_npi", "master_profile"], "left_anti").isEmpty()
    assert found.count() == found.select("provider_category", "nk_plbt").distinct().count()


ROSTER = "filepath string, modtime long, row_in_file int, provider_npi string, ssn string, last_name string"


def brute_force_repair(rosters, registry):
    known = {npi: fold_name_text(name) for npi, name in registry}
    rows, people = [], {}
    for layout, found in rosters.items():
        for path, modtime, place, npi, ssn, name in found:
            folded, digits = fold_name_text(name), re.sub("[^0-9]", "", ssn or "")
            person = (digits, folded) if digits and folded else None
            right = bool(npi in known and known[npi] and known[npi] == folded)
            rows.append((layout, path, modtime, place, npi, person, right))
            if right and person:
                people.setdefault(person, set()).add(npi)
    for layout, path, modtime, place, npi, person, right in rows:
        own = people.get(person, set())
        status = "confirmed" if right else "repaired" if len(own) == 1 else "unresolved"
        yield layout, path, modtime, place, npi, next(iter(own)) if status == "repaired" else npi, status


def test_npis_are_repaired_through_the_person(spark):
    """Made-up people: a shared placeholder, a typing slip, and someone with two confirmed NPIs."""
    v5 = [("a", 1, 1, "100", "11-1", "Núñez"), ("a", 1, 2, "999", "111", "NUNEZ "), ("a", 1, 2, "999", "111", "NUNEZ "),
          ("a", 1, 3, "999", "222", "Roe"), ("a", 1, 4, None, "333", "Lee"), ("a", 1, 5, "300", "333", "Lee"),
          ("a", 1, 6, "301", "333", "lee"), ("a", 1, 7, "999", None, "Nunez"), ("a", 1, 8, "999", "", ""), ("a", 1, 9, "100", "9", "Other")]
    v6 = [("b", 2, 1, "200", "222", "roe"), ("b", 2, 2, "201", "222", "Roe"), ("b", 2, 3, "", "111", "nunez"), ("b", 2, 4, "400", "4", None)]
    registry = [("100", "NUNEZ"), ("200", "ROE"), ("300", "LEE"), ("301", "LEE"), ("400", None), ("401", "")]
    got = providers.repair_npis({"v5": spark.createDataFrame(v5, ROSTER), "v6": spark.createDataFrame(v6, ROSTER)},
                                spark.createDataFrame(registry, "npi string, provider_last_name string"))
    want = list(brute_force_repair({"v5": v5, "v6": v6}, registry))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {r[-1] for r in want} == {"confirmed", "repaired", "unresolved"}


def test_repaired_npis_of_the_tables_equal_brute_force(spark, odd, tmp_path):
    columns = ["filepath", "modtime", "row_in_file", "provider_npi", "ssn", "last_name"]
    rosters = {name: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(*columns).collect()]
               for name in ("professional_v5", "professional_v6")}
    registry = [tuple(r) for r in spark.read.parquet(f"{odd}/provider_registry.parquet").select("npi", "provider_last_name").collect()]
    got = sorted(map(tuple, repair_npis(spark, odd, str(tmp_path / "out")).collect()), key=str)
    assert got == sorted(brute_force_repair(rosters, registry), key=str)
    report = spark.read.parquet(str(tmp_path / "out/report"))
    assert report.agg(F.sum("rows")).first()[0] == len(got)
