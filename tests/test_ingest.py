"""Delimited splitting, header names, layout rules and the roster ingest.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from rosterkit.functions.text import split_delimited
from rosterkit.functions.text import split_delimited, unique_names

plain = st.text(alphabet=st.characters(blacklist_characters=',"\n\r', blacklist_categories=("Cs",)), max_size=6)
quoted = st.text(alphabet=st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=6)


def _render(fields):
    out = []
    for kind, text in fields:
        out.append('"' + text.replace('"', '""') + '"' if kind == "q" else text)
    return ",".join(out)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(plain.map(lambda t: ("p", t)), quoted.map(lambda t: ("q", t))), min_size=1, max_size=8))
def test_split_matches_csv_module(spark, fields):
    line = _render(fields)
    want = next(csv.reader(io.StringIO(line))) if line else [""]
    want = [None if (kind == "p" and v == "") else v for (kind, _), v in zip(fields, want)]
    got = spark.createDataFrame([(line,)], "line string").select(split_delimited(F.col("line")).alias("f")).first()["f"]
    assert got == want


def _snake(name: str) -> str:
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def _names(raw):
    names = [_snake(r) or f"unnamed_{i + 1}" for i, r in enumerate(raw)]
    out = []
    for i, n in enumerate(names):
        k = names[:i].count(n)
        out.append(n if k == 0 else f"{n}{k}")
    return out


def test_unique_names(spark):
    raw = ["Provider NPI #", "", "npi", "NPI", "npi", " Last Name (Legal) ", "", "x"]
    df = spark.createDataFrame([(raw,)], "r array<string>")
    got = df.select(unique_names(F.transform("r", lambda c: F.regexp_replace(F.regexp_replace(
        F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", ""))).alias("n")).first()["n"]
    assert got == _names(raw)


# Made-up roster files: (path, modtime, lines).
FILES = [
    ("/in/TP1/20200101T000000000/a.csv", 100, [
        "\ufeffProvider NPI #,\"First Name\",Last Name,,TIN,tin",
        "1234567893,Ann,\"Lee, Jr\",,012-34,x",
        "",
        "1234567893,Ann,Lee,junk,9,y,extra",
        "1234567893,Ann,Lee,junk,9,y,extra",
    ]),
    ("/in/TP2/20200108T000000000/b.csv", 200, [
        "tin,first_name,PROVIDER_NPI",
        "77,Bo,1000000004",
        "78,\"Q \"\"B\"\"\"",
    ]),
    ("/in/TP3/20200115T000000000/c.csv", 300, [
        "Provider NPI|First Name",
        "1,2",
    ]),
    ("/in/TP4/20200115T000000000/d.csv", 400, [
        "Facility Name (DBA),Practice NPI,NPI",
        "Clinic,1999999984,",
    ]),
]


def _lines(spark):
    rows = [(p, m, i + 1, line) for p, m, lines in FILES for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, modtime long, line_no int, line string")


def _expected():
    out = []
    for path, mtime, lines in FILES:
        raw = next(csv.reader(io.StringIO(lines[0].lstrip("\ufeff"))))
        plain_names = [_snake(r) for r in raw]
        names = _names(raw)
        fused = len(plain_names) < 2  # its one name maps to the whole line
        if fused:
            layout = "unknown"
        elif {"facility_name_dba", "facility_name"} & set(plain_names):
            layout = "facility"
        elif {"provider_npi", "npi"} & set(plain_names):
            layout = "professional"
        else:
            layout = "unknown"
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            vals = [line] if fused else next(csv.reader(io.StringIO(line)))
            fields = {n: (vals[i] if i < len(vals) and vals[i] != "" else None) for i, n in enumerate(names)}
            out.append((path, mtime, no - 1, layout, tuple(sorted(fields.items()))))
    return sorted(out, key=str)


def test_long_quoted_fields_split(spark):
    """Made-up lines with a field of 100,000 characters, one of them full of doubled quotes."""
    long, quotes = "a," * 50_000, 'q""' * 30_000
    rows = spark.createDataFrame([(f'1,"{long}",2',), (f'1,"{quotes}",2',), ('1,"a""b,2',)], "line string")
    got = [r[0] for r in rows.select(split_delimited(F.col("line"))).collect()]
    assert got[0] == ["1", long, "2"] and got[1] == ["1", 'q"' * 30_000, "2"] and got[2] == ["1", "a", "2"]
