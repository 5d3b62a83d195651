"""Recognize columns by their values, for files whose header is missing or unfamiliar.

Every value has marks: its words, its shape (``99999-9999``), and the decade if it is a date.  Loaded tables tell
how common each mark is in each target column.  A file's column scores for a target what its marks, on
average, are likelier there than elsewhere, and each file gets the best one-to-one assignment of columns to targets.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rosterkit.session import stored

# Python workers receive this module's functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNSEEN = 0.01  # a mark that a target never has counts as this share of its usual frequency
DATE_YEARS = (r"(?:^|[^0-9])(?:19|20)([0-9])[0-9](?:[^0-9]|$)", r"^(?:19|20)([0-9])[0-9][01][0-9][0-3][0-9]$",
              r"^[0-9]{1,2}[/-][0-9]{1,2}[/-]([0-9])[0-9](?:[^0-9]|$)")


def value_marks(value: Column) -> Column:
    """The marks of a value as (kind, mark, weight): each word, the shape, and the decade of a date."""
    text = F.upper(F.trim(value))
    words = F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{N}", "9"), r"\p{L}", "A"), "A{4,}", "AAAA")
    decades = [F.nullif(F.regexp_extract(text, year, 1), F.lit("")) for year in DATE_YEARS]
    mark = lambda kind, m, weight: F.struct(F.lit(kind).alias("kind"), m.alias("mark"), weight.cast("double").alias("weight"))
    return F.filter(F.concat(
        F.transform(words, lambda w: mark("word", w, 1 / F.size(words))),
        F.array(mark("shape", F.substring(shape, 1, 40), F.lit(1)), mark("decade", F.coalesce(*decades), F.lit(1)))),
        lambda m: m["mark"].isNotNull())


def mark_scores(samples: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """How telling each mark is for each target: kind, mark and scores (an array in the order of ``samples``).

    ``samples`` maps a target to tables of one column with values known to belong there.  Equal values are
    counted first, so that each is taken apart once.
    """
    values = None
    for i, tables in enumerate(samples.values()):
        for table in tables:
            part = table.select(F.lit(i).alias("target"), F.col(f"`{table.columns[0]}`").cast("string").alias("value"))
            values = part if values is None else values.unionByName(part)
    counted = values.groupBy("target", "value").agg(F.count("*").alias("rows"))
    marks = counted.select("target", "rows", F.inline(value_marks(F.col("value"))))
    targets = range(len(samples))
    own = lambda i: F.sum(F.when(F.col("target") == i, F.col("rows") * F.col("weight")).otherwise(0.0))
    sums = stored(marks.groupBy("kind", "mark").agg(*[own(i).alias(f"n{i}") for i in targets]), "mark-sums")
    totals = sums.groupBy("kind").agg(*[F.greatest(F.sum(f"n{i}"), F.lit(1.0)).alias(f"total{i}") for i in targets])
    shares = sums.join(F.broadcast(totals), "kind")
    shares = shares.select("kind", "mark", F.array(*[F.col(f"n{i}") / F.col(f"total{i}") for i in targets]).alias("shares"))
    usual = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b) / len(samples)
    return shares.withColumn("usual", usual).select("kind", "mark", F.transform(
        "shares", lambda share: F.ln((share / F.col("usual") + UNSEEN) / (1 + UNSEEN))).alias("scores"))


def best_assignment(scores: np.ndarray) -> list[int]:
    """For each row of ``scores`` the column it gets, or -1; no column twice, the sum as great as possible.

    Rows come one after the other; for every set of used columns the best sum so far is kept.
    """
    rows, columns = scores.shape
    sets = np.arange(1 << columns)
    best = np.full(len(sets), -np.inf)
    best[0] = 0
    choices = []
    for row in scores:
        after, choice = best.copy(), np.full(len(sets), -1)
        for c in np.flatnonzero(row > 0).tolist():
            having = sets[sets >> c & 1 == 1]
            total = best[having ^ 1 << c] + row[c]
            better = total > after[having]
            after[having[better]], choice[having[better]] = total[better], c
        best = after
        choices.append(choice)
    at, found = int(best.argmax()), []
    for choice in reversed(choices):
        found.append(int(choice[at]))
        at ^= 1 << found[-1] if found[-1] >= 0 else 0
    return found[::-1]


def _assign(scores: pd.Series) -> pd.Series:
    return scores.map(lambda rows: best_assignment(np.array([list(r) for r in rows], float)))


def recognize_columns(cells: DataFrame, marks: DataFrame, targets: Sequence[str], file: Sequence[str]) -> DataFrame:
    """The target of each column of each file: the ``file`` columns, position and target (NULL where none fits).

    ``cells`` has the columns ``file``, position and value; a column without filled values doesn't appear.
    """
    place = [*file, "position"]
    filled = cells.where(F.trim("value") != "")
    counted = filled.groupBy(*place, "value").agg(F.count("*").alias("rows"))
    found = counted.select(*place, "rows", F.inline(value_marks(F.col("value")))).groupBy(*place, "kind", "mark").agg(
        F.sum(F.col("rows") * F.col("weight")).alias("weight"))
    sums = found.join(marks, ["kind", "mark"]).groupBy(*place).agg(
        *[F.sum(F.col("weight") * F.col("scores")[i]).alias(f"s{i}") for i in range(len(targets))])
    sums = sums.join(counted.groupBy(*place).agg(F.sum("rows").alias("rows")), place)
    scores = F.array(*[F.col(f"s{i}") / F.col("rows") for i in range(len(targets))])
    files = sums.groupBy(*file).agg(F.sort_array(F.collect_list(F.struct("position", scores.alias("scores")))).alias("columns"))
    chosen = files.select(*file, "columns", pandas_udf(_assign, "array<int>")(F.col("columns.scores")).alias("chosen"))
    names = F.array(*map(F.lit, targets))
    return chosen.select(*file, F.inline(F.arrays_zip(F.col("columns.position").alias("position"), F.col("chosen").alias("chosen")))).select(
        *place, F.when(F.col("chosen") >= 0, F.get(names, F.col("chosen"))).alias("target"))
