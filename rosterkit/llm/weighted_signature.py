"""Document fingerprints whose agreement estimates generalised Jaccard similarity.

The terms of a text are its words, weighted by how often they occur.  Consistent weighted
sampling draws, from gamma and uniform variates that depend on term and bin alone, one weighted
term for each of ``SAMPLES`` bins; two texts draw the same one with the probability of their
generalised Jaccard similarity (sum of the lesser weights over sum of the greater).  The
occurrences of a term are dealt over the bins by hash of term and count, so bins weigh about
the same, and common occurrences of two texts share a bin.  Everything is DataFrame functions,
and all terms of a text stay in the task that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
CODE_DIGITS = 4  # hexadecimal, for each sample
EMPTY = "." * CODE_DIGITS


def _uniforms(code: Column) -> tuple[Column, Column]:
    """Two numbers strictly between 0 and 1 from a 64-bit hash."""
    scale = F.lit(2.0**-32)
    return ((F.shiftrightunsigned(code, 32) + F.lit(0.5)) * scale,
            (code.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) * scale)


def _gamma(code: Column) -> Column:
    """A variate of the gamma distribution of shape 2."""
    a, b = _uniforms(code)
    return -F.ln(a * b)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", clustered_by: str | None = None) -> DataFrame:
    """One row per ``keys`` value: the keys and ``fingerprint``, ``SAMPLES`` codes of four characters.

    A text without words, or NULL, has only empty codes; texts of equal keys count as one text.  The input is
    shuffled by the keys once, unless it is already hash-partitioned by the key ``clustered_by``.
    """
    rows = texts.select(*keys, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+").alias("words"))
    if clustered_by is None:
        rows = rows.repartition(*keys)
    terms = (rows.select(*keys, F.explode("words").alias("word"))
             .select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
             .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("weight"))
             .select(*keys, "term", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))).alias("nth"))
             .select(*keys, "term", F.when(F.col("term").isNotNull(), F.pmod(F.xxhash64("term", "nth"), F.lit(SAMPLES)))
                     .cast("int").alias("bin"))
             .groupBy(*keys, "term", "bin").agg(F.count(F.lit(1)).alias("weight")))
    r, c = _gamma(F.xxhash64("term", "bin", F.lit(1))), _gamma(F.xxhash64("term", "bin", F.lit(2)))
    beta = _uniforms(F.xxhash64("term", "bin", F.lit(3)))[0]
    drawn = (terms.select(*keys, "term", "bin", F.ln(F.col("weight").cast("double")).alias("log_weight"), r.alias("r"),
                          c.alias("c"), beta.alias("beta"))
             .withColumn("step", F.floor(F.col("log_weight") / F.col("r") + F.col("beta")))
             .select(*keys, "bin",
                     F.xxhash64("term", "step").bitwiseAND(F.lit(16**CODE_DIGITS - 1)).alias("code"),
                     (F.ln("c") - F.col("r") * (F.col("step") - F.col("beta") + 1)).alias("rank")))
    samples = drawn.groupBy(*keys, "bin").agg(F.min_by("code", "rank").alias("code"))
    found = samples.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("bin").isNotNull(), F.struct("bin", "code")))).alias("codes"))
    code = lambda i: F.coalesce(F.lpad(F.hex(F.element_at("codes", i)), CODE_DIGITS, "0"), F.lit(EMPTY))
    bins = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    return found.select(*keys, F.array_join(F.transform(bins, code), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two texts by their fingerprints, 0 to 1; two texts without words are alike."""
    at = lambda text, i: F.substr(text, i * CODE_DIGITS + 1, F.lit(CODE_DIGITS))
    bins = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    used = F.size(F.filter(bins, lambda i: (at(a, i) != EMPTY) | (at(b, i) != EMPTY)))
    same = F.size(F.filter(bins, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != EMPTY)))
    return F.when(used == 0, 1.0).otherwise(same / F.greatest(used, F.lit(1)))
