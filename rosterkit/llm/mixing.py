"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target in words.  Whole copies of the source come first; the words
still missing are drawn as a sample without replacement in which longer documents are
likelier: each has a chance in proportion to its length, such that the missing words are
expected; documents rank by random odds divided by the odds of that chance, and the lowest
ranks are taken until the missing words are reached.  The ranking needs no global sort:
word sums over fixed rank cells show the one cell per source in which the sample ends, and
only that cell is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.session import fresh_path, read_table, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANK_CELLS = 4096
BANDS = 8  # for each doubling of the size
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source (columns source, source_size): the target in words.

    Sources, ordered by code point with NULL last, weigh ``weights`` in turn and share the sum of all sizes.
    No target exceeds ``most`` times its source; the excess goes to the others by weight.  With sources
    ordered by how soon they reach that bound, the bounded ones are a prefix, found by running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    soonest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = (soonest.rowsBetween(Window.unboundedPreceding, -1),
                      soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (sizes.withColumn("weight", weight)
            .withColumn("rate", left / F.sum("weight").over(onward))  # words a unit of weight, this source and on
            .withColumn("free", F.col("rate") * F.col("weight") <= most * F.col("source_size"))
            .withColumn("final_rate", F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "rate"))
                                            ).over(every)["rate"])
            .select("source", "source_size",
                    F.least((F.col("final_rate") * F.col("weight")).cast("double"),
                            (most * F.col("source_size")).cast("double")).alias("target")))


def inclusion_rates(bands: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``rate`` to ``targets``: a document of n words is drawn with the chance rate * n, at most 1.

    The rate is such that the drawn words are expected to be the ``missing`` ones.  ``bands`` sums up the
    documents of a source by size.  The longest ones may be sure to be drawn; trying every such set of bands,
    from none on, the first rate that makes no other document surer than sure is the right one.
    """
    longer = Window.partitionBy("t.source").orderBy(F.col("band").desc())
    before, onward = (longer.rowsBetween(Window.unboundedPreceding, -1),
                      longer.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = F.try_divide(F.col("missing") - F.coalesce(F.sum("words").over(before), F.lit(0)), F.sum("squares").over(onward).cast("double"))
    tried = (bands.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
             .select("t.*", "band", "longest", rate.alias("rate")))
    fits = (F.col("rate") * F.col("longest") <= 1) & (F.col("rate") >= 0)
    return tried.groupBy(*targets.columns).agg(F.coalesce(
        F.max_by("rate", F.when(fits, F.col("band"))), F.max("rate"), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, source and size (words).  Returns doc_id, source, size, source_size, target,
    copies.  The draw depends on doc_id, size and ``seed`` alone, so reruns agree.  Words taken from a
    source miss its target by less than its longest document; an empty document is taken in whole copies only.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "mix-sizes")
    docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).write.parquet(path)
    rows = spark.read.parquet(path)  # texts are measured once
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    band = F.floor(F.log2(F.greatest("size", F.lit(1)).cast("double")) * BANDS)  # documents of about one size
    bands = (rows.groupBy("source", band.alias("band"))  # bounded for each source
             .agg(F.sum("size").alias("words"), F.max("size").alias("longest"),
                  F.sum((F.col("size") * F.col("size")).cast("decimal(20,0)")).alias("squares")))  # exact, so that reruns agree
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = (targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .withColumn("missing", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))
    targets = stored(inclusion_rates(bands, targets), "mix-targets")  # a row for each source
    known = (rows.alias("r").join(targets.select("source", "rate").alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
             .select("r.*", F.least(F.col("rate") * F.col("size"), F.lit(1.0)).alias("chance")))
    # An increasing function of odds(even) / odds(chance), from 0 for sure documents to 1 for those without a chance.
    rank = even * (1 - F.col("chance")) / (even * (1 - F.col("chance")) + (1 - even) * F.col("chance"))
    rows = known.withColumn("rank", rank).drop("chance")
    rows = rows.withColumn("cell", F.least(F.floor(F.col("rank") * RANK_CELLS), F.lit(RANK_CELLS - 1)).cast("int"))
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))  # bounded for each source
    by_rank = Window.partitionBy("source").orderBy("cell")
    last = (cells.withColumn("upto", F.sum("cell_size").over(by_rank)).alias("c")
            .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .groupBy("t.source", "source_size", "target", "whole", "missing")
            .agg(F.min(F.when(F.col("upto") >= F.col("missing"), F.struct("cell", (F.col("upto") - F.col("cell_size"))
                                                                         .alias("before")))).alias("end")))
    found = (rows.alias("r").join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")))
             .select("r.*", "source_size", "target", "whole", "missing", "end"))
    out = ["doc_id", "source", "size", "source_size", "target"]
    in_end = F.coalesce(F.col("cell") == F.col("end.cell"), F.lit(False))
    surely = found.where(~in_end).select(*out, (F.col("whole") + F.when((F.col("size") > 0) & (F.col("cell") < F.col("end.cell")), 1)
                                                .otherwise(0)).alias("copies"))
    ordered = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("end.before") + F.sum("size").over(ordered)
    # The document that crosses the missing words is taken if that comes nearer to them.
    ends = found.where(in_end).withColumn("upto", upto).select(
        *out, (F.col("whole") + F.when((F.col("size") > 0) & (F.col("upto") - F.col("size") / 2 <= F.col("missing")), 1).otherwise(0))
        .alias("copies"))
    return surely.unionByName(ends)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The share of every document in a mix of sources weighted 5, 2, 1 in turn.

    Returns doc_id, source, size, source_size, target (of its source, in words), copies and taken (words).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, all columns kept.

    Rows that share a doc_id, source and size are taken alike.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    taken = (mix_sources(sized.select("doc_id", "source", "size")).groupBy("doc_id", "source", "size")
             .agg(F.max("copies").alias("copies")).where("copies > 0"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("doc_id", "source", "size")]
    return (sized.alias("d").join(taken.alias("t"), same)
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
