"""Shuffle a table of any size into shards of equal row counts.

A two-pass external shuffle: the first pass scatters rows uniformly over buckets that fit
in memory, by a seeded hash; the second shuffles each bucket (a Fisher-Yates shuffle over
row positions) and writes it.  Buckets in turn form one random order of all rows, and the
row at position p goes to shard p modulo the number of shards, so shard sizes differ
by at most one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.session import fresh_path, read_table

SHARDS = 8
BUCKET_BYTES = 16 << 20


def _shuffled(seed: int, orders: int):
    """Put one bucket's rows in a random order that depends on the rows and the seed alone.

    The first ``orders`` columns (bucket, then a hash of the row) tell the order before the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        buckets = table.column(0).to_numpy()
        order = np.lexsort((table.column(1).to_numpy(), buckets))
        for bucket in np.unique(buckets).tolist():
            own = order[np.searchsorted(buckets[order], bucket):np.searchsorted(buckets[order], bucket, "right")]
            rng = np.random.default_rng([seed, bucket])
            for i in range(len(own) - 1, 0, -1):  # Fisher-Yates
                j = int(rng.integers(i + 1))
                own[i], own[j] = own[j], own[i]
            for at in range(0, len(own), 500):
                chosen = table.take(pa.array(own[at:at + 500])).combine_chunks()
                place = pa.array(np.arange(at, at + len(chosen)), pa.int64())
                for batch in pa.table([chosen.column(0), place, *chosen.columns[orders:]],
                                      names=["bucket", "place", *table.column_names[orders:]]).to_batches():
                    yield batch
    return run


def write_shards(rows: DataFrame, path: str, shards: int = SHARDS, seed: int = 11, text: str = "text") -> DataFrame:
    """Write ``rows`` under ``path`` in a random order and return them with ``shard`` and ``slot``.

    ``slot`` counts the rows of a shard from 0 without gaps.  Reading a shard by slot gives its training order.
    Columns named bucket, place, shard or slot are replaced.  Rows that are equal in doc_id and text are
    interchangeable; NULLs need no care.
    """
    spark = rows.sparkSession
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("bucket", "place", "shard", "slot")]
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    code = F.xxhash64(F.lit(seed), "doc_id", text)
    scattered = rows.select(F.pmod(code, F.lit(buckets)).cast("int").alias("bucket"),
                            F.xxhash64(F.lit(seed + 1), "doc_id", text).alias("row_code"), *kept)
    schema = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("place", T.LongType()), *scattered.schema.fields[2:]])
    scattered = scattered.repartitionById(buckets, F.col("bucket"))
    scattered.mapInArrow(_shuffled(seed, 2), schema).write.parquet(path)
    written = spark.read.parquet(path)
    counts = written.groupBy("bucket").count()  # a row for each bucket
    before = F.coalesce(F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    position = F.col("before") + F.col("place")
    return (written.join(counts.select("bucket", before.alias("before")), "bucket")
            .select(*kept, (position % shards).cast("int").alias("shard"), F.floor(position / shards).alias("slot")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row counts and list where each went.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('rows': shard counts differ by at
    most one), shard, slot and grown_shard (NULL: under this law a new shard count moves all rows).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, fresh_path(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
