"""Exact duplicates over an extendible-hash index kept on shared storage.

The index divides the 64-bit hash space of texts into buckets by leading hash bits.
A directory starts with one bucket; whenever a bucket would hold more than
``BUCKET_BYTES`` of distinct text it splits in two, and the directory doubles if the
bucket used all of its bits.  Each bucket, a contiguous key range, then has one owner
task, which chains texts of equal hash and compares their bytes.  Copies within a batch
of rows collapse before they move, so a text that fills a third of the table reaches its
owner as a few rows.  The finished index (one row per distinct text) is written to the
session's shared folder, where a lost executor can't take it away.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.session import fresh_path, read_table

BUCKET_BYTES = 8 << 20
MOST_BITS = 22  # of the directory


def directory(cell_bytes: dict[int, int], bits: int, capacity: int = BUCKET_BYTES) -> list[int]:
    """First hash cell of each bucket, ascending, after splitting every overfull bucket.

    ``cell_bytes`` holds the bytes of distinct text by leading ``bits`` bits of the hash.
    """
    filled = sorted(cell_bytes.items())

    def split(first: int, depth: int, cells: list[tuple[int, int]]) -> Iterator[int]:
        if depth == bits or sum(b for _, b in cells) <= capacity:
            yield first
            return
        middle = first + (1 << (bits - depth - 1))
        yield from split(first, depth + 1, [c for c in cells if c[0] < middle])
        yield from split(middle, depth + 1, [c for c in cells if c[0] >= middle])

    return list(split(0, 0, filled))


def _collapsed(starts: Broadcast, bits: int):
    """Look up each row's bucket by its hash, and merge the copies within each batch.

    Merged copies keep the largest id, how often that id occurs, and the number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            buckets = np.searchsorted(starts.value, cells.astype(np.int64), "right") - 1
            merged: dict[tuple, list] = {}
            for bucket, code, text, doc in zip(buckets.tolist(), *(c.to_pylist() for c in batch.columns)):
                _add(merged, (bucket, code, text), doc, 1, 1)
            if merged:
                yield _rows([(*key, *found) for key, found in merged.items()], ["bucket", *batch.schema.names])
    return run


def _add(merged: dict, key: tuple, doc: int | None, keepers: int, rows: int) -> None:
    found = merged.setdefault(key, [None, 0, 0])
    if found[1] and doc == found[0]:
        found[1] += keepers
    elif not found[1] or found[0] is None or (doc is not None and doc > found[0]):
        found[:2] = doc, keepers
    found[2] += rows


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=[*names[:4], "keepers", "copies"])


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner of a key range: chain texts under their hash, compare bytes, and list each distinct text once."""
    chains: dict[int, dict[str, list]] = {}
    for batch in batches:
        for _, code, text, doc, keepers, copies in zip(*(c.to_pylist() for c in batch.columns)):
            _add(chains.setdefault(code, {}), text, doc, keepers, copies)  # equal strings are equal bytes
    rows = [(hashlib.sha256(text.encode()).hexdigest(), *found)
            for chain in chains.values() for text, found in chain.items()]
    if rows:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         names=["text_sha256", "keep_id", "keepers", "group_size"])


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (largest id), keepers (rows with that id), group_size.

    A NULL text counts as empty.  ``keep_id`` is NULL only where no copy has an id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(doc_id).cast("long").alias("doc_id"))
    rows = rows.select(F.xxhash64("text").alias("code"), "text", "doc_id")
    size = F.octet_length("text")
    total = rows.agg(F.sum(size)).first()[0] or 0
    bits = min(MOST_BITS, 4 + max(0, math.ceil(math.log2(max(1, total / BUCKET_BYTES)))))
    cell = F.shiftrightunsigned("code", 64 - bits)
    cells = (rows.groupBy("code").agg(F.max(size).alias("size"))
             .groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect())  # about 16 for each bucket
    starts = directory({r["cell"]: r["size"] for r in cells}, bits)
    shared = spark.sparkContext.broadcast(np.array(starts, np.int64))  # at most 8 bytes for each cell
    path = fresh_path(spark, "text-index")
    (rows.mapInArrow(_collapsed(shared, bits), "bucket int, code long, text string, doc_id long, keepers long, copies long")
     .repartitionById(len(starts), F.col("bucket"))
     .mapInArrow(_owned, "text_sha256 string, keep_id long, keepers long, group_size long")
     .write.parquet(path))
    return spark.read.parquet(path)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add text_sha256, keep_id, group_size and kept to every row of ``docs``.

    Columns of these names, or named keepers, are replaced.  Of equal texts the row with the largest id is kept; if several rows share that id, one of them is.
    """
    index = build_index(docs, doc_id, text)
    added = ("text_sha256", "keep_id", "group_size", "kept", "keepers")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    marked = (docs.select(*own, F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
              .join(index, "text_sha256"))
    largest = F.col(doc_id).eqNullSafe(F.col("keep_id"))
    out = [*own, *map(F.col, added[:4])]
    if index.where("keepers > 1").isEmpty():
        return marked.withColumn("kept", largest).select(*out)
    tied = largest & (F.col("keepers") > 1)
    first = F.row_number().over(Window.partitionBy("text_sha256").orderBy(doc_id)) == 1
    return (marked.where(~tied).withColumn("kept", largest).select(*out)
            .unionByName(marked.where(tied).withColumn("kept", first).select(*out)))


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays.

    One row per document: doc_id, keep_id, group_size, kept, text_sha256.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return mark_copies(rows).where("kept").select("row.*")
