"""Ranked lexical search: the documents that match each query text best, by BM25 in exact integers.

Scores are products of two dense matrices.  One holds, for a tile of queries, how much each of their terms
weighs; its columns are the few terms that occur in that tile.  The other holds the impact of those terms in a tile
of documents.  All entries are integers and every sum stays below 2**53, so float64 BLAS gives exact
scores, and equal scores are told apart by document ID, never by rounding.

Queries are taken in blocks of bounded size.  A task keeps only the best documents it has seen for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.llm.wordhash import text_slices, word_spans
from rosterkit.session import read_table, stored

BLOCK_BYTES = 1 << 21  # of query texts that one pass over the documents takes
TILE_QUERIES = 32
TILE_DOCUMENTS = 1024
TILE_TERMS = 4096
EXACT = 1 << 53
FULL_IMPACT = 1_000_000  # no term weighs more in a document, however often it occurs
LENGTH_SHARE = 25  # percent of the length penalty that depends on the document's length

_IS_TERM = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


class Tile(NamedTuple):
    """Queries first..first + len(weights) - 1: their terms, and the weight of each term for each query."""
    first: int
    terms: np.ndarray
    weights: np.ndarray


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case: terms per row, and the terms of these rows."""
    for _, data, offsets in text_slices(column):
        inside = _IS_TERM[data]
        starts, ends, first = word_spans(data, offsets, inside)
        edges = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
        yield np.diff(first), pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(_LOWER[data[inside]]))


def _occurrences(column: pa.Array, vocabulary: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text: its number of terms, which of them the vocabulary holds (as indexes), and how often they occur."""
    for lengths, terms in text_terms(column):
        known = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(lengths)), lengths)
        cells, counts = np.unique((row * len(vocabulary) + known)[known >= 0], return_counts=True)
        edge = np.searchsorted(cells, np.arange(len(lengths) + 1) * len(vocabulary))
        cells %= max(1, len(vocabulary))
        for n, a, b in zip(lengths.tolist(), edge[:-1].tolist(), edge[1:].tolist()):
            yield n, cells[a:b], counts[a:b]


def document_terms(docs: DataFrame, vocabulary: pa.Array, key: str = "doc_id") -> DataFrame:
    """(key, length in terms, terms, counts) of each document; terms are indexes into the vocabulary."""
    schema = T.StructType([docs.schema[key], T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.to_pylist())  # terms of one block of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            found = list(_occurrences(batch.column(1), known))
            columns = [pa.array([f[k] for f in found], kind) for k, kind in
                       enumerate((pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(F.col(f"`{key}`"), "text").mapInArrow(run, schema)


def query_tiles(queries: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray) -> list[Tile]:
    """Dense weight matrices of queries given as (terms, counts); a tile's scores are exact in float64."""
    tiles = []
    for first in range(0, len(queries), TILE_QUERIES):
        block = queries[first:first + TILE_QUERIES]
        terms = np.unique(np.concatenate([t for t, _ in block]))
        weights = np.zeros((len(block), len(terms)))
        for row, (own, counts) in zip(weights, block):
            row[np.searchsorted(terms, own)] = counts * weight[own]
        low = 0
        while low < len(terms):
            sums = np.cumsum(weights[:, low:low + TILE_TERMS], axis=1).max(axis=0) * FULL_IMPACT
            high = low + max(1, int(np.searchsorted(sums, EXACT)))
            tiles.append(Tile(first, terms[low:high], weights[:, low:high]))
            low = high
    return tiles


def _best(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Of candidates (query, score, unnamed, document), the ``top`` of each query; equal scores by document."""
    query, score, unnamed, document = found
    order = np.lexsort((document, unnamed, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [f[order[place < top]] for f in found]


def tile_scores(tiles: list[Tile], queries: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int,
                terms: int) -> np.ndarray:
    """Scores (queries x rows) of a tile of documents, given as cells (row, term, impact)."""
    scores = np.zeros((queries, rows), np.int64)
    place = np.full(terms, -1)
    for tile in tiles:
        place[tile.terms] = np.arange(len(tile.terms))
        at = place[term]
        place[tile.terms] = -1
        dense = np.zeros((len(tile.terms), rows))
        dense[at[at >= 0], row[at >= 0]] = impact[at >= 0]
        scores[tile.first:tile.first + len(tile.weights)] += (tile.weights @ dense).astype(np.int64)
    return scores


def _top_documents(documents: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray,
                   named: int, length: int, top: int) -> DataFrame:
    """The ``top`` documents that each task finds for each query: query, score, document."""
    shared = documents.sparkSession.sparkContext.broadcast(query_tiles(queries, weight))  # of one block of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]
        for whole in batches:
            for start in range(0, whole.num_rows, TILE_DOCUMENTS):
                batch = whole.slice(start, TILE_DOCUMENTS)
                count = batch.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
                usual = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("length").to_numpy() * named // max(1, length)
                impact = 1000 * FULL_IMPACT * count // (1000 * count + 12 * usual[row])
                scores = tile_scores(shared.value, len(queries), row, batch.column("terms").flatten().to_numpy(), impact,
                                     batch.num_rows, len(weight))
                least = np.ones(len(queries), np.int64)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
                query, document = np.nonzero(scores >= least[:, None])
                names = batch.column(0)
                best = _best([np.concatenate(x) for x in zip(best, (
                    query, scores[query, document], names.is_null().to_numpy(zero_copy_only=False)[document],
                    names.fill_null(0).to_numpy()[document]))], top)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), pa.array(best[3], mask=best[2])],
                                         names=["query", "score", "document"])

    return documents.mapInArrow(run, "query long, score long, document long")


def _blocks(queries: DataFrame, key: str) -> Iterator[list[tuple]]:
    """The queries in blocks of bounded size; a longer query forms a block of its own."""
    block, size = [], 0
    for row in queries.select(key, "text").toLocalIterator():
        block.append((row[0], row[1] or ""))
        size += len(block[-1][1]) + 100
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_matches(docs: DataFrame, queries: DataFrame, top: int = 20, key: str = "item_id") -> DataFrame:
    """The ``top`` best matching documents of each query: its key, rank (from 1), doc_id and score.

    ``docs`` has an integer doc_id and text, ``queries`` the column ``key`` and text.  Only documents that share a term with
    the query are listed; equal scores go by ascending doc_id, NULL last.  A term that a query repeats counts as often.
    Texts that are NULL, empty or without terms match nothing.  Repeated documents and queries count each: a query
    that occurs twice has its list twice.  Empty tables give an empty result.
    """
    spark, number, found = docs.sparkSession, 0, []
    for block in _blocks(queries, key):
        texts = pa.array([text for _, text in block])
        vocabulary = pa.chunked_array([terms for _, terms in text_terms(texts)], pa.string()).unique()
        vocabulary = vocabulary.combine_chunks() if isinstance(vocabulary, pa.ChunkedArray) else vocabulary
        documents = stored(document_terms(docs, vocabulary), "document-terms")
        facts = documents.agg(F.count_if(F.col("length") > 0).alias("named"), F.sum("length").alias("length")).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, count in documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count  # one row for each term of the block
        weight = np.array([math.floor(1000 * math.log((2 * facts["named"] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        own = [(terms, counts) for _, terms, counts in _occurrences(texts, vocabulary)]
        matches = _top_documents(documents, own, weight, facts["named"], facts["length"] or 0, top)
        names = spark.createDataFrame([(number + i, name) for i, (name, _) in enumerate(block)],
                                      T.StructType([T.StructField("query", T.LongType()), queries.schema[key]]))
        found.append(matches.withColumn("query", F.col("query") + number).join(F.broadcast(names), "query"))
        number += len(block)
    schema = T.StructType([queries.schema[key], T.StructField("rank", T.IntegerType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    if not found:
        return spark.createDataFrame([], schema)
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("document").asc_nulls_last())
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        key, "rank", F.col("document").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item, where contamination would show first.

    Returns item_id, rank, doc_id and score.
    """
    return best_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
