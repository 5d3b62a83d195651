"""Connected components of graphs held as tables of links.

The graph shrinks until one task can connect the rest.  In each round every node moves to the
neighbour that comes first in a random order, links follow their nodes, and links
within one node vanish; a chain or a hub of any size is gone after a logarithmic
number of rounds.  The moves of each round are written to the session's scratch
folder, then followed backwards to give every node its component.  Minima are
aggregated before they are shuffled and every join is a plain inner join, so Spark
can split the rows of a hub over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.session import stored

FEW_LINKS = 100_000  # that many are connected by one task, in a second and some tens of MB


def _moves_of_few(edges: DataFrame) -> DataFrame:
    """Each node of a small graph and the smallest node it is linked with, by union-find in one task."""
    kind = edges.schema["a"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def top(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        values = pa.null()
        for batch in batches:
            values = batch.column(0).type
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = sorted((top(a), top(b)))
                parent[b] = a
        if parent:
            yield pa.RecordBatch.from_arrays([pa.array(list(parent), values), pa.array(map(top, list(parent)), values)],
                                             names=["a", "to"])

    return edges.where("a < b").coalesce(1).mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("to", kind)]))


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of ``links``: ``node`` and ``component``, the smallest node it is linked with.

    A link with a NULL end is ignored; a link of a node with itself only names the node.
    """
    pairs = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna(), "pairs")
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    edges = stored(pairs.union(pairs.select("b", "a")).where("a <> b").distinct(), "links")
    moves = []
    while left := edges.count():
        if left <= 2 * FEW_LINKS:
            moves.append(stored(_moves_of_few(edges), "moves"))
            break
        turn = F.lit(len(moves))
        first = F.min_by("b", F.xxhash64("b", turn)).alias("b")
        own = F.xxhash64("a", turn)
        move = edges.groupBy("a").agg(first).select(
            "a", F.when(F.xxhash64("b", turn) < own, F.col("b")).otherwise(F.col("a")).alias("to"))
        moves.append(stored(move, "moves"))
        moved = edges.join(moves[-1], "a").select(F.col("to").alias("from"), F.col("b").alias("a"))
        edges = stored(moved.join(moves[-1], "a").select(F.col("from").alias("a"), F.col("to").alias("b"))
                       .where("a <> b").distinct(), "links")
    if not moves:
        return nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = moves.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    ends = stored(ends, "components")
    smallest = ends.groupBy("to").agg(F.min("a").alias("component"))
    found = ends.join(smallest, "to").select("a", "component")
    return nodes.join(found, "a", "left").select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-sided graph, such as NPIs linked by shared TINs.

    ``edges`` holds (left, right) pairs; NULLs on either side are ignored.  Per left node:
    ``component_id`` (smallest left node of its component) and ``component_size`` (left nodes).
    """
    pairs = stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct(), "edges")
    hubs = pairs.groupBy("r").agg(F.min("l").alias("hub"))  # linking all to one is enough
    found = stored(linked_components(pairs.join(hubs, "r"), "l", "hub"), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias(left), F.col("component").alias("component_id"), "component_size")
