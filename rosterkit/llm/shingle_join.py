"""Links between all documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

The join is exact, and never lists the pairs within a group of copies:

1. Documents with the same shingle set become one node.
2. Each node deals the three eighths of its shingles with the least hashes over tasks; linked nodes
   share many of these, so nearly all documents of a corpus end here.  Which nodes go on is kept in a
   bitmap of fixed size, which may let some others pass.
3. They deal all their shingles; each task tells which of them occur in several
   nodes.  A node needs three quarters of its shingles shared to have any link.
4. The remaining nodes share a rare shingle with whatever they link to: of the shingles
   ordered rarest first, both have a common one among the first quarter.  Components over
   these rare shingles are blocks that no link leaves.
5. Within a block a token-group matrix decides: similar nodes form groups, a group stores
   the union of its shingles, and a node compares itself with the members of a group only
   if the union covers three quarters of the node and the group isn't wholly connected
   with it yet.  Blocks too large for one task are cut into parts that meet in pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.packed import dealt, gathered, packed_rows
from rosterkit.llm.wordhash import mixed, shingle_sets
from rosterkit.operators.graph import linked_components
from rosterkit.session import read_table, stored

TOKENS_A_TASK = 2_000_000
BITMAP_BITS = 1 << 26  # of the nodes that may have links
BITS_A_ROW = 1 << 15  # as Spark's bitmap functions have it
GROUP_NODES = 32


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of this size must share with another to reach a similarity of 0.75."""
    return -(-3 * size // 4)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(2)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(list(map(len, sets)), pa.int64()),
             pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())],
            names=["doc_id", "text_code", "n_shingles", "node"])


def _part_of(tokens: np.ndarray, parts: int) -> np.ndarray:
    """The part of each shingle by the lower half of its hash."""
    return ((tokens & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.min_scalar_type(parts))


def _distinct_sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    return {_set_key(s): s for s in shingle_sets(batch.column(0)) if len(s)}


def _least_common(size: int) -> int:
    """How many of their first shingles two linked sets share, if the smaller has this size."""
    return size // 8 + 1


def _packed(part: np.ndarray, parts: int, names: list[str], *values: np.ndarray) -> pa.RecordBatch:
    """The values in one row for each part."""
    order = np.argsort(part, kind="stable")
    edge = np.searchsorted(part[order], np.arange(parts + 1))
    values = [v[order] for v in values]
    return packed_rows([(p, *(v[edge[p]:edge[p + 1]].tobytes() for v in values))
                        for p in np.flatnonzero(np.diff(edge)).tolist()], ["part", *names])


def _first_tokens(parts: int):
    """Deal the first shingles of each distinct set by hash: 32 bits of each, the node, and how many it must share.

    Of a set's shingles, those shared with a linked set reach so far to the front that the first
    size - least shared + n ones hold n of them, on both sides.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _distinct_sets(batch)
            if sets:
                first = [s[:len(s) - _least_shared(len(s)) + _least_common(len(s))] for s in sets.values()]
                least = [min(_least_common(_least_shared(len(s))), 65535) for s in sets.values()]
                counts = list(map(len, first))
                tokens = np.concatenate(first)
                yield _packed(_part_of(tokens, parts), parts, ["codes", "nodes", "least"],
                              (mixed(tokens) >> np.uint64(32)).astype(np.uint32),
                              np.repeat(np.fromiter(sets, np.int64), counts), np.repeat(np.array(least, np.uint16), counts))
    return run


def _in_company(parts: int):
    """Of a range of shingles, those that several nodes have: deal their nodes by node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, nodes, least = gathered(batches, (np.uint32, np.int64, np.uint16))
        if not len(codes):
            return
        order = np.lexsort((nodes, codes))
        codes, nodes, least = codes[order], nodes[order], least[order]
        other = np.r_[True, codes[1:] != codes[:-1]]
        once = other | np.r_[True, nodes[1:] != nodes[:-1]]  # a set that several tasks have read counts once
        codes, nodes, least, other = codes[once], nodes[once], least[once], other[once]
        several = ~(other & np.r_[other[1:], True])
        nodes, least = nodes[several], least[several]
        if len(nodes):
            part = (nodes.astype(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            yield _packed(part, parts, ["nodes", "least"], nodes, least)
    return run


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that share enough of their first shingles for a link."""
    nodes, least = gathered(batches, (np.int64, np.uint16))
    nodes, first, counts = np.unique(nodes, return_index=True, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(nodes[counts >= least[first]])], names=["node"])


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits, in which the bit of each of ``nodes`` is set."""
    bit = F.pmod("node", F.lit(BITMAP_BITS))
    rows = nodes.groupBy(F.floor(bit / BITS_A_ROW).alias("row")).agg(F.bitmap_construct_agg(bit % BITS_A_ROW).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // BITS_A_ROW, BITS_A_ROW // 8), np.uint8)
    for row, bits in rows.collect():  # 8 MB at most
        bitmap[row] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _tokens_by_hash(parts: int, bitmap: Broadcast):
    """Deal all shingles of the distinct sets in the bitmap to ``parts`` tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {k: s for k, s in _distinct_sets(batch).items()
                    if bitmap.value[k % BITMAP_BITS >> 3] >> (k & 7) & 1}
            if sets:
                nodes = np.fromiter(sets, np.int64)
                sizes = np.fromiter(map(len, sets.values()), np.int32)
                tokens = np.concatenate(list(sets.values()))
                part = _part_of(tokens, parts)
                owner = np.repeat(np.arange(len(nodes)), sizes)
                yield packed_rows(list(dealt(part, parts, owner, (nodes, sizes), tokens)), TOKEN_COLUMNS)
    return run


TOKEN_COLUMNS = ["part", "nodes", "sizes", "counts", "tokens"]


def _shared_tokens(parts: int):
    """Of a range of shingles, keep those of several nodes, with their number of nodes; deal them by node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sizes, counts, tokens = gathered(batches, (np.int64, np.int32, np.int32, np.uint64))
        if not len(nodes):
            return
        once = np.zeros(len(nodes), bool)
        once[np.unique(nodes, return_index=True)[1]] = True  # a set that several tasks have read counts once
        tokens = tokens[np.repeat(once, counts)]
        nodes, sizes, counts = nodes[once], sizes[once], counts[once]
        order = np.argsort(tokens)
        ordered = tokens[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        spread = np.diff(np.r_[first, len(ordered)])
        common = np.empty(len(tokens), np.int32)
        common[order] = np.repeat(spread, spread)
        shared = common > 1
        owner = np.repeat(np.arange(len(nodes)), counts)[shared]
        if len(owner):
            part = (nodes.astype(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))[owner]
            yield packed_rows(list(dealt(part, parts, owner, (nodes, sizes), tokens[shared], common[shared])),
                          [*TOKEN_COLUMNS, "common"])
    return run


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with enough shared shingles for a link: their shared shingles, and the rare ones among them."""
    nodes, sizes, counts, tokens, common = gathered(batches, (np.int64, np.int32, np.int32, np.uint64, np.int32))
    names, first, entry = np.unique(nodes, return_index=True, return_inverse=True)
    size = sizes[first]
    shared = np.bincount(entry, counts, len(names)).astype(np.int64)
    likely = shared >= _least_shared(size)
    owner = np.repeat(entry, counts)
    chosen = likely[owner]
    owner, tokens, common = owner[chosen], tokens[chosen], common[chosen]
    order = np.lexsort((tokens, common, owner))
    tokens, start = tokens[order].view(np.int64), 0
    rows = []
    for k in np.flatnonzero(likely).tolist():
        own = tokens[start:start + shared[k]]
        start += shared[k]
        rows.append((names[k], size[k], own, own[:shared[k] - _least_shared(size[k]) + 1]))
    for at in range(0, len(rows), 1000):
        columns = zip(*rows[at:at + 1000])
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                         names=["node", "size", "tokens", "rare"])


def linked_pairs(block: np.ndarray, size: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets of each block: indexes of pairs, none within a known component.

    ``sets`` hold the shingles shared with other sets; ``size`` counts all of them.
    """
    order = np.lexsort((size, [s.min() for s in sets], block))
    block, size, sets = block[order], size[order], [sets[i] for i in order]
    lengths = np.array(list(map(len, sets)))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    tokens = np.concatenate(sets).view(np.uint64) ^ np.repeat(block.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), lengths)
    tokens = np.unique(tokens, return_inverse=True)[1]
    place = np.arange(len(sets)) - np.maximum.accumulate(
        np.where(np.r_[True, block[1:] != block[:-1]], np.arange(len(sets)), 0))
    opens = place % GROUP_NODES == 0
    group = np.cumsum(opens) - 1
    heads = np.r_[np.flatnonzero(opens), len(sets)]
    # The token-group matrix, by token: the groups whose union holds it.
    cells = np.unique(tokens * len(heads) + np.repeat(group, lengths))
    holders = cells % len(heads)
    edge = np.searchsorted(cells // len(heads), np.arange(tokens.max() + 2))
    marked = np.zeros(len(edge), bool)
    component = np.arange(len(sets))
    links = []
    for q in range(len(sets)):
        own = tokens[starts[q]:ends[q]]
        a, b = edge[own], edge[own + 1]
        spans = b - a
        hits = holders[np.arange(spans.sum()) + np.repeat(a - np.cumsum(spans) + spans, spans)]
        covered = np.bincount(hits[hits <= group[q]])
        marked[own] = True
        for g in np.flatnonzero(covered >= _least_shared(int(size[q]))).tolist():
            low, high = heads[g], min(heads[g + 1], q)
            if low >= high or (component[low:high] == component[q]).all():
                continue
            both = np.add.reduceat(marked[tokens[starts[low]:ends[high - 1]]], starts[low:high] - starts[low], dtype=np.int64)
            for m in (low + np.flatnonzero(100 * both >= 75 * (size[q] + size[low:high] - both))).tolist():
                if component[m] != component[q]:
                    links.append((int(order[m]), int(order[q])))
                    component[component == component[m]] = component[q]
        marked[own] = False
    return links


def _cell_links(table: pa.Table) -> pa.Table:
    node = table["node"].to_numpy()
    sets = [s.values.to_numpy() for s in table["tokens"]]
    links = linked_pairs(table["block"].to_numpy(), table["size"].to_numpy(), sets)
    return pa.table({"a": pa.array([node[i] for i, _ in links], pa.int64()),
                     "b": pa.array([node[j] for _, j in links], pa.int64())})


def _node_links(texts: DataFrame, sets: int, tokens: int) -> DataFrame:
    """Links (a, b) between distinct shingle sets that connect every two similar ones.

    ``sets`` and ``tokens`` are the number of distinct sets and their total size.
    """
    parts = max(1, -(-tokens // (4 * TOKENS_A_TASK)))
    bitmap = _bitmap(
        texts.mapInArrow(_first_tokens(parts), "part int, codes binary, nodes binary, least binary")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_in_company(parts), "part int, nodes binary, least binary").repartitionById(parts, F.col("part"))
        .mapInArrow(_likely, "node long"))
    share = min(1, int(np.unpackbits(bitmap).sum()) / max(1, sets))
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)
    parts = max(1, math.ceil(share * tokens / TOKENS_A_TASK))
    packed = "part int, nodes binary, sizes binary, counts binary, tokens binary"
    candidates = stored(
        texts.mapInArrow(_tokens_by_hash(parts, bitmap), packed).repartitionById(parts, F.col("part"))
        .mapInArrow(_shared_tokens(parts), packed + ", common binary").repartitionById(parts, F.col("part"))
        .mapInArrow(_candidates, "node long, size long, tokens array<long>, rare array<long>"), "candidates")
    rare = candidates.select("node", F.explode("rare").alias("token"))
    hubs = rare.groupBy("token").agg(F.min("node").alias("hub"))
    blocks = linked_components(rare.join(hubs, "token").where("node <> hub").select("node", "hub").distinct(),
                               "node", "hub").select("node", F.col("component").alias("block"))
    members = stored(candidates.select("node", F.size("tokens").alias("tokens")).join(blocks, "node"), "members")
    # Small blocks fill up a cell together; a large one is cut into parts of half a cell, and each two parts meet.
    weights = members.groupBy("block").agg(F.sum("tokens").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    cells = max(1, -(-2 * total // TOKENS_A_TASK))
    cut = F.when(F.col("weight") > TOKENS_A_TASK, F.ceil(2 * F.col("weight") / TOKENS_A_TASK)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("cut")).cast("int")
    placed = (members.join(weights.select("block", cut.alias("cut")), "block").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1)))
              .where("cut = 1 or own <> other"))
    cell = F.when(F.col("cut") == 1, F.pmod(F.xxhash64("block"), F.lit(cells))).otherwise(
        F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")))
    return (candidates.select("node", "size", "tokens").join(placed.select(cell.alias("cell"), "node", "block"), "node")
            .groupBy("cell").applyInArrow(_cell_links, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links of similarity 0.75 or more.

    Reads doc_id and text.  Returns a row for each of ``docs``: doc_id, text_code (hash of the text),
    n_shingles, component_id, the smallest doc_id reachable by links, and first_code, the smallest text_code
    with that doc_id in the group.  A text without words (or NULL) has no shingle, no link and no first_code.  Rows with equal texts are linked; a row without an id takes part.
    """
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_code"), "text")
    keyed = stored(texts.mapInArrow(_keyed, "doc_id long, text_code long, n_shingles long, node long"), "shingle-sets")
    nodes = keyed.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_code")).alias("first_row"),
        F.first("n_shingles").alias("size"))
    sets, tokens = nodes.agg(F.count("*"), F.sum("size")).first()
    components = linked_components(_node_links(docs.select("text"), sets, tokens or 0), "a", "b")
    named = stored(nodes.join(components, "node", "left").select(
        "node", "first_row", F.coalesce("component", "node").alias("component")), "components")
    smallest = named.groupBy("component").agg(F.min("first_row").alias("first_row"))
    found = named.select("node", "component").join(smallest, "component").select(
        "node", F.col("first_row.doc_id").alias("component_id"), F.col("first_row.text_code").alias("first_code"))
    return keyed.join(found, "node", "left").select(
        "doc_id", "text_code", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "first_code")


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the documents: doc_id, n_shingles and component_id for every document."""
    return near_copies(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    The smallest doc_id stays (a row without an id only if none has one), and of its texts the one with the
    smallest hash.  Texts without words belong to no group and stay.
    """
    unused = "found" + "_" * max(map(len, docs.columns))  # longer than any column's name
    found_id, found_code = f"{unused}id", f"{unused}code"
    rows = near_copies(docs).where("first_code is not null").groupBy(
        F.col("doc_id").alias(found_id), F.col("text_code").alias(found_code)).agg(
        F.count("*").alias("copies"),
        F.first(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_code") == F.col("first_code"))).alias("stays"))
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    same = docs["doc_id"].eqNullSafe(F.col(found_id)) & (code == F.col(found_code))
    single = docs.join(rows.where("not stays or copies > 1"), same, "left_anti")
    repeated = docs.join(rows.where("stays and copies > 1"), same).dropDuplicates([found_id, found_code])
    return single.unionAll(repeated.select(*(docs[c] for c in docs.columns)))
