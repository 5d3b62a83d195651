"""Passages that repeat, exactly or with small changes, across documents.

1. Every text gives seeds: hashes of ``SEED_WORDS`` words, of which the least in each window of
   ``SEED_WINDOW`` counts, so any shared run of words shares seeds.
2. Equal seeds meet in one task.  Each occurrence is joined to the first document that holds
   the seed and to the last one before its own, so a line that thousands of documents share costs
   two rows each, and a changed copy meets its original though parts of it stood elsewhere before.
3. Within a document, matches with the same partner that keep their order are chained: a
   Fenwick tree finds for each run of matches the best chain it can extend, words between runs
   costing ``GAP_COST`` each.
4. Each chain is aligned with its partner's words: between its runs, and up to ``REACH`` words
   beyond both ends, past changes that the equal words behind them outweigh.
5. A passage with changes may lie whole in a document that is the first holder of none of its
   seeds.  So a chain and the next one of another partner form a pair, and where changed words
   part the two, the document is aligned with the first one that has the same pair.
6. Aligned pieces next to each other in a document form a passage, whoever their partners are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.packed import dealt, gathered, packed_rows
from rosterkit.llm.wordhash import mixed, text_slices, word_hashes
from rosterkit.session import read_table

SEED_WORDS = 8
SEED_WINDOW = 4
LEAST_WORDS = 50
GAP_COST = 0.5
REACH = 64  # more than LEAST_WORDS: from any seed of a shortest passage to both its ends
TEXT_BYTES_A_TASK = 16 << 20
_FACTORS = np.random.default_rng(3).integers(2**62, 2**63, SEED_WORDS, dtype=np.uint64) | np.uint64(1)


def seeds(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row, word position, hash) of the seeds of each run of rows."""
    for row, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        whole = len(words) - SEED_WORDS + 1
        if whole < 1:
            continue
        codes = np.zeros(whole, np.uint64)
        for j, factor in enumerate(_FACTORS):
            codes += words[j:j + whole] * factor
        codes = mixed(codes)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:whole]
        codes[np.arange(whole) + SEED_WORDS > first[owner + 1]] = 2**64 - 1  # runs on into the next text
        windows = np.lib.stride_tricks.sliding_window_view(np.r_[codes, np.full(SEED_WINDOW - 1, 2**64 - 1, np.uint64)], SEED_WINDOW)
        least = np.unique(np.arange(whole) + windows.argmin(axis=1))
        least = least[codes[least] != 2**64 - 1]
        yield row + owner[least], (least - first[owner[least]]).astype(np.int32), codes[least]


def _seeds_by_hash(parts: int):
    """Deal the seeds of all texts to ``parts`` tasks by their leading bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(seeds(batch.column(1)))
            if found:
                row, place, code = map(np.concatenate, zip(*found))
                part = ((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16)
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                if len(part):
                    yield packed_rows(dealt(part, parts, row, (ids,), place, code), ["part", "ids", "counts", "places", "codes"])
    return run


MATCHES = ["part", "ids", "counts", "places", "partners", "there", "text_ids", "text_counts", "words"]


def _words_by_document(parts: int):
    """Deal the words of all texts, as hashes of two bytes, to the tasks of their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(zero_copy_only=False), []
            for row, data, offsets in text_slices(batch.column(1)):
                words, first = word_hashes(data, offsets)
                owner = row + np.repeat(np.arange(len(first) - 1), np.diff(first))
                part = (ids % parts).astype(np.uint16)[owner]
                rows += [(p, b"", b"", b"", b"", b"", *packed) for p, *packed in
                         dealt(part, parts, owner, (ids,), (words >> np.uint64(48)).astype(np.uint16))]
            if rows:
                yield packed_rows(rows, MATCHES)
    return run


def _matches(parts: int):
    """Join each occurrence of a seed to two documents that hold it, the first and the one before; deal the matches by document.

    A document that others are joined to is matched with itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, places, codes = gathered(batches, (np.int64, np.int32, np.int32, np.uint64))
        if not len(ids):
            return
        doc = np.repeat(ids, counts)
        order = np.lexsort((places, doc, codes))
        doc, places, codes = doc[order], places[order], codes[order]
        at = np.arange(len(codes))
        fresh = np.r_[True, codes[1:] != codes[:-1]]
        first = np.maximum.accumulate(np.where(fresh, at, 0))
        own = np.maximum.accumulate(np.where(fresh | np.r_[True, doc[1:] != doc[:-1]], at, 0))  # the seed's first place in its document
        later = np.flatnonzero(own != first)
        before = own[own[later] - 1]
        more = before != first[later]
        one, two = np.r_[later, later[more]], np.r_[first[later], before[more]]
        if len(one):
            held = np.unique(two)
            one, two = np.r_[one, held], np.r_[two, held]
            names, owner = np.unique(doc[one], return_inverse=True)
            order = np.argsort(owner, kind="stable")
            part = (names % parts).astype(np.uint16)[owner[order]]
            yield packed_rows([(*row, b"", b"", b"") for row in dealt(
                part, parts, owner[order], (names,), places[one][order], doc[two][order], places[two][order])], MATCHES)
    return run


def chains(x: np.ndarray, y: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chain matched seeds of two texts (word positions x and y): the runs (x, y, equal words) of each chain.

    Each match belongs to one chain at most; the best chains come first.
    """
    if len(x) == 1:
        return [[(int(x[0]), int(y[0]), SEED_WORDS)]]
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(x - y) != 0) | (np.diff(x) > SEED_WORDS)])
    ends = np.r_[starts[1:], len(x)] - 1
    runs = sorted(zip(x[starts].tolist(), y[starts].tolist(), (x[ends] - x[starts] + SEED_WORDS).tolist()))
    if len(runs) == 1:
        return [runs]
    heights = sorted({b + n for _, b, n in runs})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(heights) + 1)  # best by end in y
    score, before = [0.0] * len(runs), [-1] * len(runs)
    waiting = sorted(range(len(runs)), key=lambda k: runs[k][0] + runs[k][2])
    ended = 0
    for k, (a, b, n) in enumerate(runs):
        while runs[waiting[ended]][0] + runs[waiting[ended]][2] <= a:  # runs that end before this one starts
            j = waiting[ended]
            ja, jb, jn = runs[j]
            value = score[j] + GAP_COST / 2 * (ja + jn + jb + jn), j
            at = int(np.searchsorted(heights, jb + jn)) + 1
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            ended += 1
        best, at = (float("-inf"), -1), int(np.searchsorted(heights, b, "right"))
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST / 2 * (a + b)
        score[k] = n + max(0.0, gain)
        before[k] = best[1] if gain > 0 else -1
    used, out = set(), []
    for k in sorted(range(len(runs)), key=lambda k: -score[k]):
        chain, at = [], k
        while at >= 0 and at not in used:
            used.add(at)
            chain.append(runs[at])
            at = before[at]
        if chain:
            out.append(chain[::-1])
    return out


RIGHT, LEFT, BETWEEN = range(3)
STRETCHES = ["part", "windows", "window_words", "held", "held_words", "pairs", "pair_words"]


def _windows(doc: int, partner: int, chain: list[tuple[int, int, int]], length: int) -> Iterator[tuple]:
    """What to compare for a chain: (doc, partner, first word, end, equal words, kind, x, words, y, words, direction)."""
    (x, y, _), (end, there, n) = chain[0], chain[-1]
    facts = doc, partner, x, end + n, sum(r[2] for r in chain)
    yield *facts, RIGHT, end + n, max(0, min(REACH, length - end - n)), there + n, REACH, 1
    yield *facts, LEFT, x - 1, min(REACH, x), y - 1, min(REACH, y), -1
    for (a, b, n), (c, d, _) in zip(chain, chain[1:]):
        across, down = c - a - n, d - b - n
        if max(across, down) <= REACH:
            yield *facts, BETWEEN, a + n, across, b + n, down, 1
        else:  # a long change is compared from both its sides
            yield *facts, BETWEEN, a + n, min(REACH, across // 2), b + n, min(REACH, down // 2), 1
            yield *facts, BETWEEN, c - 1, min(REACH, across // 2), d - 1, min(REACH, down // 2), -1


def _spread(start: np.ndarray, count: np.ndarray, step: np.ndarray | int = 1) -> np.ndarray:
    """The indexes start, start + step, ... of each range, one range after the other."""
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(start, count) + within * (np.repeat(step, count) if np.ndim(step) else step)


def _stretches(parts: int):
    """Chain the matches of each document; deal what is to be compared, with its words, by partner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, x, partner, y, text_ids, text_counts, words = gathered(
            batches, (np.int64, np.int32, np.int32, np.int64, np.int32, np.int64, np.int32, np.uint16))
        if not len(ids):
            return
        texts: dict[int, tuple[int, int]] = {}
        for name, n, start in zip(text_ids.tolist(), text_counts.tolist(), (np.cumsum(text_counts, dtype=np.int64) - text_counts).tolist()):
            if name not in texts or (n, words[start:start + n].tobytes()) > (
                    texts[name][1], words[texts[name][0]:sum(texts[name])].tobytes()):
                texts[name] = start, n  # of several texts with one id always the same
        doc = np.repeat(ids, counts)
        order = np.lexsort((x, partner, doc))
        doc, x, partner, y = doc[order], x[order], partner[order], y[order]
        edge = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (partner[1:] != partner[:-1]), True])
        windows, held, pairs, near, current = [], [], [], [], None

        def close() -> None:
            near.sort()
            for k, (_, end, there, one) in enumerate(near):
                for j in range(k + 1, len(near)):
                    start, two = near[j][0], near[j][3]
                    if start >= end and one != two or start > end + REACH:
                        break
                else:
                    continue
                if start <= end + REACH:
                    before, after = min(REACH, end), max(0, min(REACH, texts[current][1] - end))
                    pairs.append((one, two, current, end, there, before, after, start > end + SEED_WORDS))
            near.clear()

        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            name, other = int(doc[a]), int(partner[a])
            if name != current:
                close()
                current = name
            if name == other:
                cuts = np.flatnonzero(np.diff(x[a:b]) > 2 * REACH) + 1
                for low, high in zip(x[a:b][np.r_[0, cuts]].tolist(), x[a:b][np.r_[cuts - 1, b - a - 1]].tolist()):
                    low = max(0, low - REACH)
                    held.append((name, low, max(0, min(texts[name][1], high + SEED_WORDS + REACH) - low)))
                continue
            for chain in chains(x[a:b], y[a:b]):
                windows += _windows(name, other, chain, texts[name][1])
                near.append((chain[0][0], chain[-1][0] + chain[-1][2], chain[-1][1] + chain[-1][2], other))
        close()

        w, h, p = (np.array(rows, np.int64).reshape(-1, n) for rows, n in ((windows, 11), (held, 3), (pairs, 8)))
        begin = lambda names: np.array([texts[name][0] for name in names.tolist()], np.int64)
        sent = []
        for table, part, start, count, step in (
                (w, w[:, 1] % parts, begin(w[:, 0]) + w[:, 6], w[:, 7], w[:, 10]),
                (h, h[:, 0] % parts, begin(h[:, 0]) + h[:, 1], h[:, 2], 1),
                (p, (p[:, 0] + 31 * p[:, 1]) % parts, begin(p[:, 2]) + p[:, 3] - p[:, 5], p[:, 5] + p[:, 6], 1)):
            order = np.argsort(part, kind="stable")
            sent.append((table, start, count, step, order, np.searchsorted(part[order], np.arange(parts + 1))))
        for at in range(parts):
            row = [at]
            for table, start, count, step, order, edge in sent:
                chosen = order[edge[at]:edge[at + 1]]
                row += [table[chosen].tobytes(), words[_spread(
                    start[chosen], count[chosen], step[chosen] if np.ndim(step) else step)].tobytes()]
            if any(row[1:]):
                yield packed_rows([tuple(row)], STRETCHES)
    return run


def aligned(words: np.ndarray, x: np.ndarray, nx: np.ndarray, x_step: np.ndarray,
            y: np.ndarray, ny: np.ndarray, y_step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare pairs of stretches of up to ``REACH`` words from their starts on.

    Returns how far a passage reaches into x, its equal words there, and the most equal words in order over the
    whole stretches.  A passage goes on while equal words outnumber changed ones.
    """
    reach, equal, common = (np.zeros(len(x), np.int64) for _ in range(3))
    nx, ny = np.minimum(nx, REACH), np.minimum(ny, REACH)
    order = np.argsort(np.maximum(nx, ny))  # short stretches together, as most are
    for a in range(0, len(x), 2048):
        cut = order[a:a + 2048]
        wide, high = int(ny[cut].max()), int(nx[cut].max())
        across, down = np.arange(wide)[:, None], np.arange(high)[:, None]
        own = np.where(down < nx[cut], words[np.where(down < nx[cut], x[cut] + down * x_step[cut], 0)].astype(np.int32), -1)
        their = np.where(across < ny[cut], words[np.where(across < ny[cut], y[cut] + across * y_step[cut], 0)].astype(np.int32), -2)
        most = np.zeros((wide + 1, len(cut)), np.uint8)  # equal words of own[:i + 1] and their[:j], by j
        cost = (128 * np.arange(wide + 1, dtype=np.int32))[:, None]
        best, far = np.zeros(len(cut), np.int32), np.zeros(len(cut), np.int64)
        for i in range(high):
            most[1:] = np.maximum(most[1:], most[:-1] + (their == own[i]))
            np.maximum.accumulate(most, axis=0, out=most)
            # An equal word counts 4, each word passed in either text costs 1; the low bits carry the equal words.
            found = (most * np.int32(4 * 128 + 1) - cost).max(axis=0) - 128 * (i + 1)
            better = found >> 7 > best >> 7
            best[better], far[better] = found[better], i + 1
        reach[cut], equal[cut], common[cut] = far, best & 127, most[-1]
    return reach, equal, common


def _align(parts: int):
    """Align chains with their partners' words, and pairs with the first document that has them; deal by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, own, h, held, p, near = gathered(batches, (np.int64, np.uint16) * 3)
        w, h, p = w.reshape(-1, 11), h.reshape(-1, 3), p.reshape(-1, 8)
        words = np.concatenate([own, held, near, np.zeros(1, np.uint16)])
        pieces = []
        if len(w) and len(h):
            start = len(own) + np.cumsum(h[:, 2]) - h[:, 2]
            order = np.lexsort((h[:, 1], h[:, 0]))
            h, start = h[order], start[order]
            names = np.unique(h[:, 0])
            place = np.searchsorted(names, h[:, 0]) << 32 | h[:, 1]
            k = np.searchsorted(place, np.searchsorted(names, w[:, 1]) << 32 | np.maximum(w[:, 8], 0), "right") - 1
            into = w[:, 8] - h[k, 1]
            there = np.clip(np.where(w[:, 10] > 0, h[k, 2] - into, np.minimum(into, h[k, 2] - 1) + 1), 0, w[:, 9])
            there[into >= h[k, 2]] = 0
            reach, equal, common = aligned(words, np.cumsum(w[:, 7]) - w[:, 7], w[:, 7], np.ones(len(w), np.int64),
                                           start[k] + into, there, w[:, 10])
            first = np.flatnonzero(w[:, 5] == RIGHT)
            inner = np.add.reduceat(np.where(w[:, 5] == BETWEEN, common, equal), first)
            pieces.append((w[first, 0], w[first, 2] - reach[first + 1], w[first, 3] + reach[first], w[first, 4] + inner, w[first, 1]))
        if len(p):
            middle = len(own) + len(held) + np.cumsum(p[:, 5] + p[:, 6]) - p[:, 6]
            order = np.lexsort((p[:, 4], p[:, 1], p[:, 0]))
            q = p[order]
            group = np.empty(len(p), np.int64)  # the same two partners, left at about the same word of the first
            group[order] = np.cumsum(np.r_[True, (q[1:, :2] != q[:-1, :2]).any(axis=1) | (np.diff(q[:, 4]) > SEED_WORDS)])
            order = np.lexsort((p[:, 3], p[:, 2], group))
            p, middle, group = p[order], middle[order], group[order]
            first = np.searchsorted(group, group)
            common = np.minimum(p[:, 4], p[first, 4])  # both texts hold the first partner's words up to here
            back, back_there = p[:, 4] - common, p[first, 4] - common
            use = (p[:, 7] > 0) & (p[:, 2] != p[first, 2]) & (back < p[:, 5]) & (back_there < p[first, 5])
            p, first_p, back, back_there, x, y = (v[use] for v in (p, p[first], back, back_there, middle, middle[first]))
            one = np.ones(len(p), np.int64)
            right, more, _ = aligned(words, x - back, p[:, 6] + back, one, y - back_there, first_p[:, 6] + back_there, one)
            left, equal, _ = aligned(words, x - back - 1, p[:, 5] - back, -one, y - back_there - 1, first_p[:, 5] - back_there, -one)
            at = p[:, 3] - back
            pieces.append((p[:, 2], at - left, at + right, more + equal, first_p[:, 2]))
        if pieces:
            doc, a, b, equal, other = map(np.concatenate, zip(*pieces))
            names, owner = np.unique(doc, return_inverse=True)
            order = np.argsort(owner, kind="stable")
            part = (names % parts).astype(np.uint16)[owner[order]]
            yield packed_rows(dealt(part, parts, owner[order], (names,), a[order], b[order], equal[order], other[order]), PIECES)
    return run


PIECES = ["part", "ids", "counts", "starts", "ends", "equal", "partners"]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Report the passages that the aligned pieces of each document cover."""
    ids, counts, *piece = gathered(batches, (np.int64, np.int32, *[np.int64] * 4))
    rows, covered = [], None
    for doc, a, b, equal, other in sorted(
            zip(np.repeat(ids, counts).tolist(), *(v.tolist() for v in piece)), key=lambda r: (r[0], r[1], -r[2], -r[3], r[4])):
        if covered and doc == covered[0] and a <= covered[2] + SEED_WORDS:
            covered[3] += max(0, equal - max(0, min(b, covered[2]) - a))
            covered[2] = max(covered[2], b)
            covered[4].add(other)
        else:
            covered = [doc, a, b, equal, {other}]
            rows.append(covered)
    rows = [(*r[:4], sorted(r[4])) for r in rows if r[2] - r[1] >= LEAST_WORDS]
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
    for at in range(0, len(rows), 5000):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 5000]), kinds)],
                                         names=["doc_id", "first_word", "end_word", "equal_words", "found_in"])


def find_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``LEAST_WORDS`` words or more that a document shares with documents of smaller id.

    Reads doc_id and text.  Returns doc_id, first_word and end_word (positions in the text), equal_words (the
    words of the passage surely equal in a partner) and found_in, the ids of the documents that hold its parts;
    a passage's first holder is listed there and has no row for it.  Rows without an id or text are left out; rows
    of the same id count as one document.
    """
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, min(1 << 16, -(-total // TEXT_BYTES_A_TASK)))
    packed = lambda names: ", ".join(["part int", *(f"{name} binary" for name in names[1:])])
    matches = (rows.mapInArrow(_seeds_by_hash(parts), "part int, ids binary, counts binary, places binary, codes binary")
               .repartitionById(parts, F.col("part")).mapInArrow(_matches(parts), packed(MATCHES)))
    return (matches.unionAll(rows.mapInArrow(_words_by_document(parts), packed(MATCHES))).repartitionById(parts, F.col("part"))
            .mapInArrow(_stretches(parts), packed(STRETCHES)).repartitionById(parts, F.col("part"))
            .mapInArrow(_align(parts), packed(PIECES)).repartitionById(parts, F.col("part"))
            .mapInArrow(_passages, "doc_id long, first_word long, end_word long, equal_words long, found_in array<long>"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat across the documents, as candidates for removal."""
    return find_passages(read_table(spark, root, "documents"))
