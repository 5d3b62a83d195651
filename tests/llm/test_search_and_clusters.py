"""Ranked search, centroid clusters and token counts against brute-force versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterkit.llm import bpe, centroids, lexical_search, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DEFINITION = bpe.read_vocabulary(VOCABULARY)
LIBRARY = Tokenizer.from_file(VOCABULARY)
COUNTER = token_counts.TokenCounter(DEFINITION, token_counts.character_classes(DEFINITION))
PIECES = ["th", "ing", " ", "  ", "\n", "'s", "'re", "'r", "'ll", "'", "1", "²", "é", "Ж", "-", "\t", "　", "<|endoftext|>",
          "<|endof", "text|>", "\x1f", "\0", "日本", "\U0001f600", "aaaa", "e", "l"]


def library_counts(texts):
    return [len(e.ids) for e in LIBRARY.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=20).map("".join) | st.text(max_size=40) | st.none(), max_size=5))
def test_token_counts_equal_the_library(texts):
    assert COUNTER.count(pa.array(texts, pa.string())).tolist() == library_counts(texts)


def test_token_counts_of_long_texts_and_many_words():
    rng = random.Random(3)
    texts = ["a" * 30_000, "ab cd\n" * 400_000, "".join(rng.choices("abcdefgh ", k=200_000)), " " * 5000,
             "日本語" * 20_000, *("".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(3000))]
    assert COUNTER.count(pa.array(texts)).tolist() == library_counts(texts)


def test_token_counts_do_not_depend_on_what_a_worker_has_dropped(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_MOVES", 50)
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=30)) for _ in range(500)] + ["".join(rng.choices("abcdef", k=3000))]
    small = token_counts.TokenCounter(DEFINITION, token_counts.character_classes(DEFINITION))
    assert small.count(pa.array(texts)).tolist() == library_counts(texts)


def test_token_count_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (1, "a b", 3), (2, None, 4), (None, "", 5)], "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(docs, DEFINITION).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert token_counts.count_tokens(docs.limit(0), DEFINITION).collect() == []


def brute_force_matches(docs, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs]
    named = sum(1 for _, b in bags if b)
    length = sum(b.total() for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            usual = 75 + (25 * bag.total() * named // length if length else 0)
            score = sum(math.floor(1000 * math.log((2 * named + 2) / (2 * holders[t] + 1))) *
                        (10**9 * bag[t] // (1000 * bag[t] + 12 * usual)) for t in terms(text) if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scored, key=lambda x: (x[:2], x[2] or 0))[:top], 1)]
    return out


def test_best_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(lexical_search, "TILE_QUERIES", 3)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 5)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1500)
    rng = random.Random(5)
    words = ["Über", "the", "The", "a1", "x", "naïve", "日本", *(f"w{i}" for i in range(30))]
    text = lambda most: rng.choice([" ", "-", "\n\0"]).join(rng.choices(words, k=rng.randrange(most)))
    docs = [(i, text(30)) for i in range(150)] + [(150 + i, "the w1 w2") for i in range(40)]
    docs += [(300, None), (301, ""), (302, "?!"), (None, "the w1 w2"), (5, "the w1 w2"), (303, "w3 " * 50_000)]
    rng.shuffle(docs)
    items = [(i, text(12)) for i in range(20)] + [(30, "the w1"), (31, None), (32, "unknown"), (None, "w3 w3 w3 x")]
    got = lexical_search.best_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                      spark.createDataFrame(items, "item_id long, text string"), top=7)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(brute_force_matches(docs, items, 7), key=key)


def test_scores_stay_exact_for_very_long_queries():
    tiles = lexical_search.query_tiles([(lexical_search.np.arange(3), lexical_search.np.array([2**18, 2**18, 1]))],
                                       lexical_search.np.array([25_000, 25_001, 7]))
    assert len(tiles) == 2 and sum(t.weights.size for t in tiles) == 3


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([], []), ([(1, None)], [(1, None)])])
def test_search_of_empty_tables(spark, docs, items):
    got = lexical_search.best_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.collect() == []


def brute_force_clusters(rows, clusters, rounds):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(whole, key=name)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, own in groups.items():
            centres[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in whole), key=str)


def test_clusters_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(centroids, "ROWS_PER_STEP", 50)
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, 1.0, -3.0]) + rng.randrange(-40, 40) / 128 for _ in range(3)]) for i in range(300)]
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 2.0]), (403, [1.0, float("nan"), 2.0]), (404, [float("inf"), 0.0, 0.0]),
             (None, [0.5, 0.5, 0.5]), (7, rows[7][1]), (405, [1000.0, -1000.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = centroids.cluster_vectors(table, clusters=5, dimensions=3, rounds=6).collect()
    want = brute_force_clusters(rows, 5, 6)
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in got), key=str) == want
    total = sum(r.distance for r in got)
    for r in got:
        assert r.inertia == total and r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster)


def test_clusters_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.cluster, r.distance) for r in centroids.cluster_vectors(two, 8, 2).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert centroids.cluster_vectors(two, 8, 3).collect() == []
