"""Exact and near copies against brute force, on built texts with odd rows."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rosterkit.llm import exact_copies, passages, shingle_join

SCHEMA = "doc_id long, text string, lang string, bucket string, keepers int"  # two columns clash with inner names


def built(spark):
    """Made-up texts: edited copies, repeated rows, rows without text, words or id, and a very long text."""
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = []
    for n in (3, 8, 40, 200, 400):
        base = words(n)
        texts += [" ".join(base), " ".join(base).upper()]
        for edits in (1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE ", "ä b", " ", texts[3], " ".join(words(30_000))]
    rows = [(i, t, "en", "b", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[9], None, None, None), (5, "another text of the same id", None, None, 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(spark):
    rows, docs = built(spark)
    sets = [shingles(r[1]) for r in rows]
    component = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            component = [component[i] if c == component[j] else c for c in component]
    want = sorted((str(r[0]), len(s), str(r[0] if not s else min(
        q[0] for q, c in zip(rows, component) if c == component[k] and q[0] is not None)))
        for k, (r, s) in enumerate(zip(rows, sets)))
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in shingle_join.near_copies(docs).collect())
    assert got == want


def test_exact_copies_equal_brute_force(spark):
    rows, docs = built(spark)
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    got = exact_copies.mark_copies(docs).collect()
    assert sorted((r.text or "", str(r.doc_id), r.keep_id, r.group_size) for r in got) == sorted(
        (r[1] or "", str(r[0]), keep[r[1] or ""], len(groups[r[1] or ""])) for r in rows)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_copies.drop_copies(docs).columns == docs.columns
    assert exact_copies.drop_copies(docs).count() == len(groups)


def test_directory_splits_overfull_buckets():
    assert exact_copies.directory({0: 5, 1: 5, 9: 5}, bits=4, capacity=5) == [0, 1, 2, 4, 8]
    assert exact_copies.directory({}, bits=4, capacity=5) == [0]


@pytest.mark.parametrize("run", [shingle_join.near_copies, shingle_join.drop_near_copies, exact_copies.drop_copies,
                                 passages.find_passages])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    """Made-up texts: every third holds the same passage of 60 words, in every sixth with two words changed."""
    rng = random.Random(8)
    words = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(60), []
    for i in range(60):
        changed = list(passage)
        if i % 6 == 3:
            changed[20] = changed[41] = "changed"
        rows.append((i, " ".join(words(100) + (changed if i % 3 == 0 else []) + words(50))))
    found = passages.find_passages(spark.createDataFrame([*rows, (None, "a"), (99, None)], "doc_id long, text string"))
    got = found.select("doc_id", "first_word", "end_word", F.explode("found_in").alias("other")).collect()
    assert {r.doc_id for r in got} | {r.other for r in got} == set(range(0, 60, 3))
    assert all(100 <= r.first_word <= 104 and 156 <= r.end_word <= 160 for r in got)


def made_up_words(seed):
    rng = random.Random(seed)
    return lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]


def passage_rows(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r for r in passages.find_passages(docs).collect()}


def test_changed_passage_whose_sides_were_first_seen_in_other_documents(spark):
    """Made-up texts: the last one has the 60 words of the one before it, the middle ones rewritten."""
    words = made_up_words(11)
    passage = words(60)
    changed = passage[:24] + words(12) + passage[36:]
    around = lambda part: words(80) + part + words(80)
    for holders in ([passage[:24]], [passage[:30], passage[30:]]):
        found = passage_rows(spark, [around(part) for part in (*holders, passage, changed)])
        last = found[len(holders) + 1]
        assert (last.first_word, last.end_word, last.equal_words) == (80, 140, 48)
        assert len(holders) in last.found_in


def test_changed_passages_are_found_though_parts_of_them_stood_elsewhere(spark):
    """Made-up texts: 3 to 12 hold 25 words each of a passage of 60, then two hold all of it, the second with 4 words changed."""
    words = made_up_words(14)
    rng = random.Random(14)
    texts, last = [], []
    for k in range(150):
        passage = words(60)
        for _ in range(3 + k % 10):
            start = rng.randrange(36)
            texts.append(words(40) + passage[start:start + 25] + words(40))
        changed = [f"changed{k}" if i in places else w for places in [rng.sample(range(60), 4)] for i, w in enumerate(passage)]
        texts += [words(50) + passage + words(50), words(50) + changed + words(50)]
        last.append(len(texts) - 1)
    found = passage_rows(spark, texts)
    assert sum(i in found for i in last) >= 0.95 * len(last)
    partial = set(range(len(texts))) - set(last) - {i - 1 for i in last}
    assert not partial & set(found)


def test_passages_are_aligned_to_their_ends_and_measured_there(spark):
    """Made-up texts: copies of 55 words with changes near both ends and in the middle, and one of 49 words unchanged."""
    words = made_up_words(12)
    passage, texts = words(55), []
    for places in ((), (5, 20, 34, 49), (6, 13, 40, 48), (4, 11, 43, 50)):
        texts.append(words(70) + [f"changed{i}" if i in places else w for i, w in enumerate(passage)] + words(70))
    short = words(49)
    found = passage_rows(spark, [*texts, words(70) + short + words(9), words(30) + short + words(70)])
    assert {k: (r.first_word, r.end_word, r.equal_words) for k, r in found.items()} == dict.fromkeys((1, 2, 3), (70, 125, 51))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Made-up texts: groups whose rows have no id, share one, or repeat."""
    words = made_up_words(13)
    rows = []
    for ids in ((None, None), (None, 7), (8, 8), (9, 9, 10)):
        text = words(100)
        rows += [(i, " ".join([*text, f"end{k}"])) for k, i in enumerate(ids)]
    rows += [rows[-1], rows[4], rows[5], (11, ""), (11, ""), (None, None)]
    kept = shingle_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["11", "11", "7", "8", "9", "None", "None"]
