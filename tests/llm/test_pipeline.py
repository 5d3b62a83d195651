"""The corpus pipeline on built rows with NULLs, copies and odd texts."""

import random

import corpus_pipeline
from rosterkit.session import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def applied(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return docs


def test_odd_rows_pass_all_stages(spark):
    """Made-up words in two languages; one text is copied, one nearly, one is very long."""
    rng = random.Random(8)
    word = lambda kind: "".join(rng.choices(["ka", "lo", "mi"] if kind else ["schr", "ung", "pf"], k=3))
    texts = [" ".join(word(i % 2) for _ in range(60)) for i in range(80)]
    rows = [(i, t, ("aa", "bb")[(i + 1) % 2], ("x", "y", None)[i % 3], len(t)) for i, t in enumerate(texts)]
    near = texts[4] + " " + word(1)
    rows += [(100, texts[2], None, "x", 1), (100, texts[2], None, "x", 1), (101, near, "bb", "y", 1), (102, None, None, None, None),
             (None, texts[6] + " end", "bb", "x", 1), (103, "", "aa", "x", 0), (104, " ".join(word(1) for _ in range(60_000)), "aa", "x", 1)]
    got = applied(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert got and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)
    kept = {r.doc_id for r in got}
    assert not {2, 100} <= kept and not {4, 101} <= kept and 102 not in kept and 103 not in kept


def test_empty_table(spark):
    assert applied(spark, spark.createDataFrame([], COLUMNS)).isEmpty()
