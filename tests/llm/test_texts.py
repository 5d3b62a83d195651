"""Tokens, languages, toxicity and fingerprints on built texts."""

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterkit.llm import bpe, language, toxicity, weighted_signature

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CODEC = bpe.Codec(bpe.read_vocabulary(VOCABULARY))
LIBRARY = Tokenizer.from_file(VOCABULARY)
PIECES = ["th", "ing", " ", "  ", "\n", "'s", "1", "²", "é", "Ж", "-", "\t", " ", "<|endoftext|>", "\x1f",
          "\0", "日本", "\U0001f600", "aaaa"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=20).map("".join) | st.text(max_size=40))
def test_encoding_equals_the_library_and_decodes_back(text):
    ids = np.frombuffer(CODEC.encode([text])[0], np.int32).tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert bpe.decode_ids(ids, CODEC.spelling) == text


def test_token_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (2, None, 4), (3, "", 5)], "doc_id long, text string, token_ids int")
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decoded) for r in rows] == [([64, 275], "a b"), ([], ""), ([], "")]
    assert bpe.encode(docs, vocabulary, decoded="decoded").orderBy("doc_id").collect() == rows


def test_texts_encoded_together_equal_the_library():
    rng = random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(3000)]
    codec = bpe.Codec(bpe.read_vocabulary(VOCABULARY))
    for at in range(0, len(texts), 500):
        got = [np.frombuffer(ids, np.int32).tolist() for ids in codec.encode(texts[at:at + 500])]
        assert got == [e.ids for e in LIBRARY.encode_batch(texts[at:at + 500], add_special_tokens=False)]


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    """Two made-up languages that share no syllable."""
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi", "te"], "bb": ["schr", "ung", "ei", "pf"]}
    rows = [(i, made_up(rng, kinds[k], rng.randint(3, 60)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    model = language.train_on(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[120:], (900, None, "aa"), (901, "12 %", "bb")], "doc_id long, text string, lang string")
    got = language.identify(docs, model).collect()
    assert all(r.lang_pred == r.lang and r.accepted for r in got if r.doc_id < 900)
    assert [(r.lang_pred, r.score, r.accepted) for r in got if r.doc_id >= 900] == [("und", 0.0, False)] * 2
    assert language.identify(docs, language.train([], [])).where("lang_pred <> 'und'").isEmpty()


def test_toxicity_on_held_out_texts():
    """Made-up words stand in for toxic ones."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "te", "sun", "dor", "ve", "ra"]
    texts, labels = [], []
    for i in range(900):
        words = made_up(rng, syllables, 80).split()
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(80)] = rng.choice(["xgrubbix", "zworpel", "qfnordic"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts[:600], labels[:600])
    right = [(model.score(t) >= 0.5) == y for t, y in zip(texts[600:], labels[600:])]
    assert np.mean(right) > 0.9
    assert 0 <= model.score(None) < 0.5 and toxicity.train(["a"], [0]).score("a") < 0.5


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        a = made_up(rng, ["ka", "lo", "mi", "te"], 300).split()
        rows.append((i, " ".join(a), " ".join(a[:i * 5] + made_up(rng, ["ka", "lo", "mi", "te"], 300 - i * 5).split())))
    rows += [(100, None, ""), (101, "a", " ")]
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    prints = [weighted_signature.fingerprints(docs, ["id"], c).withColumnRenamed("fingerprint", f"f{c}") for c in "ab"]
    got = {r.id: r.near for r in prints[0].join(prints[1], "id").select(
        "id", weighted_signature.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    errors = []
    for i, a, b in rows[:60]:
        a, b = Counter(a.split()), Counter(b.split())
        errors.append(got[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12
    assert got[100] == 1.0 and got[101] == 0.0
