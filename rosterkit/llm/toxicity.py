"""Toxicity scores from compression lengths.

Text that resembles a dictionary compresses better with it.  Two zstandard dictionaries
are trained: one on ordinary rows, one on what sets toxic rows apart, namely the
parts of their words that ordinary rows hardly use.  A document is cut into windows, and every window
is compressed with the ordinary dictionary alone and with the toxic one before it; the
bytes saved are evidence of toxic wording.  The evidence of a text, weighed against
its length, becomes a score by a logistic curve calibrated on labelled rows that trained
no dictionary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.session import read_table

WINDOW_BYTES = 80
DICTIONARY_BYTES = 16 << 10
ROWS_PER_LABEL = 1500  # labelled rows that training reads
LONGEST_SAMPLE = 1 << 16  # bytes of a text that training reads
LEAST_MATCH = 6  # bytes; shorter matches are chance
LEAST_SHARE = 0.01  # of toxic rows that hold a telling piece
MOST_ODDS = 20  # times likelier in toxic than in ordinary rows, at least
OFTENER = 10  # ordinary texts for each toxic one
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WINDOW = re.compile(rb"(?s).{1,%d}(?:\s|$)|.{1,%d}" % (WINDOW_BYTES, WINDOW_BYTES))


@dataclass
class ToxicityModel:
    ordinary: bytes  # dictionaries
    toxic: bytes
    weights: tuple[float, ...] = (-1.0, 0.0, 0.0)  # of 1, the evidence and the length; as they are: nothing is toxic

    def __getstate__(self) -> dict:  # compressors stay in their process
        return {k: getattr(self, k) for k in ("ordinary", "toxic", "weights")}

    @cached_property
    def compressors(self) -> list:
        plain = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=LEAST_MATCH, strategy=zstandard.STRATEGY_LAZY,
            write_content_size=False, write_dict_id=False, write_checksum=False)
        out = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plain)
            out.append(zstandard.ZstdCompressor(dict_data=known, compression_params=plain).compress)
        return out

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """1, and the logarithms of the bytes that the toxic dictionary saves and of the number of windows."""
        ordinary, toxic = self.compressors
        cut = windows(text or "")
        saved = sum(max(0, len(ordinary(w)) - len(toxic(w))) for w in cut)
        return 1.0, math.log1p(saved), math.log1p(len(cut))

    def score(self, text: str | None) -> float:
        """0 to 1; from 0.5 on a text counts as toxic, which takes at least one byte of evidence."""
        evidence = self.evidence(text)
        weighed = float(np.dot(evidence, self.weights))
        return float(_logistic(weighed if evidence[1] else min(weighed, -1.0)))


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows(text: str) -> list[bytes]:
    """A text in lower case and without ASCII punctuation, in windows that start and end with a space."""
    return [b" " + w + b" " for w in _WINDOW.findall(text.lower().encode().translate(_PLAIN))]


def _dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary; with too few samples for that, the samples themselves serve."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[:DICTIONARY_BYTES]


def _telling(ordinary: list[str], toxic: list[str]) -> bytes:
    """Pieces of toxic texts of which ordinary texts hold hardly any part as long as a match, the commonest last."""
    def used(texts: list[str]) -> Counter:
        return Counter(g for t in texts for g in {w[i:i + LEAST_MATCH] for w in windows(t)
                                                  for i in range(len(w) - LEAST_MATCH + 1)})
    usual, odd = used(ordinary), used(toxic)
    least = max(3, LEAST_SHARE * len(toxic))
    telling = {g for g, n in odd.items() if n > least and n * len(ordinary) > MOST_ODDS * (usual[g] + 0.1) * len(toxic)}
    pieces = Counter()
    for text in toxic:
        found = set()
        for word in {b" " + w + b" " for window in windows(text) for w in window.split()}:
            marks = "".join("x" if word[i:i + LEAST_MATCH] in telling else "." for i in range(len(word)))
            found |= {word[m.start():m.end() + LEAST_MATCH - 1] for m in re.finditer("x+", marks)}
        pieces.update(found)
    common = sorted((n, p) for p, n in pieces.items() if n > least)
    return b"\0".join([b"", *(p for _, p in common), b""])[-DICTIONARY_BYTES:]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the dictionaries on two thirds of the texts and the logistic curve on the others."""
    rest = np.zeros(len(texts), bool)
    for label in (0, 1):
        rest[np.flatnonzero(np.array(toxic) == label)[2::3]] = True
    rows = [[t for t, y, r in zip(texts, toxic, rest) if not r and y == label] for label in (0, 1)]
    if not all(rows):
        return ToxicityModel(b"", b"")
    model = ToxicityModel(_dictionary([w for t in rows[0] for w in windows(t)]), _telling(*rows))
    x = np.array([model.evidence(t) for t, r in zip(texts, rest) if r]).reshape(-1, 3)
    y = np.array(toxic)[rest]
    if len(set(y.tolist())) < 2:
        return model
    weights = np.zeros(3)
    for _ in range(30):  # Newton's method with a little ridge
        p = _logistic(x @ weights)
        slope = x.T @ (p - y) + 0.01 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    # Shift the curve to the threshold that names most texts rightly, toxic and ordinary ones counting as they occur.
    raw = x @ weights
    tried = np.unique(raw)
    cuts = (tried[1:] + tried[:-1]) / 2
    if len(cuts):
        right = [(((raw >= c) & (y == 1)).sum() / max(1, (y == 1).sum()) - OFTENER * ((raw >= c) & (y == 0)).sum()
                  / max(1, (y == 0).sum()), -abs(c)) for c in cuts]
        weights[0] -= cuts[max(range(len(cuts)), key=right.__getitem__)]
    model.weights = tuple(weights.tolist())
    return model


def train_on(docs: DataFrame, labels: DataFrame, rows: int = ROWS_PER_LABEL, longest: int = LONGEST_SAMPLE) -> ToxicityModel:
    """Train on the texts in ``docs`` (doc_id, text) of at most ``rows`` documents of each label in ``labels`` (doc_id, toxic).

    The documents are drawn by ID before any text is read; texts of more than ``longest`` bytes are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    picked = None
    for label, count in [tuple(r) for r in known.groupBy("toxic").count().orderBy("toxic").collect()]:
        likely = known.where((F.col("toxic") == label) & (draw <= (1 << 30) * min(1.0, 4 * rows / count)))
        least = likely.orderBy(draw, "doc_id").limit(rows)
        picked = least if picked is None else picked.unionAll(least)
    if picked is None:
        return train([], [])
    found = (docs.where(F.octet_length("text") <= longest).select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "text").collect())
    return train([r["text"] for r in found], [r["toxic"] for r in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``score`` (0 to 1) and ``predicted`` (1 if toxic); a NULL text counts as empty."""
    kept = [c for c in docs.columns if c not in (text, "score", "predicted")]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([shared.value.score(t.as_py()) for t in batch.column(len(kept))], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in (*kept, text)]).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, with a fifth of them held out from training.

    Returns doc_id, held_out, score and predicted.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_on(docs, labels)
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
