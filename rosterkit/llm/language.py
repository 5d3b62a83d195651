"""Language identification by averaged subword embeddings and a linear softmax.

The subwords of a text are its byte trigrams (ASCII letters in lower case), hashed into
``BUCKETS`` embeddings.  A text is the average of its embeddings, classified by one linear
layer; both are trained together by stochastic gradient descent on a bounded sample of
labelled rows.  Averaging and the linear layer commute, so the trained model shrinks to
one row of class scores for each bucket, and a text costs one table lookup a byte.
A temperature makes the scores probabilities, and texts below a calibrated score count as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.llm.wordhash import text_slices
from rosterkit.session import read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
ROWS_PER_LANGUAGE = 600  # labelled rows that training reads
PIECE_BYTES = 300  # texts are trained in pieces of about this size, so that short texts count too
EPOCHS = 3
REJECTED_SHARE = 0.001  # of correctly named calibration texts
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_HAS_LETTER = regex.compile(r"\p{L}").search


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row for each bucket, one of zeros for no trigram, and a column for each language
    bias: np.ndarray
    least: float = 0.0  # texts that score less are rejected

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """A row of class probabilities for each text."""
        out = np.empty((len(column), len(self.languages)))
        for row, data, offsets in text_slices(column):
            codes, counts = trigrams(data, offsets)
            sums = np.zeros((len(counts), len(self.languages)))
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                sums[filled] = np.add.reduceat(self.scores[codes], offsets[filled], axis=0, dtype=np.float64)
            logits = sums / np.maximum(counts, 1)[:, None] + self.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            out[row:row + len(counts)] = odds / odds.sum(axis=1, keepdims=True)
        return out


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram that starts at each byte (``BUCKETS``: none), and the trigrams of each text."""
    low = _LOWER[data]
    codes = np.full(len(data), BUCKETS, np.uint32)
    if len(data) > 2:
        joined = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
        codes[:-2] = (joined * np.uint32(2654435761)) >> np.uint32(32 - 15)
    for back in (1, 2):  # a trigram never reaches into the next text
        at = offsets[1:] - back
        codes[at[at >= offsets[:-1]]] = BUCKETS
    return codes, np.maximum(np.diff(offsets) - 2, 0)


def train(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Fit the model on whole texts; every fifth text only calibrates the scores and the rejection."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    calibrates = np.arange(len(texts)) % 5 == 4
    rng = np.random.default_rng(seed)
    examples = []
    for text, label in ((t.encode(), y) for t, y, c in zip(texts, target, calibrates) if not c):
        for at in range(0, max(len(text), 1), PIECE_BYTES):
            piece = np.frombuffer(text[at:at + PIECE_BYTES], np.uint8)
            codes, count = trigrams(piece, np.array([0, len(piece)]))
            if count[0]:
                examples.append((*np.unique(codes[:count[0]], return_counts=True), label))
    embedding = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = EPOCHS * len(examples)
    for step, k in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)]) if steps else ()):
        codes, counts, label = examples[k]
        share = counts / counts.sum()
        average = share @ embedding[codes]
        logits = average @ layer + bias
        slope = np.exp(logits - logits.max())
        slope /= slope.sum()
        slope[label] -= 1
        slope *= 0.5 * (1 - step / steps)
        back = layer @ slope
        layer -= np.outer(average, slope)
        bias -= 0.1 * slope
        embedding[codes] -= len(codes) * share[:, None] * back
    embedding[BUCKETS] = 0
    model = LanguageModel(languages, (embedding @ layer).astype(np.float32), bias)
    if calibrates.any() and len(languages) > 1:
        _calibrate(model, pa.array([t for t, c in zip(texts, calibrates) if c], pa.large_string()), target[calibrates])
    return model


def _calibrate(model: LanguageModel, texts: pa.Array, target: np.ndarray) -> None:
    """Choose the temperature of least log loss, then the score under which few right answers lie."""
    logits = np.log(np.maximum(model.probabilities(texts), 1e-30))

    def at(scale: float) -> np.ndarray:
        odds = np.exp(scale * (logits - logits.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    loss = lambda scale: -np.log(np.maximum(at(scale)[np.arange(len(target)), target], 1e-12)).mean()
    scale = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0), key=loss)
    model.scores, model.bias = model.scores * np.float32(scale), model.bias * scale
    right = at(scale)[at(scale).argmax(axis=1) == target].max(axis=1)
    chance = 1 / len(model.languages)
    model.least = float(min(np.quantile(right, REJECTED_SHARE), (1 + chance) / 2)) if len(right) else 0.0


def train_on(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``rows`` texts of each language in ``labelled`` (doc_id, text, lang)."""
    known = labelled.where("lang is not null and text is not null")
    pick = Window.partitionBy("lang").orderBy("pick", "doc_id")
    ids = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("pick"))
    # Of a large language only the ids with the least hashes, about four times the rows wanted, reach the ranking.
    least = (F.lit(4.0 * rows) / F.count("*") - 0.5) * F.lit(2.0**64)
    picked = (ids.join(F.broadcast(ids.groupBy("lang").agg(least.alias("least"))), "lang").where(F.col("pick") <= F.col("least"))
              .withColumn("place", F.row_number().over(pick)).where(F.col("place") <= rows)
              .select("doc_id").distinct())  # bounded by rows and languages
    sample = known.join(F.broadcast(picked), "doc_id").select("text", "lang").orderBy(F.xxhash64("doc_id"), "text")
    found = sample.collect()
    return train([r["text"] for r in found], [r["lang"] for r in found])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by lang_pred, score (0 to 1) and accepted; columns of these names are replaced.

    A text that is NULL or has no letter gets 'und', the score 0 and is rejected.
    """
    added = ("lang_pred", "score", "accepted")
    kept = [c for c in docs.columns if c not in (text, *added)]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few bytes for each bucket and language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, score, accepted = judged(batch.column(len(kept)), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], named, score, accepted], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in (*kept, text)]).mapInArrow(run, schema)


def judged(column: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and acceptance of each text of an Arrow column."""
    has_letter = np.array([bool(t and _HAS_LETTER(t)) for t in column.to_pylist()], bool) & bool(model.languages)
    if not has_letter.any():
        chances = np.zeros((len(column), 1))
    else:
        chances = model.probabilities(column)
    names = np.array(model.languages or [UNDETERMINED], object)[chances.argmax(axis=1)]
    names[~has_letter] = UNDETERMINED
    score = np.where(has_letter, chances.max(axis=1), 0.0)
    return pa.array(names, pa.string()), pa.array(score), pa.array(has_letter & (score >= model.least))


def keep_identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told, all columns kept.

    With no labelled row there is nothing to tell a language by, and texts with a letter stay.
    """
    model = train_on(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value.languages:
                yield batch.filter(judged(batch.column(at), shared.value)[2])
            else:
                yield batch.filter(pa.array([bool(t and _HAS_LETTER(t)) for t in batch.column(at).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with a quarter of them held out from training.

    Returns doc_id, held_out, lang_pred, score and accepted.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_on(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
