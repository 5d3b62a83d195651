"""Byte-level BPE encoding and decoding of whole text columns.

Words are encoded by speculation: greedy longest matches propose a token
sequence, and a sequence is the BPE result exactly when every adjacent pair of its
tokens is one BPE would leave side by side.  The pairs of all new words of a batch are
looked up together in a sorted table of judged pairs; only words with a failing pair
go through the merge list.  Each worker keeps the encodings of the words it saw last, up to
twice ``CACHE_WORDS``, so memory stays bounded whatever the vocabulary of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rosterkit.session import read_table

CACHE_WORDS = 150_000
ROWS_PER_STEP = 500
TOKENS_PER_STEP = 1 << 20  # that are decoded at once
NO_MERGE = 1 << 40

# Contractions, then letters, digits and other signs each with an optional leading space, then white space.
# A null character ends a piece of text: it is a word of its own, and white space before it is at the end.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s\0{l}{n}]+|\s+(?![^\s\0])|\s+|\0"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def spellings(definition: str) -> dict[int, bytes]:
    """The bytes of each token id, special tokens included."""
    spec, letters = json.loads(definition), _byte_letters()
    return {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()} | {
        t["id"]: t["content"].encode() for t in spec["added_tokens"]}


@lru_cache(maxsize=1)
def spelling_table(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The spellings of all token ids end to end, and where each one starts (one more at the end)."""
    known = spellings(definition)
    every = [known.get(i, b"") for i in range(max(known) + 1)]
    return np.frombuffer(b"".join(every), np.uint8), np.cumsum([0, *map(len, every)])


def decode_ids(ids: list[int], spelling: dict[int, bytes]) -> str:
    """The text of a token sequence; bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(spelling.__getitem__, ids)).decode("utf-8", "replace")


def _by_word(found: list[tuple[np.ndarray, np.ndarray]], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Bring (word, token) arrays into the order of words: all tokens, and how many each word has."""
    word, ids = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=words)


class Codec:
    """Encodes and decodes like the ``tokenizers`` library does with the same vocabulary file.

    Special tokens that occur in a text become their own ids; none are added.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.spelling = spellings(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {token: i for i, token in self.spelling.items() if i not in self.special.values()}
        merges = [(spell(a), spell(b)) for a, b in spec["model"]["merges"]]
        pairs = np.array([self.ids[a] << 20 | self.ids[b] for a, b in merges] + [1 << 62])
        order = np.argsort(pairs)
        self.merge_pairs, self.merge_ranks = pairs[order], order
        self.merge_results = np.array([self.ids[a + b] for a, b in merges] + [0])[order]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        # A trie of all tokens: sorted edges (node, byte), the nodes they lead to, and the token that ends at a node.
        nodes: dict[bytes, int] = {b"": 0}
        for token in self.ids:
            for i in range(1, len(token) + 1):
                nodes.setdefault(token[:i], len(nodes))
        edges = sorted((nodes[p[:-1]] << 8 | p[-1], n) for p, n in nodes.items() if p)
        self.edges, self.targets = (np.array(x) for x in zip(*edges, (1 << 62, 0)))
        self.node_tokens = np.array([self.ids.get(p, -1) for p in nodes])
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.split_any = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        # Up to this code point the letter and digit classes are the same in every Unicode version; only
        # for U+001C to U+001F do the libraries disagree on white space.
        basic = [chr(c) for c in range(0x530)]
        letter = "".join(re.escape(c) for c in basic if c.isalpha())
        digit = "".join(re.escape(c) for c in basic if c.isnumeric() and not c.isalpha())
        self.split_basic = re.compile(SPLIT_PATTERN.format(L=f"[{letter}]", N=f"[{digit}]", l=letter, n=digit)).findall
        self.beyond_basic = re.compile("[^\\x00-\\x1b -\u052f\u2010-\u2027]").search
        # Where single spaces and line ends stand between other characters, words can be cut there.
        self.needs_care = re.compile(r"\s\s|[^\S \n]|^\s|\s$").search
        self.pairs = np.empty(0, np.int64)
        self.pair_fits = np.empty(0, bool)
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of many words at once: each round applies every word's earliest merge, leftmost first.

        Returns the tokens of all words and the number of tokens of each.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        done = []
        while len(ids):
            at = np.searchsorted(self.merge_pairs, pair := ids[:-1] << 20 | ids[1:])
            rank = np.full(len(ids), NO_MERGE)
            fits = (self.merge_pairs[at] == pair) & (word[:-1] == word[1:])
            rank[:-1][fits] = self.merge_ranks[at[fits]]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            best = np.repeat(best, np.diff(np.r_[first, len(ids)]))
            ended = best == NO_MERGE
            done.append((word[ended], ids[ended]))
            hits = np.flatnonzero((rank == best) & ~ended)
            if len(hits):  # of overlapping merges, as in "aaa", every other one applies
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) > 1], np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
                ids[hits] = self.merge_results[at[hits]]
                ended[hits + 1] = True
            ids, word = ids[~ended], word[~ended]
        return _by_word(done, len(words))

    def proposed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches from the left, all words at once: each step reads one more byte of every word."""
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
        ends = np.cumsum(list(map(len, words)))
        word = np.flatnonzero(np.diff(np.r_[0, ends]))
        at = np.r_[0, ends][word]
        node, token, after = np.zeros_like(at), np.zeros_like(at), at.copy()  # the longest token so far, and its end
        found = []
        while len(word):
            key = node << 8 | data[at]
            edge = np.searchsorted(self.edges, key)
            goes = (self.edges[edge] == key) & (at < ends[word])
            node = np.where(goes, self.targets[edge], 0)
            at = at + goes
            matched = goes & (self.node_tokens[node] >= 0)
            token, after = np.where(matched, self.node_tokens[node], token), np.where(matched, at, after)
            found.append((word[~goes], token[~goes]))
            at = np.where(goes, at, after)
            left = goes | (after < ends[word])
            word, at, node, token, after = word[left], at[left], node[left], token[left], after[left]
        return _by_word(found, len(words))

    def _judged(self, pairs: np.ndarray) -> np.ndarray:
        """For each pair code, whether BPE leaves its two tokens side by side."""
        at = np.searchsorted(self.pairs, pairs)
        known = at < len(self.pairs)
        known[known] = self.pairs[at[known]] == pairs[known]
        if not known.all():
            new = np.unique(pairs[~known])
            exact, counts = self.merged([self.spelling[a] + self.spelling[b] for a, b in
                                         zip((new >> 20).tolist(), (new & 0xFFFFF).tolist())])
            first = np.cumsum(counts) - counts
            second = np.minimum(first + 1, len(exact) - 1)
            fits = (counts == 2) & (exact[first] << 20 | exact[second] == new)
            every = np.concatenate([self.pairs, new])
            order = np.argsort(every)
            self.pairs, self.pair_fits = every[order], np.concatenate([self.pair_fits, fits])[order]
            at = np.searchsorted(self.pairs, pairs)
        return self.pair_fits[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words (as the split pattern cuts them), and the number of tokens of each."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ids, counts = self.proposed(words)
        word = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = ~self._judged(ids[inner] << 20 | ids[inner + 1])
        failed = np.unique(word[inner[wrong]])
        if len(failed):
            exact, exact_counts = self.merged([words[i] for i in failed.tolist()])
            right = np.ones(len(words), bool)
            right[failed] = False
            right = right[word]
            return _by_word([(word[right], ids[right]), (np.repeat(failed, exact_counts), exact)], len(words))
        return ids, counts

    def _needs_library(self, piece: str) -> bool:
        return "\0" in piece or bool(self.beyond_basic(piece))

    def _split(self, piece: str) -> list[str]:
        if self._needs_library(piece):
            return [piece[a:b] for _, (a, b) in self.split_any(piece)]
        return self.split_basic(piece)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Add the encodings of new pieces of text to those seen."""
        missing = [p for p in set(pieces) if p not in self.seen]
        again = [p for p in missing if p in self.seen_before]
        self.seen.update(zip(again, map(self.seen_before.__getitem__, again)))
        new = [p for p in missing if p not in self.seen]
        if not new:
            return
        new.sort(key=self._needs_library)
        basic = bisect_left(new, True, key=self._needs_library)
        words = self.split_basic("\0".join(new[:basic]) + "\0") if basic else []
        last = [i for i, w in enumerate(words) if w == "\0"]  # the null character after each piece
        for piece in new[basic:]:
            words += self._split(piece)
            last.append(len(words))
            words.append("\0")
        ids, counts = self.encode_words([w.encode() for w in words])
        ends = (np.cumsum(counts)[last] * 4).tolist()
        tokens = ids.astype(np.int32).tobytes()
        self.seen.update(zip(new, [tokens[a:b - 4] for a, b in zip([0, *ends], ends)]))

    def _pieces(self, text: str) -> list[str]:
        """Cut a text without special tokens where a word surely starts."""
        if self.needs_care(text):
            return self._split(text)
        return text.replace("\n", " \n ").replace(" ", "\0 ").replace("\0 \n\0 ", "\0\n\0").split("\0")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; None encodes to none."""
        cut = []
        for text in texts:
            if not text:
                cut.append([])
            elif "\0" in text or (self.special_split and self.special_split.search(text)):
                parts = self.special_split.split(text) if self.special_split else [text]
                cut.append([w for p in parts if p for w in ([p] if p in self.special else self._split(p))])
            else:
                cut.append(self._pieces(text))
        if len(self.seen) > CACHE_WORDS:
            self.seen_before, self.seen = self.seen, {}
        for content, i in self.special.items():
            self.seen[content] = np.int32(i).tobytes()
        self._learn(p for pieces in cut for p in pieces)
        return [b"".join(map(self.seen.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, which travels to the workers with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encoded(codec: Codec, column: pa.Array) -> pa.ListArray:
    """The token ids of each text of an Arrow column."""
    found = codec.encode(column.to_pylist())
    ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(table: tuple[np.ndarray, np.ndarray], column: pa.ListArray) -> pa.Array:
    """The text of each list of token ids of an Arrow column; bytes that aren't UTF-8 become U+FFFD."""
    spelled, starts = table
    ids = column.flatten().to_numpy()
    rows = np.r_[0, np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy())]
    ends = np.r_[0, np.cumsum(starts[ids + 1] - starts[ids])]
    pieces = []
    for low in range(0, len(ids), TOKENS_PER_STEP):
        first = starts[ids[low:low + TOKENS_PER_STEP]]
        edges = ends[low:low + len(first) + 1]
        pieces.append(spelled[np.arange(edges[0], edges[-1]) + np.repeat(first - edges[:-1], np.diff(edges))].tobytes())
    data, edges = b"".join(pieces), ends[rows]
    try:
        data.decode()
        whole = not any(data[a] & 0xC0 == 0x80 for a in edges[:-1].tolist() if a < len(data))
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.StringArray.from_buffers(len(column), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.string())


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that long texts don't fill the memory."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_PER_STEP):
            yield whole.slice(at, ROWS_PER_STEP)


def encode(texts: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids as an array; a NULL text gives an empty array.

    With ``decoded``, a column of that name holds the text decoded from the ids, in the same pass.
    All other columns stay; those already called ``ids`` or ``decoded`` are replaced.
    """
    kept = [c for c in texts.columns if c not in (text, ids, decoded)]
    schema = T.StructType([texts.schema[c] for c in kept] + [T.StructField(ids, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema = schema.add(decoded, T.StringType())
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)  # a file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in _steps(batches):
            found = _encoded(codec, batch.column(len(kept)))
            added = [found, _decoded(spelling_table(shared.value), found)] if decoded else [found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *added], names=schema.names)

    return texts.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``, decoded from the token ids in ``ids``; NULL ids give an empty text."""
    kept = [c for c in tokens.columns if c not in (text, ids)]
    schema = T.StructType([tokens.schema[c] for c in (*kept, ids)] + [T.StructField(text, T.StringType())])
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            found = _decoded(spelling_table(shared.value), batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return tokens.select(*[F.col(f"`{c}`") for c in (*kept, ids)]).mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both tell whether two runs or two tokenizers agree.

    Returns doc_id, n_tokens, ids_sha256 (of the ids in decimal, joined by commas) and decoded_sha256.
    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = read_vocabulary(path)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
