"""Token counts of whole texts by finite-state transducers, without listing the tokens.

A byte-level BPE tokenizer is compiled into two deterministic transducers:

* The *splitter* reads classes of characters and tells where a word starts.  It has twelve
  states, so a chunk of text whose first state isn't known yet has a map of twelve entries from
  its first state to its last.  All chunks compute their maps side by side, a parallel prefix
  scan composes them, and then every chunk knows the state it starts in.
* The *counter* reads the bytes of a word.  Each of its transitions carries the change in the
  number of tokens, so the sum over a word is its token count.  Its states are compiled when a
  text first needs them and dropped beyond ``MOST_MOVES`` transitions; all words of a slice advance side
  by side, one byte in each step.

Why the counter is finite: of the tokens that end at a byte, BPE of the text so far ends with the
only one that fits the last token before it.  What follows therefore depends on the places where
a longer token may have begun, and on the last token before each of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rosterkit.llm.bpe import read_vocabulary, spellings
from rosterkit.llm.wordhash import SLICE_BYTES, text_slices
from rosterkit.session import read_table

MODEL_CONTEXT = 1024  # tokens; longer documents need cutting before training
TABLE_BITS = 21
MOST_MOVES = 600_000  # transitions that a worker keeps; one slice of text can add as many as it has bytes
CHUNK = 64  # characters of a splitter chunk
FEW_WORDS = 64  # from here on words are followed one by one
CHANGES = 1 << 12  # a transition is stored as next state * CHANGES + change in tokens + NO_CHANGE
NO_CHANGE = CHANGES // 2  # above the length of any token in bytes
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PROBED = 0x40000  # characters beyond are neither letters, numbers nor white space

# Classes of characters.  The letters that can follow an apostrophe in a contraction have their own.
LETTER, S_T_M_D, R, V, L, E, NUMBER, SPACE, BLANK, QUOTE, SIGN, END = range(12)
CONTRACTIONS = {(R, E), (V, E), (L, L)}
# States of the splitter: what was read since the current word started.
(FRESH, LETTERS, NUMBERS, SIGNS, ONE_SPACE, ONE_BLANK, BLANKS_SPACE, BLANKS, APOSTROPHE,
 QUOTE_R, QUOTE_V, QUOTE_L) = range(12)
STATES = 12
HALF_READ = {QUOTE_R: R, QUOTE_V: V, QUOTE_L: L}
RUNS = {LETTER: LETTERS, S_T_M_D: LETTERS, R: LETTERS, V: LETTERS, L: LETTERS, E: LETTERS, NUMBER: NUMBERS,
        QUOTE: SIGNS, SIGN: SIGNS}


def split_step(state: int, kind: int) -> tuple[int, int]:
    """The splitter's next state, and the words that now turn out to start: 1 at this character, 2 at the one before, 3 at both."""
    if state in HALF_READ:
        if (HALF_READ[state], kind) in CONTRACTIONS:
            return FRESH, 0
        after, starts = split_step(LETTERS, kind)
        return after, starts | 2  # no contraction: the apostrophe stands alone
    if kind == END:
        return FRESH, 1
    if kind in (SPACE, BLANK):
        if state in (ONE_SPACE, ONE_BLANK, BLANKS_SPACE, BLANKS):
            return (BLANKS_SPACE if kind == SPACE else BLANKS), 0
        return (ONE_SPACE if kind == SPACE else ONE_BLANK), 1
    if state == APOSTROPHE:
        if kind == S_T_M_D:
            return FRESH, 0
        if kind in (R, V, L):
            return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
        state = SIGNS
    if state in (ONE_SPACE, BLANKS_SPACE):  # the last space belongs to the next word
        return RUNS[kind], 0 if state == ONE_SPACE else 2
    if state == RUNS[kind]:
        return state, 0
    return (APOSTROPHE if kind == QUOTE else RUNS[kind]), 3 if state == BLANKS else 1


_STEPS = np.array([split_step(s, k) for k in range(12) for s in range(STATES)])
_NEXT, _STARTS = _STEPS[:, 0].copy(), _STEPS[:, 1].astype(np.uint8)


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions where a word starts, in an array of character classes whose last one is END."""
    chunks = -(-len(kinds) // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.int64)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T) * STATES
    maps = np.tile(np.arange(STATES), (chunks, 1))
    for column in grid:
        maps = _NEXT[column[:, None] + maps]
    span = 1
    while span < chunks:  # afterwards each map leads from the start of the text to the end of its chunk
        maps = np.concatenate([maps[:span], np.take_along_axis(maps[span:], maps[:-span], axis=1)])
        span *= 2
    state = np.r_[FRESH, maps[:-1, FRESH]]
    starts = np.empty((CHUNK, chunks), np.uint8)
    for i, column in enumerate(grid):
        at = column + state
        state, starts[i] = _NEXT[at], _STARTS[at]
    starts = starts.T.reshape(-1)[:len(kinds)]
    here = (starts & 1).astype(bool)
    here[:-1] |= starts[1:] > 1
    return np.flatnonzero(here)


@lru_cache(maxsize=1)
def character_classes(definition: str) -> bytes:
    """The class of every character, found by asking the library with which neighbours it stays in one word."""
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    kinds = np.full(0x110000, SIGN, np.uint8)
    for low in range(0, PROBED, 0x4000):
        codes = np.array([c for c in range(low, low + 0x4000) if not 0xD800 <= c < 0xE000])
        found = np.full(len(codes), BLANK, np.uint8)
        for neighbour, kind in (("a", LETTER), ("1", NUMBER), ("!", SIGN)):
            alone = np.zeros(3 * len(codes), bool)
            alone[[a for _, (a, _) in split("".join(f"{neighbour}{chr(c)}\n" for c in codes.tolist()))]] = True
            found[~alone[1::3]] = kind
        kinds[codes] = found
    for characters, kind in (("stmd", S_T_M_D), ("r", R), ("v", V), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds.tobytes()


class Counter:
    """The transducer from the bytes of a word to its number of BPE tokens."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        ids = model["vocab"]
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # the two tokens that merge into one, and when
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks[ids[a], ids[b]] = rank
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], rank))
        spelling = spellings(definition)
        self.edges: dict[int, int] = {}  # of the trie of all tokens, by node * 256 + byte
        self.tokens = [-1]  # the token that ends at a node
        never = set()  # tokens whose own bytes BPE merges otherwise
        for token in sorted(ids.values(), key=lambda t: self.parts.get(t, (0, 0, -1))[2]):
            if token in self.parts:
                a, b, rank = self.parts[token]
                if a in never or b in never or not self._fit(a, b, rank):
                    never.add(token)
                    continue
            node = 0
            for byte in spelling[token]:
                node = self.edges.setdefault(node << 8 | byte, len(self.tokens))
                if node == len(self.tokens):
                    self.tokens.append(-1)
            self.tokens[node] = token
        self.inner = {edge >> 8 for edge in self.edges}
        self._forget([])

    def _fit(self, left: int, right: int, own: int = -1) -> bool:
        """Whether BPE leaves two tokens side by side (but for the merge ``own``).

        Undoes the merges on both sides of their border, latest first.  Two neighbours would have merged
        if their merge comes before those that used them up; equal merges go from left to right.
        """
        never = used_left = used_right = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right), never)
            if rank < used_left and rank <= used_right and rank not in (own, never):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[2] > b[2]):
                _, left, used_left = a
            else:
                right, _, used_right = b

    def _forget(self, kept: list[tuple]) -> None:
        """Start anew with only the first state and those in ``kept``."""
        self.states: list[tuple[int, ...]] = [(), (NO_CHANGE,)]
        self.numbers = {(NO_CHANGE,): 1}
        self.fits: dict[int, bool] = {}
        self.moves: dict[int, int] = {}  # taken by words that were followed alone
        self.keys = np.zeros(1 << TABLE_BITS, np.int64)  # a hash table of the others
        self.values = np.zeros(1 << TABLE_BITS, np.int64)
        self.filled = 0
        for state in kept:
            self._number(state)

    def _number(self, state: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _compile(self, key: int) -> int:
        """Work out the transition from state ``key // 256`` with byte ``key % 256``.

        A state lists the places where a token may have begun, the earliest first: the trie node reached
        from there, the last token before it (plus 1; 0: none), and how many tokens fewer there are up to
        there than up to here (plus NO_CHANGE), packed into one number.
        """
        byte, opened = key & 255, []
        for place in self.states[key >> 8]:
            node = self.edges.get(place >> 32 << 8 | byte)
            if node is not None:
                opened.append((node, place & 0xFFFFFFFF))
        for node, past in opened:
            last = self.tokens[node]
            if last >= 0 and (past < CHANGES or self._fits(past // CHANGES - 1, last)):
                break
        change = 1 + NO_CHANGE - past % CHANGES
        after = *(n << 32 | p + change for n, p in opened if n in self.inner), (last + 1) * CHANGES + NO_CHANGE
        return self._number(after) * CHANGES + change + NO_CHANGE

    def _fits(self, left: int, right: int) -> bool:
        found = self.fits.get(left << 32 | right)
        if found is None:
            found = self.fits[left << 32 | right] = self._fit(left, right)
        return found

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table slot of each key, or the free one where it would go, and whether it is free."""
        slot = (keys.view(np.uint64) * SPREAD >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        found = self.keys[slot]
        other = np.flatnonzero((found != keys) & (found != 0))
        while len(other):
            slot[other] = slot[other] + 1 & (1 << TABLE_BITS) - 1
            found[other] = self.keys[slot[other]]
            other = other[(found[other] != keys[other]) & (found[other] != 0)]
        return slot, found == 0

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """The transitions of many keys; those not taken before are compiled."""
        slot, free = self._look_up(keys)
        if free.any():
            new = np.unique(keys[free])
            self.filled += len(new)
            moves = np.fromiter(map(self._compile, new.tolist()), np.int64, len(new))
            while len(new):  # of new keys with the same free slot, one takes it and the others look again
                place, first = np.unique(self._look_up(new)[0], return_index=True)
                self.keys[place], self.values[place] = new[first], moves[first]
                new, moves = np.delete(new, first), np.delete(moves, first)
            slot[free] = self._look_up(keys[free])[0]
        return self.values[slot]

    def _live(self, states: np.ndarray) -> np.ndarray:
        """The numbers of ``states``, after dropping all others if there are too many."""
        if self.filled <= MOST_MOVES:
            return states
        used, place = np.unique(states, return_inverse=True)
        kept = [self.states[s] for s in used.tolist()]
        self._forget(kept)
        return np.array([self.numbers[s] for s in kept])[place]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that the unfinished ones stay in front
        first, last = starts[order], ends[order]
        unfinished = len(order) - np.cumsum(np.bincount(last - first))
        state, tokens = np.ones(len(order), np.int64), np.zeros(len(order), np.int64)
        for step, words in enumerate(unfinished.tolist()):
            if words <= FEW_WORDS:
                break
            state = self._live(state[:words])
            move = self._follow(state << 8 | data[first[:words] + step])
            state = move // CHANGES
            tokens[:words] += move % CHANGES - NO_CHANGE
        for i, reached in enumerate([self.states[s] for s in state[:words].tolist()]):
            tokens[i] += self._rest(self._number(reached), data[first[i] + step:last[i]].tobytes())
        counts = np.empty_like(tokens)
        counts[order] = tokens
        return counts

    def _rest(self, state: int, rest: bytes) -> int:
        """Change in the number of tokens from ``state`` to the end of a word."""
        tokens = 0
        for byte in rest:
            move = self.moves.get(state << 8 | byte)
            if move is None:
                state = int(self._live(np.array([state]))[0])
                move = self.moves[state << 8 | byte] = self._compile(state << 8 | byte)
                self.filled += 1
            state = move // CHANGES
            tokens += move % CHANGES - NO_CHANGE
        return tokens


class TokenCounter:
    """Counts tokens like the ``tokenizers`` library does with the same byte-level BPE file.

    Special tokens that occur in a text count as one; none are added.
    """

    def __init__(self, definition: str, kinds: bytes):
        spec = json.loads(definition)
        split, added = spec["pre_tokenizer"], spec["added_tokens"]
        if (spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only byte-level BPE with its own split pattern and without a normalizer can be compiled")
        self.kinds = np.frombuffer(kinds, np.uint8)
        self.counter = Counter(definition)
        special = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None

    def _parts(self, data: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut texts around special tokens and long ones before white space: the edges, and which parts are special."""
        more, special = set(), set()
        if self.special:
            for m in self.special.finditer(data):
                a, b = m.span()
                if np.searchsorted(edges, a, "right") == np.searchsorted(edges, b):  # within one text
                    more |= {a, b}
                    special.add(a)
        if len(data) > SLICE_BYTES:
            for at in range(SLICE_BYTES, len(data), SLICE_BYTES):
                if m := _WORD_END.search(data, at, at + SLICE_BYTES):
                    more.add(m.end())
        if not more:
            return edges, np.zeros(len(edges) - 1, bool)
        cut = np.union1d(edges, np.fromiter(more, np.int64))
        return cut, np.isin(cut[:-1], np.fromiter(special, np.int64))

    def _counts(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Tokens of each part of ``data`` between two neighbouring edges."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        ends = np.searchsorted(place, edges[1:])
        kinds = np.insert(self.kinds[points], ends, END)
        begins = np.insert(place, ends, edges[1:])[word_starts(kinds)]
        words = np.flatnonzero(np.diff(begins))
        begins, stops = begins[words], begins[words + 1]
        part = np.searchsorted(edges, begins, "right") - 1
        if not len(begins):
            return np.zeros(len(edges) - 1, np.int64)
        return np.bincount(part, self.counter.count(data, begins, stops), len(edges) - 1).astype(np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text of an Arrow column; NULL has none."""
        counts = np.zeros(len(column), np.int64)
        for row, data, edges in text_slices(column):
            texts = np.unique(edges)  # without the empty ones
            cut, special = self._parts(data.tobytes(), texts)
            low = 0
            while low < len(cut) - 1:
                high = max(low + 1, int(np.searchsorted(cut, cut[low] + 2 * SLICE_BYTES, "right")) - 1)
                found = np.where(special[low:high], 1,
                                 self._counts(data[cut[low]:cut[high]], cut[low:high + 1] - cut[low]))
                owner = row + np.searchsorted(edges, cut[low:high], "right") - 1
                np.add.at(counts, owner, found)
                low = high
        return counts


_WORD_END = re.compile(rb"[!-~](?=[ \n\r\t])")  # a word surely starts after such a character


@lru_cache(maxsize=1)
def _token_counter(definition: str, kinds: bytes) -> TokenCounter:
    return TokenCounter(definition, kinds)


def count_tokens(texts: DataFrame, vocabulary: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by ``count``, its number of tokens under the tokenizer file ``vocabulary``.

    NULL and empty texts have none.  Texts may be of any length.  Repeated rows each stay; all other columns
    stay, but one already called ``count`` is replaced.  An empty table gives an empty result.
    """
    kept = [c for c in texts.columns if c not in (text, count)]
    schema = T.StructType([texts.schema[c] for c in kept] + [T.StructField(count, T.LongType())])
    shared = texts.sparkSession.sparkContext.broadcast(  # a file of a few MB and a byte for each character there is
        (vocabulary, character_classes(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _token_counter(*shared.value)
        for batch in batches:
            found = pa.array(counter.count(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], found], names=schema.names)

    return texts.select(*[F.col(f"`{c}`") for c in (*kept, text)]).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None,
                          limit: int = MODEL_CONTEXT) -> DataFrame:
    """How many tokens each document has, to plan batches and training cost, and whether it exceeds a model's context.

    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit (more than ``limit`` tokens).
    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, vocabulary).withColumn("over_limit", F.col("n_tokens") > limit)
