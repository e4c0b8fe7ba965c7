"""Sampled SentencePiece segmentations that repeat exactly, and their decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward pass
sums the weight of the ways that reach each position; a backward pass then draws
one way, piece by piece, in proportion to its weight.  The random numbers of a
row come from its key alone, so a row gets the same pieces whatever the
partitioning, the order or the number of attempts of a task.

No piece goes on past a word into the next blank, so the lattice falls apart
into those of blank-led words.  Each distinct word runs its forward pass once,
and the backward passes of all words of a batch are drawn together.

Characters without a piece, and a literal U+2581 (the sign that stands for a
blank in pieces), become byte pieces.  So decoding gives back every text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from bourse.llm.batches import list_column, small_batches

BLANK = "▁"
WORD = re.compile(r" *[^ ]+| +")
# Code points are below this.
CHARACTERS = 1 << 21
# Edges of word lattices that a task keeps for later rows before it starts anew.
MAX_EDGES = 1_500_000
# Text whose words are drawn together.
BATCH_BYTES = 500_000
# Sequence constants of the SplitMix64 generator.
STEP, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Vocabulary:
    """Pieces of a SentencePiece model with their weights, as a trie in arrays, and how to spell them.

    Unigram models hold log probabilities.  Merge models hold minus the rank of
    each piece; pieces then weigh as Zipf's law has it for that rank.
    ``temperature`` above 1 evens the weights out, below 1 it sharpens them.
    """

    def __init__(self, model: bytes, temperature: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        scores = np.array([sp.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores)
        scores = scores / temperature
        scores -= np.log(np.exp(scores).sum())
        names = [sp.id_to_piece(i).replace(BLANK, " ") for i in plain]
        self.pieces = dict(zip(names, zip(plain, scores.tolist(), strict=True), strict=True))
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown_score = scores.min() - 10
        spelled = [b""] * len(ids)
        for i, name in zip(plain, names, strict=True):
            spelled[i] = name.encode()
        for b, i in enumerate(self.bytes):
            spelled[i] = bytes([b])
        self.spelled = pa.array(spelled, pa.large_binary())
        # States of the trie are prefixes of pieces; 0 is the empty one.
        states = {"": 0}
        for name in names:
            for k in range(1, len(name) + 1):
                states.setdefault(name[:k], len(states))
        steps = sorted((states[prefix[:-1]] * CHARACTERS + ord(prefix[-1]), state) for prefix, state in states.items() if prefix)
        self.steps, self.reached = (np.array(x) for x in zip(*steps, strict=True))
        ends = [self.pieces.get(prefix, (-1, 0.0)) for prefix in states]
        self.piece_of, self.score_of = np.array([e[0] for e in ends]), np.array([e[1] for e in ends])

    def step(self, state: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states go on with their character, and the states that these reach."""
        wanted = state * CHARACTERS + character
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        on = self.steps[at] == wanted
        return on, self.reached[at[on]]


class Lattices:
    """Forward-filtered lattices of words, as one table of edges for all of them.

    A node stands for the end of a character; its edges lead back by one piece
    each.  ``upto`` is the node's number plus the summed probability of its edges
    so far, so one search finds the edge for a node and a random number.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.end_of: dict[str, int] = {}
        self.upto, self.back, self.piece, self.nodes = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32), 0

    def _edges(self, characters: np.ndarray, word_end: np.ndarray) -> list[np.ndarray]:
        """First and last character, piece and log weight of all pieces that occur in the words."""
        v, edges, length = self.vocabulary, [], 0
        start, state = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        covered = np.zeros(len(characters), bool)
        while len(start):
            on, state = v.step(state, characters[start + length])
            start = start[on]
            whole = v.piece_of[state] >= 0
            edges.append((start[whole], start[whole] + length, v.piece_of[state[whole]], v.score_of[state[whole]]))
            if not length:
                covered[start[whole]] = True
            length += 1
            on = start + length < word_end[start]
            start, state = start[on], state[on]
        bare = np.flatnonzero(~covered)
        edges.append((bare, bare, -1 - characters[bare], np.full(len(bare), v.unknown_score)))
        return [np.concatenate(x) for x in zip(*edges, strict=True)]

    def add(self, words: list[str]) -> None:
        """Run the forward pass for new words, position by position over all of them at once."""
        lengths = np.array([len(w) + 1 for w in words])
        word_end = np.repeat(np.cumsum(lengths), lengths)
        word_start = word_end - np.repeat(lengths, lengths)
        characters = np.frombuffer("".join(" " + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        start, end, piece, score = self._edges(characters, word_end)
        order = np.argsort((end - word_start[end]) * len(characters) + end, kind="stable")
        start, end, piece, score = start[order], end[order], piece[order], score[order]
        opens = np.flatnonzero(np.diff(end, prepend=-1))  # the first edge of each node
        numbers = np.empty(len(characters), np.int64)
        numbers[end[opens]] = self.nodes + np.arange(len(opens))
        inner = start > word_start[start]
        reached, share = np.zeros(len(characters)), np.empty(len(end))
        position = end[opens] - word_start[end[opens]]
        turns = [*np.flatnonzero(np.diff(position, prepend=-1)), len(opens)]
        bounds = np.append(opens, len(end))
        for a, b in zip(turns, turns[1:], strict=False):
            low, high = bounds[a], bounds[b]
            first, sizes = bounds[a:b] - low, np.diff(bounds[a:b + 1])
            weight = score[low:high] + np.where(inner[low:high], reached[start[low:high] - 1], 0.0)
            most = np.maximum.reduceat(weight, first)
            weight = np.exp(weight - np.repeat(most, sizes))
            total = np.add.reduceat(weight, first)
            reached[end[bounds[a:b]]] = most + np.log(total)
            share[low:high] = weight / np.repeat(total, sizes)
        sizes, summed = np.diff(bounds), np.cumsum(share)
        before = np.repeat(summed[opens] - share[opens], sizes)
        upto = np.repeat(numbers[end[opens]], sizes) + np.clip(summed - before, 0, 1)
        upto[bounds[1:] - 1] = numbers[end[opens]] + 1
        back = np.where(inner, numbers[start - 1], -1)
        self.upto = np.concatenate([self.upto, upto])
        self.back = np.concatenate([self.back, back.astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.nodes += len(opens)
        self.end_of.update(zip(words, numbers[np.cumsum(lengths) - 1].tolist(), strict=True))

    def sample(self, words: list[list[str]], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drawn piece ids of all rows, and how many each row has; ``words`` and ``seeds`` go by row."""
        if len(self.back) > MAX_EDGES:
            self.clear()
        if new := list({w for row in words for w in row}.difference(self.end_of)):
            self.add(new)
        per_row = np.array([len(w) for w in words], np.int64)
        end_of = self.end_of
        at = np.array([end_of[w] for row in words for w in row], np.int64)
        first = np.repeat(np.cumsum(per_row) - per_row, per_row)
        state = _mixed(np.repeat(seeds, per_row) + (np.arange(len(at)) - first).astype(np.uint64) * STEP)
        # Equal words side by side read the same part of the table.
        word = np.argsort(at, kind="stable")
        at, state, drawn, count = at[word], state[word], [], np.zeros(len(at), np.int64)
        while len(at):
            state = state + STEP
            edge = np.searchsorted(self.upto, at + (_mixed(state) >> np.uint64(40)) * 2.0**-24, "right")
            drawn.append((word, self.piece[edge]))
            count[word] += 1
            at = self.back[edge].astype(np.int64)
            on = at >= 0
            at, state, word = at[on], state[on], word[on]
        ids, left = np.empty(count.sum(), np.int32), np.cumsum(count)
        for word, pieces in drawn:  # from the last piece of each word to its first
            left[word] -= 1
            ids[left[word]] = pieces
        row = np.repeat(np.repeat(np.arange(len(words)), per_row), count)
        return self._spelled_out(ids, row, len(words))

    def _spelled_out(self, ids: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece, held as ``-1 - code point``, replaced by their byte pieces."""
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            spelled = [[self.vocabulary.bytes[b] for b in chr(-1 - c).encode()] for c in ids[bare].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[bare] = [len(s) for s in spelled]
            at, row = np.cumsum(sizes) - sizes, np.repeat(row, sizes)
            ids = np.repeat(ids, sizes)
            ids[np.repeat(at[bare], sizes[bare]) + _counted(sizes[bare])] = [b for s in spelled for b in s]
        return ids, np.bincount(row, minlength=rows)


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def words_of(text: str) -> list[str]:
    """The text with a blank before it, cut before each run of blanks; the first blank of each part is left out."""
    return [w[1:] for w in WORD.findall(" " + text)] if "  " in text or text.endswith(" ") else text.split(" ")


def _mixed(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> np.uint64(30))) * MIX_1
    state = (state ^ (state >> np.uint64(27))) * MIX_2
    return state ^ (state >> np.uint64(31))


def _encoded(batches, lattices: Lattices, columns: list[str], seed: int):
    """Batches of ``columns`` and ``piece_ids``, small ones, so a task holds little text at a time."""
    for batch in small_batches(batches, ["text"], BATCH_BYTES):
        texts = batch.column("text").to_pylist()
        seeds = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in batch.column("doc_id").to_pylist()], np.uint64)
        ids, lengths = lattices.sample([words_of(t) if t else [] for t in texts], seeds)
        lists = list_column(ids, lengths)
        missing = pa.array([t is None for t in texts], pa.bool_())
        lists = pc.if_else(missing, pa.scalar(None, lists.type), lists)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), lists], [*columns, "piece_ids"])


def _decoded(batches, vocabulary: Vocabulary):
    """The batches with one more column ``text``, spelled by ``piece_ids``."""
    for batch in batches:
        lists = batch.column("piece_ids")
        flat = vocabulary.spelled.take(lists.flatten())
        content = flat.buffers()[2].to_pybytes() if flat.buffers()[2] else b""
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        ends = flat.buffers()[1] and np.frombuffer(flat.buffers()[1], np.int64)[ends]
        texts = [None if null else content[a + 1:b].decode() for null, a, b in
                 zip(lists.is_null().to_pylist(), ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def _schema(df: DataFrame, columns: list[str]) -> str:
    kinds = dict(df.dtypes)
    return ", ".join(f"`{c}` {kinds[c]}" for c in columns)


def encode(docs: DataFrame, model: bytes, seed: int = 0, temperature: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep``, and ``piece_ids``: one sampled segmentation per document.

    The sample depends on the text, ``doc_id`` and ``seed`` only; repeated rows get
    equal samples.  A NULL text has NULL pieces, an empty text has none.
    """
    columns = ["doc_id", *keep]
    return docs.select(*columns, "text").mapInArrow(
        lambda batches: _encoded(batches, Lattices(Vocabulary(model, temperature)), columns, seed),
        _schema(docs, columns) + ", piece_ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows with one more column ``text``, spelled by ``piece_ids``; NULL pieces give a NULL text."""
    return encoded.mapInArrow(lambda batches: _decoded(batches, Vocabulary(model)), _schema(encoded, encoded.columns) + ", text string")


def encode_and_decode(docs: DataFrame, model: bytes, seed: int = 0, temperature: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``decode`` of ``encode`` in one step, so a task needs a single worker with one vocabulary."""
    columns = ["doc_id", *keep]

    def run(batches):
        vocabulary = Vocabulary(model, temperature)
        yield from _decoded(_encoded(batches, Lattices(vocabulary), columns, seed), vocabulary)

    return docs.select(*columns, "text").mapInArrow(run, _schema(docs, columns) + ", piece_ids array<int>, text string")
