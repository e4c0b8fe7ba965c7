"""Tokenised documents in compact binary files, and back.

A file is a sequence of blocks; a block holds whole documents, about
``BLOCK_IDS`` ids, and can be read alone: its model starts anew and its ids have
a checksum.  Layout of a block, numbers little-endian:

====================  =====================================================
4 bytes               ``TIDS``
header                see ``HEADER``: place of the block, counts, sizes, CRC-32 of
                      all ids as unsigned 32-bit numbers
document table        zlib: ids of documents, a NULL mark for each, counts of ids
token ids             as :mod:`bourse.llm.range_coder` writes them
1 byte                line feed
====================  =====================================================

Documents lie in ascending order of their ids over all files; parts and blocks
are numbered in that order.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bourse.llm import range_coder
from bourse.llm.batches import list_column, small_batches, texts
from bourse.llm.binary_files import read_binary, write_binary

MAGIC = b"TIDS"
# part, block, documents, ids, alphabet, bytes of the document table, bytes of the token ids, CRC-32
HEADER = struct.Struct("<IIIQIIQI")
BLOCK_IDS = 1 << 21
BLOCKS_PER_FILE = 8
END_ID = 0
# How byte-level vocabularies write a blank.
BLANK = "\u0120"
# Distinct pieces of text, and ids of pieces, that a worker keeps before it forgets those not met lately.
MAX_PIECES, MAX_IDS = 1_000_000, 8_000_000
# Bytes of text whose pieces are looked up together.
RUN_BYTES = 1 << 23
# Pieces that go through the tokenizer as one text.
GROUP_PIECES = 20

# Kinds of characters, by byte.  Two-byte letters count by their first byte; whatever is not listed is UNKNOWN.
UNKNOWN, SPACE, GAP, LETTER, DIGIT, MARK, QUOTE = range(7)
KINDS = np.full(256, UNKNOWN, np.uint8)
KINDS[33:127] = MARK
for _bytes, _kind in ((b" ", SPACE), (b"\t\n\r", GAP), (b"'", QUOTE), (b"0123456789", DIGIT),
                      ([*range(65, 91), *range(97, 123), *range(0xC3, 0xCB), 0xD0, 0xD1], LETTER)):
    KINDS[list(_bytes)] = _kind
# One blank and characters of one kind: the tokenizer takes such a piece as one word.
PLAIN = r"^ (?:[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2BF}\x{400}-\x{47F}]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)$"


def _cut_rules() -> tuple[np.ndarray, np.ndarray]:
    """For each two neighbouring kinds: is there a cut between them, and is there one before the first of them."""
    between, before = np.zeros((7, 7), bool), np.zeros((7, 7), bool)
    solid = [LETTER, DIGIT, MARK, QUOTE]
    for a in solid:
        between[a, [SPACE, GAP]] = between[GAP, a] = True
        before[[SPACE, GAP], a] = True
        # A quote may begin an ending such as 's, or belong to the marks around it.
        between[a, solid] = [a not in (b, QUOTE) and (a, b) != (MARK, QUOTE) for b in solid]
    return between.ravel(), before.ravel()


CUT_BETWEEN, CUT_BEFORE = _cut_rules()


def cut_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 texts, which begin at ``starts``, where a piece begins.

    The byte-level pattern of GPT-2 splits a text at all these places, whatever
    surrounds them.  So the ids of a text are those of its pieces, one after the other.
    """
    kinds = KINDS[data]
    follows = np.flatnonzero((data & 0xC0) == 0x80)
    first, second = data[follows - 1], data[follows]
    letter = (KINDS[first] == LETTER) & (first >= 0x80) & ~((first == 0xC3) & ((second == 0x97) | (second == 0xB7)))
    kinds[follows] = np.where(letter, LETTER, UNKNOWN)
    kinds[follows[~letter] - 1] = UNKNOWN
    pairs = kinds[:-1] * np.uint8(7) + kinds[1:]
    starts = starts[starts < len(data)]
    pairs[starts[starts > 0] - 1] = 0
    cuts = np.zeros(len(data), bool)
    cuts[1:] = CUT_BETWEEN[pairs]
    cuts[:-1] |= CUT_BEFORE[pairs]
    cuts[starts] = True
    return cuts


def _spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` values from ``starts[i]`` on, for each i, in one array."""
    before = np.cumsum(sizes) - sizes
    return values.take(np.repeat(starts - before, sizes) + np.arange(sizes.sum()))


class WordTokenizer:
    """Ids of texts by a tokenizer with the byte-level pattern of GPT-2, which sees each distinct piece once.

    It keeps the pieces it has met; when they get too many, only those of the last texts stay.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit("\n"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.blank_led = np.zeros(max(vocabulary.values()) + 1, bool)
        self.blank_led[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        self.pieces, self.ids, self.sizes = pa.array([], pa.string()), np.empty(0, np.int32), np.empty(0, np.int32)

    def _add(self, pieces: pa.StringArray) -> np.ndarray:
        """Tokenise pieces: plain ones many in one text, as words, the others each as a text.  Returns their places."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        words, others = pieces.filter(plain), pieces.filter(pc.invert(plain))
        texts = words.to_pylist()
        texts = ["\n".join(texts[i:i + GROUP_PIECES]) for i in range(0, len(texts), GROUP_PIECES)]
        ids = [np.array(e.ids, np.int32) for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.empty(0, np.int32)])
        # Only the first token of a word begins with a blank.
        sizes = np.diff(np.flatnonzero(self.blank_led[ids]), append=len(ids)) if len(words) else np.empty(0, np.int32)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        places = np.empty(len(pieces), np.int32)
        places[np.argsort(~plain.to_numpy(False), kind="stable")] = np.arange(len(pieces)) + len(self.pieces)
        self.pieces = pa.concat_arrays([self.pieces, words, others])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes, np.fromiter(map(len, found), np.int32)]).astype(np.int32)
        return places

    def _keep(self, which: np.ndarray) -> None:
        """Forget all pieces but these, which take the first places in this order."""
        starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.ids = _spans(self.ids, starts[which], self.sizes[which])
        self.pieces, self.sizes = self.pieces.take(pa.array(which)), self.sizes[which]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        content = b"".join(raw)
        if not content:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        cuts = cut_places(np.frombuffer(content, np.uint8), ends[:-1])
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                cuts[ends[i] + 1:ends[i + 1]] = False
        starts = np.flatnonzero(cuts)
        offsets = np.append(starts, len(content)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(content)).dictionary_encode()
        known = pc.index_in(pieces.dictionary, self.pieces)
        new, place = known.is_null().to_numpy(False), known.fill_null(0).to_numpy().copy()
        if len(self.pieces) + new.sum() > MAX_PIECES or len(self.ids) > MAX_IDS:
            self._keep(place[~new])
            place[~new] = np.arange(len(self.pieces))
        if new.any():
            place[new] = self._add(pieces.dictionary.filter(pa.array(new)))
        piece = place[pieces.indices.to_numpy()]
        sizes = self.sizes[piece]
        ids = _spans(self.ids, (np.cumsum(self.sizes, dtype=np.int64) - self.sizes)[piece], sizes)
        total = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return ids, np.diff(total[np.searchsorted(starts, ends)])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker, which goes on with the pieces of the tasks before."""
    return WordTokenizer(definition)


def write_block(part: int, block: int, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One block without its line feed."""
    table = zlib.compress(np.array([k or 0 for k in doc_ids], "<i8").tobytes() + bytes(k is None for k in doc_ids)
                          + sizes.astype("<i8").tobytes())
    alphabet = int(ids.max(initial=0)) + 1
    coded = range_coder.encode(ids, alphabet)
    header = HEADER.pack(part, block, len(doc_ids), len(ids), alphabet, len(table), len(coded), zlib.crc32(ids.astype("<u4").tobytes()))
    return MAGIC + header + table + coded


def read_blocks(content: bytes):
    """``(part, block, doc_ids, sizes, ids)`` of each block of a file; raises ValueError where it is damaged."""
    at = 0
    while at < len(content):
        if content[at:at + 4] != MAGIC:
            raise ValueError(f"no block begins at byte {at}")
        part, block, docs, n, alphabet, table_bytes, coded_bytes, checksum = HEADER.unpack_from(content, at + 4)
        at += 4 + HEADER.size
        table = zlib.decompress(content[at:at + table_bytes])
        at += table_bytes
        ids = range_coder.decode(content[at:at + coded_bytes], n, alphabet)
        at += coded_bytes + 1
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {block} of part {part} has a wrong checksum")
        doc_ids = [None if null else k for k, null in zip(np.frombuffer(table, "<i8", docs).tolist(), table[8 * docs:9 * docs], strict=True)]
        yield part, block, doc_ids, np.frombuffer(table, "<i8", docs, 9 * docs), ids


def write_token_files(docs: DataFrame, path: str, definition: str, block_ids: int = BLOCK_IDS) -> None:
    """Tokenise ``doc_id, text`` and write token files, by ascending ``doc_id`` with NULL first.

    ``definition`` is the JSON of a byte-level tokenizer.  A NULL text counts as
    empty; every document ends with ``END_ID``.  Repeated ids stay, by text.
    """
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core; more threads only take memory
        tokenizer, part, block = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        doc_ids, sizes, held, total = [], [], [], 0
        end = np.array([END_ID], np.int32)
        for batch in small_batches(batches, ["text"], RUN_BYTES):
            ids, lengths = tokenizer.encode(texts(batch))
            ends = np.cumsum(lengths)
            for key, a, b in zip(batch.column("doc_id").to_pylist(), ends - lengths, ends, strict=True):
                held += [ids[a:b], end]
                doc_ids.append(key)
                sizes.append(b - a + 1)
                total += b - a + 1
                if total >= block_ids:
                    yield _row(write_block(part, block, doc_ids, np.array(sizes), np.concatenate(held)))
                    doc_ids, sizes, held, total, block = [], [], [], 0, block + 1
        if doc_ids:
            yield _row(write_block(part, block, doc_ids, np.array(sizes), np.concatenate(held)))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_binary(ordered.mapInArrow(run, "content binary"), path, rows_per_file=BLOCKS_PER_FILE)


def _row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids`` of every document in the files.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit numbers.
    """
    names = ["doc_id", "part", "block", "at", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                for part, block, doc_ids, sizes, ids in read_blocks(content.as_py()):
                    ends, raw = np.cumsum(sizes), ids.astype("<u4").tobytes()
                    crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                    same = [pa.array(np.full(len(sizes), x, np.int64)) for x in (part, block)]
                    columns = [pa.array(doc_ids, pa.int64()), *same, pa.array(ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns + [list_column(ids.astype(np.int32), sizes)] * with_ids, names)

    found = read_binary(spark, path).select("content").mapInArrow(
        run, "doc_id long, part long, block long, at long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids).checkpoint()
    # One row per block, then one per part: the only order over everything is that of the parts.
    blocks = found.groupBy("part", "block").agg(F.sum("n_tokens").alias("n"))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("part", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("blocks_before")).join(parts, "part")
    start = F.col("parts_before") + F.col("blocks_before") + F.col("at")
    return found.join(blocks, ["part", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
