"""Benchmark passages in training documents, with a budget for edits.

An item may occur with up to ``e`` character edits, a fixed share of its length.
Cut into ``e + 1`` pieces, at least one piece then occurs unchanged.  So one
automaton over all pieces reads each document once, and only the surroundings
of exact piece hits are compared, by Myers' bit-parallel edit distance.

Letter case and the kind of white space do not count as edits.  Items of a few
characters must occur unchanged and as whole words.

Benchmarks are cut into blocks of bounded size.  Each block is one more pass
over the documents, and only one block is in memory at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import texts
from bourse.session import run_dir

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
# Shorter items count only unchanged.  They may be everyday phrases, so they alone are no reason to drop a document.
SHORT_ITEM_CHARS = 20
# Expected characters of benchmark text that one pass holds in each task.
BLOCK_CHARS = 4_000_000

_SPACES = re.compile(r"[\t-\r\x85\xa0]")


def folded(text: str) -> str:
    """Lower case with every white space as a blank; positions stay those of the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return _SPACES.sub(" ", lower)


def matches(pattern: str, text: str, budget: int) -> Iterator[tuple[int, int]]:
    """``(distance, end)`` of the substrings of ``text`` within ``budget`` edits of ``pattern``, without overlaps.

    Of ends that lie within the budget of each other the nearest counts, and of
    equally near ones the first.
    """
    top, ones = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    at = 0
    while at < len(text):
        plus, minus, score = ones, 0, len(pattern)
        best, last = (budget + 1, 0), len(text)
        for j in range(at, len(text)):
            equal = where.get(text[j], 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | ones & ~(horizontal | plus), plus & horizontal
            score += bool(up & top) - bool(down & top)
            if score < best[0]:
                if best[0] > budget:
                    last = j + budget
                best = (score, j + 1)
            if j >= last or not best[0]:
                break
            up, down = up << 1 & ones, down << 1 & ones
            plus, minus = down | ones & ~(vertical | up), up & vertical
        if best[0] > budget:
            return
        yield best
        at = best[1]


def _is_word(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit goes on beyond either end."""
    return not (start and text[start - 1].isalnum() and text[start].isalnum()
                or end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


class Matcher:
    """Finds a block of items, ``(item_id, text)``, in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        folds = [(item_id, folded(text).strip()) for item_id, text in items]
        self.items = [(item_id, text, len(text) // CHARS_PER_EDIT if len(text) >= SHORT_ITEM_CHARS else 0) for item_id, text in folds if text]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def passages(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, distance)`` of the passages that lie within the edit budget."""
        if not self.items:
            return []
        text, found = folded(text), []
        passed: dict[int, int] = {}  # where the last passage of a short item ends
        areas: dict[int, list[tuple[int, int]]] = {}  # where a long item may be
        for last, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                item_id, item, edits = self.items[k]
                at = last + 1 - length - offset
                if not edits:
                    if passed.get(k, 0) <= at and _is_word(text, at, last + 1):
                        found.append((item_id, at, last + 1, 0))
                        passed[k] = last + 1
                    continue
                # Where candidates of an item overlap, the text is compared once.
                low, high, item_areas = max(0, at - edits), at + len(item) + edits, areas.setdefault(k, [])
                while item_areas and item_areas[-1][1] >= low:
                    before = item_areas.pop()
                    low, high = min(low, before[0]), max(high, before[1])
                item_areas.append((low, high))
        for k, item_areas in areas.items():
            item_id, item, edits = self.items[k]
            for low, high in item_areas:
                for distance, end in matches(item, text[low:high], edits):
                    end += low
                    # The start that makes the passage as near as its end allows.
                    start = end - min(matches(item[::-1], text[max(0, end - len(item) - edits):end][::-1], edits))[1]
                    found.append((item_id, start, end, distance))
        return found


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS, least_chars: int = 1) -> Iterator[tuple[list[tuple[int, str]], bool]]:
    """The items of ``least_chars`` or more in blocks of about ``block_chars`` characters, and whether there are several."""
    items = items.select("item_id", "text").where(F.length(F.regexp_replace("text", r"^\s+|\s+$", "")) >= least_chars)
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    block = F.pmod(F.xxhash64("text", "item_id"), F.lit(max(1, blocks)))
    for b in range(blocks):
        yield [(r.item_id, r.text) for r in items.where(block == b).collect()], blocks > 1


def find_benchmark_passages(docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, start_char, end_char, distance``: one row per passage found.

    Documents and items with NULL, empty or blank text match nothing.  Repeated rows
    on either side give repeated results.  With several blocks, the passages of each
    are written to the shared folder before the next is read.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, start_char int, end_char int, distance int"
    item_type = pa.int64() if dict(items.dtypes)["item_id"] == "bigint" else pa.int32() if dict(items.dtypes)["item_id"] == "int" else pa.string()

    def search(block):
        def run(batches):
            matcher = Matcher(block)
            for batch in batches:
                rows = [(i, p) for i, t in enumerate(texts(batch)) for p in matcher.passages(t)]
                if rows:
                    ids = batch.column("doc_id").take(pa.array([i for i, _ in rows]))
                    columns = zip(*(p for _, p in rows), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(c, kind) for c, kind in zip(columns, (item_type, *[pa.int32()] * 3), strict=True))],
                        ["doc_id", "item_id", "start_char", "end_char", "distance"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    spark, folder = docs.sparkSession, None
    for block, several in item_blocks(items, block_chars):
        if not several:
            return search(block)
        folder = folder or run_dir(spark, "benchmark-passages")
        search(block).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents in which no benchmark item of ``SHORT_ITEM_CHARS`` or more occurs, with all their columns."""
    def clean(block):
        def run(batches):
            matcher = Matcher(block)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.passages(t) for t in texts(batch)], pa.bool_()))
        return run

    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "clean-documents")
    for number, (block, several) in enumerate(item_blocks(items, block_chars, SHORT_ITEM_CHARS)):
        docs = docs.mapInArrow(clean(block), docs.schema)
        if several:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
