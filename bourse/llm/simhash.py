"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where over half of the hashes of the document's
word shingles have it set.  Documents whose fingerprints differ in few bits are
linked.  The search cuts a fingerprint into two 32-bit segments.  If two
fingerprints differ in at most ``r`` bits, then the first segments differ in at
most ``r // 2`` bits or the second ones in at most ``(r - 1) // 2``.  So it is
enough to look up the small Hamming ball around each segment in a table of
segments, and to check the whole distance of what is found there.

Only distinct fingerprints take part, so a group of copies of any size is one
row in the search; neither documents nor links are gathered in one place.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import lower_words, texts
from bourse.operators.components import connected_components
from bourse.session import checkpoint_root

HASH_SEED = 42
SEGMENT_BITS = 32
# Words hashed at a time, which bounds memory for very long texts.
CHUNK_WORDS = 200_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words.

    A text with fewer words than a shingle counts as one shingle of all its words.
    """
    words = lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, n, CHUNK_WORDS):
        part = words[start:min(n, start + CHUNK_WORDS) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(min(shingle_words, len(part)))), strict=False)
        hashes = np.array([hashed(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every document as a signed long (NULL text: as empty)."""

    def hashed(batches):
        for batch in batches:
            fp = np.array([fingerprint(t, shingle_words) for t in texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fp)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fp long")


def _ball(radius: int) -> list[int]:
    """Every segment value with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]


def _probes(segment: int, value: Column, radius: int) -> Column:
    """``(segment, value)`` for the ball around a segment's value.

    Two values that differ would find each other from both sides; the probe
    towards the larger one is enough.
    """
    ball = F.transform(F.array(*(F.lit(mask).cast("long") for mask in _ball(radius))), lambda mask: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value")))
    return F.filter(ball, lambda probe: probe["value"] >= value)


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: pairs of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    high = F.shiftrightunsigned("fp", SEGMENT_BITS)
    low = F.col("fp").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    segments = [(0, high, max_bits // 2), (1, low, (max_bits - 1) // 2)]
    segments = [s for s in segments if s[2] >= 0]
    table = distinct.select(F.col("fp").alias("b"), F.inline(F.array(
        *(F.struct(F.lit(k).alias("segment"), value.alias("value")) for k, value, _ in segments))))
    probes = distinct.select(F.col("fp").alias("a"), F.inline(F.concat(*(_probes(*s) for s in segments))))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, (probes.segment == table.segment) & (probes.value == table.value)
                       & (F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per document.

    ``component_id`` is the least id of the documents reachable by links.  Equal
    fingerprints are linked; so all documents without words, or with NULL text,
    belong together.  A repeated row gives a repeated row.  A NULL id never names
    a group: its row carries the least other id, or NULL if there is none.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(fingerprint_links(least.select("fp"), max_bits), "a", "b")
    least = least.join(groups, least.fp == groups.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    named = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return (prints.join(least.join(named, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows that repeat an id of the same group count as copies too: one of them stays.
    Documents with a NULL id cannot be told apart and stay.  All columns are kept.
    """
    found = near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    kept = docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("n > 1 AND doc_id = component_id").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
