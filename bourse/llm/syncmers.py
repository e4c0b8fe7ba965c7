"""Document fingerprints from closed syncmers, and how alike two texts are by them.

A run of ``RUN`` characters is an anchor if the least hash among its inner
substrings of ``INNER`` characters lies at its first or last place, and nowhere
else.  Whether a run is an anchor depends on the run alone.  So an edit changes
only the anchors it touches, and equal passages have equal anchors wherever
they stand.  The fingerprint lists all anchors of the text in order, each with
a hash and its distance from the anchor before.  Two anchors match if both
agree: then the passages run alike from one anchor to the next.

About every seventh character begins an anchor.  Stretches that repeat within a
run, such as lines of blanks, have none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.batches import small_batches, texts

RUN, INNER = 16, 4
BATCH_BYTES = 4_000_000
# Characters looked at together.
CHUNK = 1_000_000
# Digits of a fingerprint: 6 bits each, five to an anchor.
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)
VALUE = np.zeros(128, np.int64)
VALUE[DIGITS] = np.arange(64)
SHIFTS = np.arange(24, -1, -6)
ANCHOR_BITS = 30
# Odd multipliers of the substring hashes.
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _hashed(values: np.ndarray, step: int, width: int) -> np.ndarray:
    """A hash at each place of the ``width`` values that lie ``step`` apart from there on."""
    n = len(values) - step * (width - 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * FACTOR + values[k * step:k * step + n]
    total = (total ^ (total >> np.uint64(32))) * MIX
    return total ^ (total >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def _anchors(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors."""
    if len(characters) < RUN:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inner = _hashed(characters.astype(np.uint64), 1, INNER)
    runs, last = len(characters) - RUN + 1, RUN - INNER
    least = _least(inner, last)
    at = np.flatnonzero((inner[:runs] < least[1:runs + 1]) | (inner[last:] < least[:runs]))
    return at, (_hashed(inner, INNER, RUN // INNER)[at] >> np.uint64(64 - ANCHOR_BITS + 6)).astype(np.int64)


def fingerprints(contents: list[str]) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones.

    A text without anchors, such as a very short one, counts as one anchor that
    only an equal text has.
    """
    characters = np.frombuffer("".join(contents).encode("utf-32-le"), "<u4")
    found = [(at + start, hashes) for start in range(0, len(characters), CHUNK)
             for at, hashes in [_anchors(characters[start:start + CHUNK + RUN - 1])]]
    at, hashes = (np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 2, *found, strict=True))
    ends = np.cumsum([len(t) for t in contents])
    text = np.searchsorted(ends, at, "right")
    whole = at + RUN <= ends[text]
    at, hashes, text = at[whole], hashes[whole], text[whole]
    first = np.diff(text, prepend=-1) > 0
    distance = np.where(first, 0, np.diff(at, prepend=0)) % 64
    digits = DIGITS[((hashes << 6 | distance)[:, None] >> SHIFTS) & 63].tobytes().decode()
    upto = 5 * np.searchsorted(text, np.arange(len(contents) + 1))
    return [digits[a:b] or _digits(xxhash.xxh64_intdigest(t.encode())) for t, a, b in zip(contents, upto, upto[1:], strict=False)]


def _digits(number: int) -> str:
    return DIGITS[(number % (1 << ANCHOR_BITS) >> SHIFTS) & 63].tobytes().decode()


def _counted(prints: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors of all fingerprints with the fingerprint's number above, how often each occurs, and anchors per fingerprint."""
    sizes = np.array([len(p) // 5 for p in prints], np.int64)
    anchors = VALUE[np.frombuffer("".join(prints).encode(), np.uint8)].reshape(-1, 5) @ (1 << SHIFTS)
    return *np.unique(np.repeat(np.arange(len(prints)), sizes) << ANCHOR_BITS | anchors, return_counts=True), sizes


def likeness(some: list[str], others: list[str]) -> np.ndarray:
    """Share of anchors that the fingerprints of each pair have in common, from 0 to 1."""
    a, count_a, size_a = _counted(some)
    b, count_b, size_b = _counted(others)
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(common >> ANCHOR_BITS, np.minimum(count_a[at_a], count_b[at_b]), len(some))
    return 2 * shared / (size_a + size_b)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: one row per document; a NULL text counts as empty."""
    def run(batches):
        for batch in small_batches(batches, ["text"], BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprints(texts(batch)), pa.string())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the one that follows by id; the first follows the last.

    Ids are cut into ranges of about equal size, and each range also gets the
    first document of the next one, so texts are shuffled once and no task sees
    more than its ranges.  Rows that repeat an id follow each other by text; rows
    with a NULL id come first.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"))
    least, cuts = rows.agg(F.min("place"), F.percentile_approx("place", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()
    if least is None:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"))
    starts = np.unique([least, *cuts])

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, place, "right"))

    own = F.struct(F.col("range"), F.lit(False).alias("follows"))
    before = F.struct(F.when(F.col("range") > 1, F.col("range") - 1).otherwise(len(starts)).alias("range"), F.lit(True).alias("follows"))
    dealt = rows.withColumn("range", range_of("place")).select("doc_id", "text", "place", F.inline(
        F.when(F.col("place").isin(starts.tolist()), F.array(own, before)).otherwise(F.array(own))))
    in_order = Window.partitionBy("range").orderBy("follows", "place", "text")
    return (dealt.withColumn("next_text", F.lead("text").over(in_order)).where(~F.col("follows"))
            .select("doc_id", "text", "next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to edits: each document against itself with a new second half, and against the next one.

    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``.  The edited text has its second half replaced by as much of the
    beginning of the next document (or all of that).  NULL texts count as empty.
    """
    def run(batches):
        for batch in small_batches(batches, ["text", "next_text"], BATCH_BYTES):
            own, following = texts(batch), texts(batch, "next_text")
            edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(own, following, strict=True)]
            distinct = list({*own, *following, *edited})
            printed = dict(zip(distinct, fingerprints(distinct), strict=True))
            prints, next_prints, edited_prints = ([printed[t] for t in x] for x in (own, following, edited))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in own], pa.int64()), pa.array(edited, pa.string()),
                 pa.array(prints, pa.string()), pa.array(edited_prints, pa.string()),
                 pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, next_prints))],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
