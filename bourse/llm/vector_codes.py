"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts.  Each part position has
a codebook that is refined in rounds: every part goes to its nearest entry, and
every entry moves to the mean of its parts.  All distances are exact integers,
so codes do not depend on the order of the rows or on the machine.

The nearest entry is found in a tree over the entries.  A node holds a few split
points and gives every other entry to the nearest of them.  For each split point
and each subtree it stores the range of distances between them.  The distance of
a query to a split point then tells how near any entry of a subtree can be, and
subtrees that are farther than the best entry so far are left out.  These bounds
are rounded to the safe side, and ties are settled on the integers.

A task sums up its parts per entry, Spark adds the sums of all tasks, and only
the codebooks (at most ``parts * entries`` rows) pass through the driver.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
SPLITS = 16
# Vectors looked at together.
BATCH_ROWS = 4096
# Relative margin of distance bounds, far above the rounding error of a square root.
MARGIN = 1e-12


class SplitTree:
    """Nearest entry of a codebook by squared Euclidean distance; of equally near ones the least number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, least = [0], _squares(entries, entries[:1])[:, 0]
        while len(chosen) < min(SPLITS, len(entries)):  # the entry farthest from those chosen
            least[chosen] = -1
            chosen.append(int(least.argmax()))
            least = np.minimum(least, _squares(entries, entries[chosen[-1:]])[:, 0])
        chosen.sort()
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.delete(np.arange(len(entries)), chosen)
        self.subtrees = []
        if len(rest):
            apart = _squares(entries[rest], self.points)
            nearest = apart.argmin(1)
            for split in np.unique(nearest):
                of = nearest == split
                ranges = np.sqrt(apart[of])
                self.subtrees.append((split, ranges.min(0) * (1 - MARGIN), ranges.max(0) * (1 + MARGIN),
                                      SplitTree(entries[rest[of]], numbers[rest[of]])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for each query."""
        best, number = np.full(len(queries), np.inf), np.zeros(len(queries), np.int64)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best.astype(np.int64)

    def _search(self, queries: np.ndarray, which: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Improve ``best`` and ``number`` of the queries ``which`` by the entries of this tree."""
        squares = _squares(queries[which], self.points)
        split = squares.argmin(1)
        square, found = squares[np.arange(len(which)), split], self.numbers[split]
        better = (square < best[which]) | ((square == best[which]) & (found < number[which]))
        best[which[better]], number[which[better]] = square[better], found[better]
        if not self.subtrees:
            return
        distance = np.sqrt(squares)
        low, high = distance * (1 - MARGIN), distance * (1 + MARGIN)
        gaps = [np.maximum(least - high, low - most).max(1) for _, least, most, _ in self.subtrees]
        # The subtree of the nearest split point first: what it finds rules out more of the others.
        for own in (True, False):
            for (at, _, _, subtree), gap in zip(self.subtrees, gaps, strict=True):
                left = which[((split == at) == own) & (gap <= np.sqrt(best[which]) * (1 + MARGIN))]
                if len(left):
                    subtree._search(queries, left, best, number)


def _squares(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of one to all rows of the other; exact, as all terms are integers below 2**53."""
    return (some * some).sum(1)[:, None] - 2 * (some @ others.T) + (others * others).sum(1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is not NULL and has only finite components."""
    return vectors.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))


def _integers(column: pa.ListArray, size: int, parts: int, scale: int) -> list[np.ndarray]:
    """The parts of each vector, scaled and rounded down; shorter vectors end in zeros.

    Components beyond what squares without rounding (some ten thousand for parts
    of 16) count as that bound.
    """
    lengths = pc.list_value_length(column).to_numpy(False)
    whole = np.zeros((len(column), size))
    whole[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(False)
    most = isqrt(2**53 // (size // parts)) // 2
    return np.split(np.clip(np.floor(whole * scale), -most, most), parts, axis=1)


def _batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    scale: int = SCALE) -> list[np.ndarray]:
    """One codebook per part position: a matrix of integers, one row per entry.

    Codebooks start from the vectors with the ``entries`` smallest ids.  Entries
    that no part is nearest to stay as they are.  Codes have room for 256 entries
    a part.  Without any usable vector the
    codebooks are empty.
    """
    usable = usable_vectors(vectors).select("vec_id", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    size = max(1, -(-(longest or 0) // parts)) * parts
    first = usable.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    codebooks = _integers(first.column("embedding").combine_chunks(), size, parts, scale)

    def sums(batches):
        trees = [SplitTree(book) for book in codebooks]
        total = np.zeros((parts, len(codebooks[0]), size // parts), np.int64)
        count = np.zeros(total.shape[:2], np.int64)
        for batch in _batches(batches):
            for k, values in enumerate(_integers(batch.column("embedding"), size, parts, scale)):
                nearest = trees[k].nearest(values)[0]
                np.add.at(total[k], nearest, values.astype(np.int64))
                count[k] += np.bincount(nearest, minlength=len(count[k]))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    for _ in range(rounds if first.num_rows else 0):
        summed = usable.select("embedding").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(size // parts))).alias("total"))
        moved = [book.copy() for book in codebooks]
        for row in summed.collect():
            moved[row.part][row.entry] = np.array(row.total) // row.n
        codebooks = moved
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray], scale: int = SCALE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns in ``keep``, ``code`` and ``error`` for each usable vector.

    ``code`` has two hex digits per part, the number of the nearest entry.
    ``error`` is the squared distance between the scaled vector and what its code
    stands for.
    """
    columns = ["vec_id", *keep]
    kinds = dict(vectors.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", code string, error long"
    if not len(codebooks[0]):
        return vectors.sparkSession.createDataFrame([], schema)
    size = sum(book.shape[1] for book in codebooks)

    def coded(batches):
        trees = [SplitTree(book) for book in codebooks]
        for batch in _batches(batches):
            found = [tree.nearest(values) for tree, values in
                     zip(trees, _integers(batch.column("embedding"), size, len(codebooks), scale), strict=True)]
            digits = np.stack([number for number, _ in found], 1).astype(np.uint8).tobytes().hex()
            width = 2 * len(codebooks)
            codes = [digits[i:i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(codes, pa.string()),
                                              pa.array(sum(square for _, square in found))], [*columns, "code", "error"])

    return usable_vectors(vectors).select(*columns, "embedding").mapInArrow(coded, schema)


def decoded(code: str, codebooks: list[np.ndarray], scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[number] for book, number in zip(codebooks, bytes.fromhex(code), strict=True)]) / scale


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    components = np.concatenate([book.ravel() for book in codebooks]).astype(np.int64)
    return hashlib.sha256(",".join(map(str, components.tolist())).encode()).hexdigest()
