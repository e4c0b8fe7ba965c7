"""Fill-in-the-middle samples: a text cut in three, with its middle moved to the end.

A model that reads such samples learns to write what belongs between two given
parts.  Cuts fall between characters, while texts are UTF-8 bytes, so the bytes
of the n-th character must be found.  The texts of a batch are viewed as 64-bit
words.  In each word arithmetic marks the bytes that end a character, all eight
at once; a population count gives the characters of the word.  A search in the
running total finds the word that holds a cut, and a product that sums up the
marks byte by byte finds the place within the word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import small_batches

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BATCH_BYTES = 8_000_000
# The lowest and the highest bit of every byte of a word.
LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class Characters:
    """Places of characters in UTF-8 bytes."""

    def __init__(self, content: bytes):
        # One byte that begins a character closes the last one; the rest of the padding only continues it.
        words = np.frombuffer(content + b"\0" + b"\x80" * (15 - len(content) % 8), "<u8")
        begins = (~(words >> np.uint64(7)) | (words >> np.uint64(6))) & LOW
        self.ends = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word, byte = np.divmod(at, 8)
        here = self.ends[word] & ((np.uint64(1) << (8 * byte).astype(np.uint64)) - np.uint64(1))
        return np.where(word > 0, self.upto[word - 1], 0) + np.bitwise_count(here)

    def position(self, count: np.ndarray) -> np.ndarray:
        """The byte position after the first ``count`` characters."""
        word = np.searchsorted(self.upto, count)
        marks = self.ends[word]
        left = count - self.upto[word] + np.bitwise_count(marks)
        reached = ((marks * LOW | HIGH) - left.astype(np.uint64) * LOW) & HIGH
        return np.where(count > 0, 8 * word + 9 - np.bitwise_count(reached).astype(np.int64), 0)


def draws(seed: int, key) -> list[int]:
    """Four 32-bit random numbers that depend on the seed and the row's key only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, seed: int = 1, cut_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, sample``: one sample per document.

    ``n`` counts the characters of the text.  ``cut_percent`` of the documents are
    cut at two random places; of these, ``suffix_first_percent`` begin with the
    suffix (form ``spm``), the others with the prefix (``psm``).  The rest stay as
    they are (``plain``, without lengths), and so do empty texts and texts that
    hold one of the marks themselves.  A NULL text counts as empty.  Repeated rows
    get equal samples.  Other columns are left out.
    """
    def rearranged(batches):
        for batch in small_batches(batches, ["text"], BATCH_BYTES):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            random = np.array([draws(seed, k) for k in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
            edges = np.cumsum([0, *map(len, texts)])
            characters = Characters(b"".join(texts))
            before = characters.before(edges)
            n = np.diff(before)
            cuts = np.sort(random[:, :2] % (n + 1)[:, None], axis=1)
            first, second = (characters.position(before[:-1] + cut) - edges[:-1] for cut in cuts.T)
            cut = (n > 0) & (random[:, 2] % 100 < cut_percent)
            cut &= [not (PREFIX in t or SUFFIX in t or MIDDLE in t) for t in texts]
            form = np.where(cut, np.where(random[:, 3] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST), PLAIN)
            samples = []
            for text, kind, a, b in zip(texts, form.tolist(), first.tolist(), second.tolist(), strict=True):
                prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
                outer = prefix + suffix if kind == PREFIX_FIRST else suffix + prefix
                samples.append(text if kind == PLAIN else outer + MIDDLE + text[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[:, 0], mask=~cut),
                 pa.array(cuts[:, 1] - cuts[:, 0], mask=~cut), pa.array(samples, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "sample"])

    return docs.select("doc_id", "text").mapInArrow(
        rearranged, f"doc_id {dict(docs.dtypes)['doc_id']}, n long, form string, prefix_chars long, middle_chars long, sample string")


def restored(form: str = "form", sample: str = "sample") -> Column:
    """The text that a sample was made from, out of the sample and its form alone."""
    part = F.split(sample, "<[PSM]>", -1)
    return (F.when(F.col(form) == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(F.col(sample)))
