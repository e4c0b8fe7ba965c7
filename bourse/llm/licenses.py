"""License notices in documents: which license, where, and how much of the notice is there.

The templates are few and short, so an index of them goes to every task.  It is
built from winnowed fingerprints: of every few neighbouring three-word sequences
of a template, the one with the smallest hash.  A document looks up all of its own
three-word sequences, and each hit proposes a template at a place.  An alignment
by words, in a narrow band around that place, then tells how much of the template
is there and where it starts and ends.

Letter case, punctuation and line breaks do not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bourse.llm.batches import texts
from bourse.llm.license_templates import TEMPLATES

FINGERPRINT_WORDS = 3
# A run of WINDOW + FINGERPRINT_WORDS - 1 unchanged words always holds a fingerprint.
WINDOW = 4
# A short template must be there up to one word in 12: what differs may name another license.
MIN_COVERAGE = 0.92
# Templates of so many words also count in part.
LONG_WORDS, LONG_COVERAGE = 30, 0.5

_WORD = re.compile(r"[^\W_]+")


def aligned(template: list[int], words: list[int], at: int, band: int) -> tuple[int, int, int]:
    """``(matched, first, last)``: the most template words found in order, and the first and last word they take up.

    The template's word ``i`` may lie up to ``band`` words from ``at + i``.  Among
    equals, the shortest passage counts.
    """
    nothing = (0, -1)
    row = {}
    for i, wanted in enumerate(template):
        near = range(max(0, at + i - band), min(len(words), at + i + band + 1))
        if not near:  # before the first word or after the last
            continue
        above, row, left = row, {}, nothing
        for j in near:
            best = max(left, above.get(j, nothing))
            if words[j] == wanted:
                matched, first = above.get(j - 1, nothing)
                best = max(best, (matched + 1, first if matched else j))
            row[j] = left = best
    if not row:
        return 0, -1, -1
    matched, first = max(row.values())
    return matched, first, min(j for j, found in row.items() if found == (matched, first))


class LicenseIndex:
    """Finds templates, ``(license_id, text)``, in texts."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.numbers: dict[str, int] = {}  # of the templates' words, from 1; other words are 0
        self.templates = []
        for license_id, text in templates:
            words = [self.numbers.setdefault(w.lower(), len(self.numbers) + 1) for w in _WORD.findall(text)]
            if len(words) < FINGERPRINT_WORDS:
                raise ValueError(f"a license notice needs {FINGERPRINT_WORDS} words at least: {text!r}")
            self.templates.append((license_id, words))
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.sequences: list[set[int]] = []
        for number, (_, words) in enumerate(self.templates):
            keys = self._keys(np.array(words))
            self.sequences.append(set(keys.tolist()))
            hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            windows = range(max(1, len(keys) - WINDOW + 1))
            for offset in sorted({start + int(hashes[start:start + WINDOW].argmin()) for start in windows}):
                self.places.setdefault(int(keys[offset]), []).append((number, offset))
        self.fingerprints = np.array(sorted(self.places), np.int64)

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """A number for each three-word sequence; -1 where a word is in no template."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        base = len(self.numbers) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, -1)

    def notices(self, text: str) -> list[tuple[str, int, int, int, int]]:
        """``(license_id, start, end, matched words, template words)`` in text order.

        Of notices that overlap, the one with the most three-word sequences of its template
        counts, and among equals the most complete one.  Where only parts of notices are there
        and say equally much for several licenses, each of these is reported.
        """
        found = _WORD.findall(text)
        if len(found) < FINGERPRINT_WORDS:
            return []
        words = np.fromiter(map(self.numbers.get, map(str.lower, found), repeat(0)), np.int64, len(found))
        keys = self._keys(words)
        hits = np.flatnonzero(np.isin(keys, self.fingerprints))
        if not len(hits):
            return []
        proposed = sorted({(number, int(p) - offset) for p in hits for number, offset in self.places[int(keys[p])]})
        numbers, passages = words.tolist(), set()
        for number, at in proposed:
            license_id, template = self.templates[number]
            band = 1 + len(template) // 8
            low = max(0, at - band)
            matched, first, last = aligned(template, numbers[low:at + len(template) + band], at - low, band)
            if matched >= (LONG_COVERAGE if len(template) >= LONG_WORDS else MIN_COVERAGE) * len(template):
                first, last = low + first, low + last
                sequences = len(self.sequences[number].intersection(keys[first:last - 1].tolist()))
                passages.add((-sequences, -matched / len(template), first, last, license_id, matched, len(template)))
        kept: list[tuple[int, int, list[tuple]]] = []  # passages in text order, without overlaps, with their notices
        for passage in sorted(passages):
            first, last, license_id = passage[2:5]
            i = bisect_left(kept, first, key=lambda k: k[1])  # the first one that does not end before this
            if i == len(kept) or kept[i][0] > last:
                kept.insert(i, (first, last, [passage]))
            elif passage[0] == kept[i][2][0][0] and -kept[i][2][0][1] < MIN_COVERAGE and license_id not in [p[4] for p in kept[i][2]]:
                kept[i][2].append(passage)
        if not kept:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(license_id, spans[first][0], spans[last][1], matched, length)
                for _, _, notices in kept for _, _, first, last, license_id, matched, length in notices]


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, license_id, start_char, end_char, matched_words, coverage``: one row per notice.

    ``coverage`` is the share of the template's words that the passage holds: nearly
    all for short statements, half or more for long notices.  Empty
    and NULL texts hold no notice; repeated rows give repeated results.
    """
    index = LicenseIndex(templates)
    names = ["doc_id", "license_id", "start_char", "end_char", "matched_words", "coverage"]

    def run(batches):
        for batch in batches:
            rows = [(i, *notice) for i, text in enumerate(texts(batch)) for notice in index.notices(text)]
            if rows:
                i, license_id, start, end, matched, length = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(i)), pa.array(license_id), *(pa.array(c, pa.int32()) for c in (start, end, matched)),
                     pa.array(np.array(matched) / np.array(length))], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, license_id string, start_char int, end_char int, matched_words int, coverage double")
