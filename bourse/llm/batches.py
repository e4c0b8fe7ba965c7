"""Small helpers for work on Arrow batches inside tasks, and for data read by every task."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc

# Separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
# bytes.split() without arguments splits on exactly these.


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as strings, NULL as the empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def lower_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode().lower().split()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names.

    Read where the query is planned and sent to the tasks, so workers need no copy
    of the file.  Vocabulary files have a few MB at most.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def list_column(values, lengths) -> pa.ListArray:
    """A list column from all values in one array and the length of each row's list."""
    import numpy as np

    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def small_batches(batches, columns: list[str], most_bytes: int):
    """The rows of the batches in runs with at most about ``most_bytes`` of text, so memory stays bounded.

    A longer text makes a run of its own.
    """
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(False).astype("int64") for c in columns)
        runs = (sizes.cumsum() // most_bytes).tolist()
        cuts = [i for i, run in enumerate(runs) if not i or run != runs[i - 1]]
        for start, end in zip(cuts, [*cuts[1:], len(runs)], strict=True):
            yield batch.slice(start, end - start)
