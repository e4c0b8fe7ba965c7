"""Language-model scores: base scores and pair counts by hand, and a gain on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from bourse.llm import language_model as M


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_match_plain_counts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "The", "cat", "sat", "É", "on", "\n"], k=rng.randint(0, 30)))) for i in range(200)]
    rows += [(300, "unseen words only"), (301, None), (None, "the"), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").repartition(4)
    got = {}
    for r in M.score_documents(docs).collect():
        got.setdefault(r.doc_id, []).append(r)
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k, _ in rows}
    counts = Counter(t for k, text in rows if not held_out[k] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert sum(map(len, got.values())) == len(rows) and len(got[5]) == 2
    for k, text in rows:
        r, own = got[k][0], tokens(text)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[k], len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0
    assert M.score_documents(docs.limit(0)).count() == 0


def test_counts_of_pairs():
    words, sizes = np.array([0, 1, 0, 2, 0, 2, 2]), np.array([4, 2, 1])
    hashes = np.array([11, 22, 33, 44], np.uint64) * np.uint64(0x123456789ABCDEF)
    chunk = M.Chunk(words, sizes, hashes, 3)
    pair, context, word = chunk.looked_up(chunk.counts)
    assert pair.tolist() == [2, 1, 1, 2, 2, 2, 1]
    assert context.tolist() == [3, 3, 1, 3, 3, 3, 3] and word.tolist() == [3, 1, 3, 3, 3, 3, 3]


def test_held_out_text_is_likelier_than_by_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [r for r in M.score_documents(docs).collect() if r.held_out]
    assert len(rows) > 50 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
