"""Sampled segmentations: exact round trips, repeatability, and the right shares of each way to cut."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from bourse.llm import pieces as P
from bourse.llm.batches import tokenizer_file

ODD = ["", " ", "a", "  two  blanks ", "▁ literal▁", "Ünï 梦 \U0001f600\n\ttab", "x" * 3000, "\x00\x1f", " " * 40, "梦" * 500]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_every_text_comes_back(spark, model):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab é\n.X梦", k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (3, texts[3], "x"), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    encoded = P.encode(docs, model)
    got = P.decode(encoded, model).collect()
    assert [(r.doc_id, r.text) for r in got] == [r[:2] for r in rows]
    assert P.encode_and_decode(docs, model).collect() == got
    again = {r.doc_id: r.piece_ids for r in P.encode(docs.repartition(7), model).collect()}
    assert all(again[r.doc_id] == r.piece_ids for r in got)
    other = P.encode(docs, model, seed=1).collect()
    assert sum(a.piece_ids != b.piece_ids for a, b in zip(got, other, strict=True)) > 30
    assert P.decode(P.encode(docs.limit(0), model), model).count() == 0


def all_ways(word, pieces):
    if not word:
        yield (), 1.0
    for k in range(1, len(word) + 1):
        if word[:k] in pieces:
            piece, score = pieces[word[:k]]
            for rest, w in all_ways(word[k:], pieces):
                yield (piece, *rest), math.exp(score) * w


def test_samples_follow_the_weights_of_all_ways(model):
    vocabulary = P.Vocabulary(model, temperature=3)
    ways = dict(all_ways(" there", vocabulary.pieces))
    n = 40_000
    ids, lengths = P.Lattices(vocabulary).sample([["there"]] * n, np.arange(n, dtype=np.uint64) * np.uint64(77))
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(cuts, cuts[1:], strict=False))
    assert set(seen) <= set(ways)
    for way, weight in ways.items():
        share = weight / sum(ways.values())
        assert abs(seen[way] / n - share) < 5 * math.sqrt(share / n) + 1e-4
