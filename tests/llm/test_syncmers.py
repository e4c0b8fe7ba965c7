"""Closed syncmers against a plain search, and fingerprints of edited made-up texts."""

import random

import numpy as np
import pytest

from bourse.llm import syncmers as S


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé日", k=rng.randint(2, 9))) for _ in range(n))


def test_anchors_are_runs_whose_least_inner_substring_lies_at_an_edge():
    text = words(random.Random(1), 300) + "a" * 50 + "xy" * 40 + words(random.Random(2), 20)
    characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    inner = S._hashed(characters.astype(np.uint64), 1, S.INNER).tolist()
    expected = []
    for i in range(len(text) - S.RUN + 1):
        inside = inner[i:i + S.RUN - S.INNER + 1]
        if inside.count(min(inside)) == 1 and min(inside) in (inside[0], inside[-1]):
            expected.append(i)
    at, hashes = S._anchors(characters)
    assert at.tolist() == expected
    # The hash of an anchor depends on its own characters alone.
    for i, h in list(zip(at.tolist(), hashes.tolist(), strict=True))[::7]:
        alone = S._anchors(characters[i:i + S.RUN])
        assert (alone[0].tolist(), alone[1].tolist()) == ([0], [h])


def test_fingerprints_do_not_depend_on_neighbours_or_chunks(monkeypatch):
    rng = random.Random(3)
    texts = [words(rng, n) for n in (0, 1, 2, 50, 400)] + ["", " ", "a" * 100]
    alone = [S.fingerprints([t])[0] for t in texts]
    assert S.fingerprints(texts) == alone
    monkeypatch.setattr(S, "CHUNK", 97)
    assert S.fingerprints(texts) == alone
    assert alone[0] == alone[5] and len({*alone}) == len(texts) - 1


def test_likeness_follows_the_share_of_common_text():
    rng = random.Random(4)
    a, b = words(rng, 1000), words(rng, 1000)
    half = a[:len(a) // 2] + b[:len(a) // 2]
    moved = a[len(a) // 3:] + a[:len(a) // 3]
    same, mixed, other, shifted = S.likeness(S.fingerprints([a] * 4), S.fingerprints([a, half, b, moved]))
    assert same == 1 and mixed == pytest.approx(0.5, abs=0.05) and other < 0.01 and shifted > 0.98


def test_each_document_meets_the_next_one(spark):
    rng = random.Random(5)
    rows = [(k * k, words(rng, rng.randint(0, 60)), 1) for k in range(200)] + [(9, "b", 1), (9, None, 1), (None, "first", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    ordered = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] is not None, r[1] or ""))
    expected = [(k, t, f[1]) for (k, t, _), f in zip(ordered, ordered[1:] + ordered[:1], strict=True)]
    got = [tuple(r) for r in S.with_next_text(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    compared = {(r.doc_id, r.n_chars): r for r in S.compare_with_edits(docs).collect()}
    for k, text, following in expected:
        text, following = text or "", following or ""
        r = compared[k, len(text)]
        half = len(text) // 2
        assert r.edited == text[:len(text) - half] + following[:half]
        assert (r.fingerprint, r.edited_fingerprint) == tuple(S.fingerprints([text, r.edited]))
        assert r.near_next == S.likeness(S.fingerprints([text]), S.fingerprints([following]))[0]


def test_single_document_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "one text only")], "doc_id long, text string")
    assert S.compare_with_edits(docs).first().near_next == 1
    assert S.compare_with_edits(docs.limit(0)).count() == 0
    assert [r.fingerprint for r in S.fingerprint_documents(docs).collect()] == S.fingerprints(["one text only"])
