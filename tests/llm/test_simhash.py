"""SimHash groups against all pairs, on small made-up texts."""

import random
import re

import xxhash

from bourse.llm import simhash as S


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_of_odd_texts():
    for text in ("", " \n", "One", "one TWO", "É É É É a", "a b c\x1cd e f", "a b c " * 70_001):
        assert S.fingerprint(text) == plain_fingerprint(text)


def test_links_match_all_pairs_of_fingerprints(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    prints = {s ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for s in seeds for _ in range(9)}
    signed = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    for bits in (0, 1, 2, 3):
        got = {frozenset((signed[r.a], signed[r.b])) for r in S.fingerprint_links(table, bits).collect()}
        assert got == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(60)]
    texts += [t.upper() for t in texts[::3]] + [t + " tail" for t in texts[::4]] + ["", None, texts[5], texts[5]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in S.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "other words in this one"), (3, "other words in this one"), (None, "a b c d"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = S.keep_one_of_each_group(docs)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert S.near_duplicates(docs.limit(0)).count() == 0
