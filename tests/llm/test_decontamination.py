"""Benchmark passages against a plain edit-distance table, on made-up texts."""

import random
import time

from bourse.llm import decontamination as D


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "z", "zz"[:1] + text[i]]) + text[i + 1:]
    return text


def plain_ends(pattern, text, budget):
    """Every end of a substring within the budget, with its distance."""
    row, ends = list(range(len(pattern) + 1)), {}
    for j, c in enumerate(text, 1):
        previous, row = row, [0]
        for i, p in enumerate(pattern, 1):
            row.append(min(previous[i] + 1, row[-1] + 1, previous[i - 1] + (p != c)))
        if row[-1] <= budget:
            ends[j] = row[-1]
    return ends


def test_distance_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(400):
        p, t = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (90, 120))
        budget = rng.randint(0, len(p) // 3)
        found, ends = list(D.matches(p, t, budget)), plain_ends(p, t, budget)
        assert bool(found) == bool(ends) and all(ends[end] <= distance <= budget for distance, end in found)
        if ends:  # the first passage is the nearest around the first end
            near = {end: ends[end] for end in ends if end <= min(ends) + budget}
            assert found[0] == min((distance, end) for end, distance in near.items())


def test_search_equals_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        items = [(i, "".join(rng.choices("ab c", k=rng.randint(1, 70)))) for i in range(6)]
        text = "".join(rng.choices("ab c", k=200)) + edited(rng, rng.choice(items)[1], 2) + "".join(rng.choices("ab c", k=50))
        wanted = set()
        for i, item in items:
            item = item.strip()
            if len(item) >= D.SHORT_ITEM_CHARS:
                wanted |= {i} if plain_ends(item, text, len(item) // D.CHARS_PER_EDIT) else set()
            elif item:
                wanted |= {i} if any(text[k:].startswith(item) and not text[k - 1:k].strip() and not text[k + len(item):][:1].strip()
                                     for k in range(len(text))) else set()
        assert {p[0] for p in D.Matcher(items).passages(text)} == wanted


def test_short_items_and_runs_of_blanks():
    matcher = D.Matcher([(1, "42"), (2, " Yes? "), (3, "left" + " " * 60 + "right"), (4, " \n ")])
    assert matcher.passages("Room 420, 42 and 42; yes?\nyes?no") == [(1, 10, 12, 0), (1, 17, 19, 0), (2, 21, 25, 0), (2, 26, 30, 0)]
    started = time.monotonic()
    assert matcher.passages(" " * 1_000_000) == []
    assert time.monotonic() - started < 20


def test_every_passage_within_the_budget_is_found():
    rng = random.Random(2)
    items = [(i, words(rng, rng.randint(6, 60))) for i in range(40)]
    matcher = D.Matcher(items)
    for item_id, item in items:
        passage = edited(rng, item.upper().replace(" ", "\n"), len(item) // D.CHARS_PER_EDIT)
        text = words(rng, 40) + " " + passage + " " + words(rng, 40)
        found = [p for p in matcher.passages(text) if p[0] == item_id]
        assert len(found) == 1 and found[0][3] <= len(item) // D.CHARS_PER_EDIT
        assert abs(found[0][1] - text.index(passage)) <= 6 and abs(found[0][2] - found[0][1] - len(passage)) <= 12
    assert matcher.passages(words(rng, 3000)) == []


def test_blocks_nulls_and_repeats(spark):
    rng = random.Random(3)
    items = [(i, words(rng, 20)) for i in range(12)] + [(12, None), (13, "short"), (14, "")]
    rows = [(i, f"{words(rng, 9)} {items[i][1]} İ {words(rng, 9)}", "x") for i in range(12)]
    rows += [(50, words(rng, 99), "x"), (51, None, None), (52, "", "x"), (53, "a SHORT one", "x"), rows[0], (None, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (D.BLOCK_CHARS, 400):
        got = [(r.doc_id, r.item_id, r.distance) for r in D.find_benchmark_passages(docs, bench, block_chars).collect()]
        assert sorted(got, key=str) == sorted([(i, i, 0) for i in range(12)] + [(0, 0, 0), (None, 1, 0), (53, 13, 0)], key=str)
        assert {r.doc_id for r in D.drop_contaminated(docs, bench, block_chars).collect()} == {50, 51, 52, 53}
    assert D.drop_contaminated(docs, bench.limit(0)).count() == len(rows)
    assert D.find_benchmark_passages(docs.limit(0), bench).count() == 0
