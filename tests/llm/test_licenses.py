"""License notices in made-up texts: whole, edited, overlapping and repeated ones."""

import random

from bourse.llm import licenses as L
from bourse.llm.license_templates import NOTICES, TEMPLATES

FILLER = "stone river under the cloud a copy of seven lamps walked home".split()


def filler(rng, n):
    return " ".join(rng.choices(FILLER, k=n))


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(row[-1], above[j + 1]))
    return row[-1]


def test_alignment_with_a_wide_band_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices(range(4), k=rng.randint(1, n)) for n in (12, 20))
        matched, first, last = L.aligned(a, b, 0, 40)
        assert matched == plain_common(a, b)
        if matched:
            assert plain_common(a, b[first:last + 1]) == matched and b[first] in a and b[last] in a


def test_every_template_is_found_where_it_stands():
    rng, index = random.Random(2), L.LicenseIndex(TEMPLATES)
    for license_id, text in TEMPLATES:
        before = filler(rng, 30) + ".\n"
        (found,) = index.notices(before + text.strip().upper().replace(" ", "\n * ") + "\n" + filler(rng, 30))
        assert found[0] == license_id and found[1] == len(before) and found[3] == found[4]
    assert index.notices(filler(rng, 5000)) == []


def test_edited_notices_report_their_coverage():
    rng, index = random.Random(3), L.LicenseIndex(TEMPLATES)
    for license_id, text in NOTICES:
        words = text.split()
        if len(words) >= 40:
            words[10:12] = ["other"]
            words.insert(25, "added")
            (found,) = index.notices(f"{filler(rng, 9)} {' '.join(words)} {filler(rng, 9)}")
            assert found[0] == license_id and L.MIN_COVERAGE <= found[3] / found[4] < 1
    assert index.notices("Released under the ABC License.") == []
    assert [n[0] for n in index.notices("İ. Released under the MIT License. All rights reserved. " * 500)] == ["MIT", "LicenseRef-all-rights-reserved"] * 500


def test_parts_of_long_notices():
    rng, index, notices = random.Random(4), L.LicenseIndex(TEMPLATES), dict(NOTICES)
    mit = notices["MIT"][:notices["MIT"].index("The above copyright")]
    (found,) = index.notices(f"{filler(rng, 9)} {mit} {filler(rng, 9)}")
    assert found[0] == "MIT" and 0.7 < found[3] / found[4] < 0.8
    for license_id, text in NOTICES:
        words = text.split()
        if len(words) >= 50:
            found = index.notices(" ".join(words[:len(words) * 85 // 100]))
            assert license_id in [n[0] for n in found] and all(n[3] / n[4] < 0.95 for n in found)
    cut = notices["BSD-3-Clause"][:notices["BSD-3-Clause"].index("may be used")]
    assert [n[0] for n in index.notices(cut)] == ["BSD-3-Clause"]
    # Nothing in the first half tells the two apart; the whole shorter one is itself.
    half = notices["BSD-3-Clause"][:notices["BSD-3-Clause"].index("and/or other materials")]
    assert [n[0] for n in index.notices(half)] == ["BSD-2-Clause", "BSD-3-Clause"]
    assert [n[0] for n in index.notices(notices["BSD-2-Clause"])] == ["BSD-2-Clause"]
    assert [n[0] for n in index.notices(notices["AGPL-3.0-or-later"])] == ["AGPL-3.0-or-later"]


def test_odd_rows(spark):
    rows = [(1, "x\nLicensed under CC BY-NC 4.0.\ny", "a"), (2, None, "b"), (3, "", None), (None, "All rights reserved", "c"), (4, "no notice here", "d")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, license_id string")
    got = sorted((tuple(r) for r in L.find_licenses(docs).collect()), key=str)
    one = (1, "CC-BY-NC-4.0", 2, 29, 7, 1.0)
    assert got == sorted([one, one, (None, "LicenseRef-all-rights-reserved", 0, 19, 3, 1.0)], key=str)
    assert L.find_licenses(docs.limit(0)).count() == 0
