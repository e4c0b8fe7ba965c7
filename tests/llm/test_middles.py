"""Fill-in-the-middle samples against plain slicing, on small made-up texts."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from bourse.llm import middles as M

TEXTS = ["", None, "a", "é", "日本語のテキスト", "x" * 17, "plain words and a few more", "🙂🙃 mixed é text 日本", "holds <P> itself", "ends with <",
         "<S", "\n\t ", "long é日🙂 " * 30_000]


def plain_sample(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_character_places_in_bytes():
    for text in [t for t in TEXTS if t is not None]:
        content = text.encode()
        edges = np.cumsum([0] + [len(c.encode()) for c in text[:2000]])
        found = M.Characters(content)
        assert found.position(np.arange(len(edges))).tolist() == edges.tolist()
        assert found.before(edges).tolist() == list(range(len(edges)))


def test_samples_match_plain_slicing_and_give_the_text_back(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "other", 7) for k in range(130)] + [(5, TEXTS[5], "repeated", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    got = M.fill_in_middle(docs).withColumn("restored", M.restored()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.sample) == plain_sample(r.doc_id, text)
        assert r.restored == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    first, second = M.fill_in_middle(docs, cut_percent=100).collect()
    assert first == second and first.form != "plain"
    assert M.fill_in_middle(docs.limit(0)).where(F.col("n") >= 0).count() == 0
