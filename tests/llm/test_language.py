"""Language identification: held-out accuracy, each kind of evidence, and odd rows."""

import random

from pyspark.sql import functions as F

from bourse.llm import language as L

# Made-up languages: words from syllables of their own.
SYLLABLES = {"xa": ["ka", "lo", "mi", "ten"], "yb": ["zu", "prr", "esh", "ox"], "zc": ["ñé", "üw", "hå", "øi"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def labelled(spark, rng, n=300):
    rows = [(i, text(rng, lang, rng.randint(3, 60)), lang, f"s{i % 7}") for i in range(n) for lang in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = L.learn_text_model(docs.where("doc_id % 2 = 0"), 300)
    found = L.identify_language(L.document_records(docs), ["doc_id"], model)
    held_out = found.join(docs.where("doc_id % 2 = 1").select("doc_id", "lang"), "doc_id")
    right, accepted = held_out.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.98 and accepted == 1


def test_evidence_besides_the_text_decides_for_short_texts(spark):
    rng = random.Random(2)
    model = L.learn_text_model(labelled(spark, rng))
    rows = [(i, text(rng, lang, 20), lang, f"www.{lang}.example.{lang}") for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, "", "xa-XX", None), (1001, None, None, "www.yb.example.yb"), (1002, "", None, "new.example.zc"), (1003, None, None, None)]
    records = spark.createDataFrame(rows, "page_id long, text string, declared string, host string")
    got = {r.page_id: r for r in L.identify_language(records, ["page_id"], model).collect()}
    assert all(got[i].language == lang for i, _, lang, _ in rows[:300])
    assert [got[i].language for i in (1000, 1001, 1002)] == ["xa", "yb", "zc"]
    assert got[1003].accepted and len(got) == len(rows)


def test_noise_goes_and_everything_else_stays(spark):
    rng = random.Random(3)
    docs = labelled(spark, rng)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    more = spark.createDataFrame([(900, noise, None, "s1"), (901, None, None, None), (902, "", "xa", None), (None, "ka", None, None), (1, "ka lo", "xa", "s1")], docs.schema)
    kept = L.drop_unknown_languages(docs.union(more))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == 304 and 900 not in ids
    assert L.drop_unknown_languages(docs.limit(0)).count() == 0
    assert L.drop_unknown_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 300


def test_a_language_with_a_small_share_is_known(spark):
    rng = random.Random(4)
    langs = ["xa", "yb"] * 1500 + ["zc"]
    docs = spark.createDataFrame([(i, text(rng, lang, 20), lang, None) for i, lang in enumerate(langs)],
                                 "doc_id long, text string, lang string, source string")
    assert L.learn_text_model(docs, 50)[0] == ["xa", "yb", "zc", L.UNKNOWN]
    assert L.drop_unknown_languages(docs, 50).where("lang = 'zc'").count() == 1


def test_page_records(spark):
    pages = spark.createDataFrame([(1, "http://u@www.a.example:80/x", '<HTML dir=x lang="fr"><style>p{}</style>un <b>mot</b>'), (2, None, None)],
                                  "page_id long, url string, html string")
    first, second = L.page_records(pages).collect()
    assert (first.text.split(), first.declared, first.host) == (["un", "mot"], "fr", "www.a.example")
    assert second.text is None and second.host is None
