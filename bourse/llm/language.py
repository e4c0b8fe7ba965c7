"""Language of texts by Bayes' rule over several kinds of evidence.

* Text: likelihood of its byte trigrams under each language, learned from a
  bounded sample of the documents with that label.  A flat distribution competes as the
  language ``und`` and wins for noise and for languages that have no labels.
* Declared language of the markup, and suffix of the host name: how often each
  goes with each language over the whole input.
* Host: its languages so far, smoothed towards those of its domain, and these
  towards those of the whole input.

All counts but the trigrams are grouped aggregates over every row, and a row
does not count as evidence for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import texts
from bourse.operators.joins import bounded_broadcast

UNKNOWN = "und"
# About so many labelled documents of each language are learned from, or all if there are fewer.
SAMPLE_DOCS = 4000
TRIGRAM_BITS = 16
# Trigrams overlap, so a text's evidence counts at this share of its log likelihood.
TEXT_WEIGHT = 0.2
# Rows' worth of counts that each level of smoothing adds.
SMOOTHING = 5.0
# Texts are scored in parts of so many bytes.
PART_BYTES = 1 << 20


def trigrams(content: bytes) -> np.ndarray:
    """Hashed trigrams of the bytes, letters A-Z as a-z."""
    b = np.frombuffer(content.lower(), np.uint8).astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - TRIGRAM_BITS)


def learn_text_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, ``und`` last, and log probabilities by trigram and language.

    ``labelled`` has ``doc_id, text, lang``.  Of each language about ``sample_docs``
    documents are read, chosen by a hash of their ids, or all if there are fewer.
    So a language is known by its own number of documents, however small its share.
    Rows without a label or an id are left out.
    """
    labelled = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang", "text")
    shares = labelled.groupBy("lang").agg((F.lit(sample_docs) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(bounded_broadcast(shares, materialize=True), "lang").where(draw < F.col("share")).drop("share")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(1 << TRIGRAM_BITS, np.int64)
                counts[lang] += np.bincount(trigrams(text.encode()), minlength=1 << TRIGRAM_BITS)
        yield pa.RecordBatch.from_pydict({"lang": list(counts), "trigrams": [c.tobytes() for c in counts.values()]},
                                         pa.schema([("lang", pa.string()), ("trigrams", pa.binary())]))

    total: dict[str, np.ndarray] = {}
    for row in sample.repartition(4).mapInArrow(count, "lang string, trigrams binary").toLocalIterator():
        total[row.lang] = total.get(row.lang, 0) + np.frombuffer(row.trigrams, np.int64)
    languages = sorted(total)
    flat = np.full(1 << TRIGRAM_BITS, -TRIGRAM_BITS * np.log(2))
    columns = [np.log((total[k] + 0.1) / (total[k] + 0.1).sum()) for k in languages]
    return [*languages, UNKNOWN], np.stack([*columns, flat], 1).astype(np.float32)


def text_scores(content: bytes, table: np.ndarray) -> np.ndarray:
    """The text's log likelihood under each language."""
    score = np.zeros(table.shape[1])
    for start in range(0, max(0, len(content) - 2), PART_BYTES):
        score += table.take(trigrams(content[start:start + PART_BYTES + 2]), 0).sum(0, dtype=np.float64)
    return score


def _by_language(n: int, entry) -> Column:
    return F.array(*(entry(k) for k in range(n)))


def identify_language(records: DataFrame, keys: list[str], model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The ``keys`` of every record with ``language``, ``probability`` and ``accepted``.

    ``records`` has ``text``, ``declared`` (a language code from markup) and
    ``host`` besides the keys; each may be NULL and then says nothing.  A record
    is accepted unless it is most probably in none of the known languages.  With
    no known language at all, every record is accepted and its language is NULL.
    """
    languages, table = model
    n = len(languages)
    schema = ", ".join(f"`{k}` {records.schema[k].dataType.simpleString()}" for k in keys)
    host = F.lower("host")
    records = records.select(
        *keys, "text", F.nullif(F.regexp_extract(F.lower("declared"), "^[a-z]{2,3}", 0), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]{2,})$", 1), F.lit("")).alias("suffix"),
        F.regexp_extract(host, r"([^.]+\.)?[^.]+$", 0).alias("domain"), host.alias("host"))
    if n == 1:
        return records.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                              F.lit(True).alias("accepted"))
    rest = ["declared", "suffix", "domain", "host"]

    def score(batches):
        for batch in batches:
            scores = np.array([text_scores(t.encode(), table) for t in texts(batch)]).reshape(-1, n)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), n).cast(pa.list_(pa.float64()))
            best = pa.array(scores.argmax(1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*keys, *rest)), lists, best],
                                             [*keys, *rest, "scores", "best"])

    scored = records.mapInArrow(score, f"{schema}, {', '.join(f'{c} string' for c in rest)}, scores array<double>, best int")
    scored = scored.checkpoint()
    counts = _by_language(n, lambda k: F.count_if(F.col("best") == k).cast("double"))
    overall = scored.agg(counts.alias("n")).first().n
    total = sum(overall)
    log_posterior = [F.col("scores")[k] * TEXT_WEIGHT for k in range(n)]
    own = [(F.col("best") == k).cast("double") for k in range(n)]
    for name in rest:
        counted = scored.where(F.col(name).isNotNull()).groupBy(name).agg(counts.alias(f"n_{name}"))
        scored = scored.join(bounded_broadcast(counted, 100_000, materialize=True), name, "left")
    seen = {name: [F.coalesce(F.col(f"n_{name}")[k] - own[k], F.lit(0.0)) for k in range(n)] for name in rest}
    for name in ("declared", "suffix"):
        every = sum(seen[name], F.lit(0.0))
        for k in range(n):  # P(value | language), smoothed towards P(value)
            likelihood = (seen[name][k] + SMOOTHING * (every + 1) / (total + 1)) / (overall[k] + SMOOTHING)
            log_posterior[k] += F.when(F.col(name).isNull(), 0.0).otherwise(F.log(likelihood))
    prior = [F.lit((c + 1) / (total + n)) for c in overall]
    for name in ("domain", "host"):
        every = sum(seen[name], F.lit(0.0))
        prior = [(seen[name][k] + SMOOTHING * prior[k]) / (every + SMOOTHING) for k in range(n)]
    scored = scored.select(*keys, _by_language(n, lambda k: log_posterior[k] + F.log(prior[k])).alias("log_posterior"))
    top = F.array_max("log_posterior")
    language = F.array(*map(F.lit, languages))[F.array_position("log_posterior", top).cast("int") - 1]
    mass = F.aggregate("log_posterior", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return scored.select(*keys, language.alias("language"), (1 / mass).alias("probability"), (language != UNKNOWN).alias("accepted"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their source stands for the host, and nothing is declared."""
    return docs.select("doc_id", "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: visible text, the ``lang`` of the ``html`` tag, and the host of the address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return pages.select(
        "page_id", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*?\slang=[\"']?([a-z-]+)", 1).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")).alias("host"))


def drop_unknown_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The documents in a known language, with all their columns.

    An id goes only if all its rows are rejected; rows with a NULL id stay.
    """
    found = identify_language(document_records(docs), ["doc_id"], learn_text_model(docs, sample_docs))
    rejected = found.groupBy("doc_id").agg(F.max("accepted").alias("accepted")).where("NOT accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
