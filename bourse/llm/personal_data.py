"""Personal data in texts: cues found by one automaton, boundaries set by local parsers.

An Aho-Corasick automaton reads each text once and stops at cues: at-signs, plus
signs, digits, schemes of web addresses and words that announce an identifier.
A small parser then expands from the cue to the boundaries of the value and
checks it.  Text without cues costs one pass of the automaton and nothing more.

Kinds, in the order in which results list them:

========  ==============================================================
email     local part, at-sign and a host name with a dot
ip        four dotted numbers, none above 255
card      13 to 19 digits, single blanks or hyphens between, with a right Luhn sum
phone     a plus sign, then 9 to 15 digits with the usual separators
web       web addresses that name a user: ``user@`` before the host, or ``/~user``, ``/@user``
account   values announced by a word: bank accounts, access keys, passwords
========  ==============================================================

The first four kinds are the leftmost matches that do not overlap within their
kind; a match that fails its check is dropped without a second try.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import texts

KINDS = ("email", "ip", "card", "phone", "web", "account")
BASE_KINDS = KINDS[:4]

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WEB = re.compile(r"://(?:[^\s/@\"'<>]+@[^\s/\"'<>]+|[^\s/@\"'<>]+/[~@][\w.-]+)[^\s\"'<>]*")
SCHEME_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")

# Words that announce an identifier, with the form of the value that follows them.
ANNOUNCED = {
    "iban": re.compile(r"[ :=#]{0,3}(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "account": re.compile(r"(?: number| no\.?)?[ :=#]{1,3}(?P<value>[0-9](?:[ -]?[0-9]){5,16})(?![0-9A-Za-z])"),
    "password": re.compile(r" ?[=:] ?(?P<value>[^\s\"',;]{4,})"),
    "api_key": re.compile(r" ?[=:] ?(?P<value>[^\s\"',;]{8,})"),
    "AKIA": re.compile(r"(?P<value>[0-9A-Z]{16})(?![0-9A-Za-z])"),
}


def _cues() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        cues.add_word(cue, (cue if cue in ("@", "+", "://") else "digit", 1))
    for word in ANNOUNCED:
        for form in {word, word.upper(), word.capitalize()} if word.islower() else {word}:
            cues.add_word(form, (word, len(form)))
    cues.make_automaton()
    return cues


CUES = _cues()


def luhn(digits: str) -> bool:
    """Whether the digits have a right Luhn check sum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def valid_iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _small(number: str) -> bool:
    significant = number.lstrip("0")
    return len(significant) < 4 and int(significant or 0) <= 255


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind and then by start, in code points."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    # Where the search of a kind goes on: after its last match, whether that passed its check or not.
    email_from = run_end = ip_from = card_from = phone_from = web_from = account_from = 0
    for last, (cue, length) in CUES.iter(text):
        if cue == "digit":
            if last >= run_end:
                run_end = DIGITS.match(text, last).end()
                if last >= ip_from and text.startswith(".", run_end) and (m := ADDRESS.match(text, last)):
                    ip_from = m.end()
                    if all(map(_small, m[0].split("."))):
                        found["ip"].append(m.span())
            if last >= card_from and (m := CARD.match(text, last)):
                card_from = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
        elif cue == "@":
            start = last
            while start > email_from and text[start - 1] in LOCAL_CHARACTERS:
                start -= 1
            if start < last and (m := HOST.match(text, last + 1)):
                email_from = m.end()
                found["email"].append((start, email_from))
        elif cue == "+":
            if last >= phone_from and (m := PHONE.match(text, last)):
                phone_from = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif cue == "://":
            start = last - 2
            if start >= web_from and (m := WEB.match(text, start)):
                while start > web_from and text[start - 1] in SCHEME_CHARACTERS:
                    start -= 1
                web_from = m.end()
                found["web"].append((start, web_from))
        elif last >= account_from and (m := ANNOUNCED[cue].match(text, last + 1)):
            if cue != "iban" or valid_iban(m["iban"]):
                span = (last + 1 - length, m.end()) if cue == "AKIA" else m.span(m.lastgroup)
                account_from = span[1]
                found["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names it."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: per document its spans as an array of ``(kind, start, end)``.

    Spans come by kind and then by start; ends are exclusive and positions count
    code points.  A NULL text has none.  Every input row gives one row.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(t)] for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, the SHA-256 of their spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.array_remove("spans.kind", k)) for k in BASE_KINDS]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{k}") for k, others in zip(BASE_KINDS, counts, strict=True)]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets and ``n_chars`` counted anew.

    All rows and columns stay; a NULL text stays NULL.
    """
    def rewrite(batches):
        for batch in batches:
            column = pa.array([t and redacted(t, personal_spans(t)) for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    clean = docs.mapInArrow(rewrite, docs.schema)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean
