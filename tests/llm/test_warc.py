"""Web archives: round trips, revisits, and an index that leads to single records."""

import base64
import glob
import gzip
import hashlib
import random

import pytest

from bourse.llm import warc


def written(spark, scratch, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_whole_file_archives(pages, f"{scratch}/whole", **options)
    warc.normalise(spark, f"{scratch}/whole", f"{scratch}/members", file_bytes=2000)
    return warc.read_archives(spark, f"{scratch}/members").collect()


def test_pages_come_back(spark, scratch):
    rng = random.Random(1)
    bodies = ["", None, "\r\n\r\nWARC/1.1\r\n", "é 梦 \x00\x1f", "same", "same", "same", "x" * 100_000, "\n", "a\r", "\r\n"]
    bodies += ["".join(rng.choices("ab<>\n\r é", k=rng.randint(0, 300))) for _ in range(150)]
    rows = [(i * 2, f"http://a.example/{i} ü\n", b) for i, b in enumerate(bodies)] + [(None, None, "same")]
    got = written(spark, scratch, rows)
    first = {}
    for k, _, html in rows:
        first.setdefault(html or "", k)
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for k, _, html in rows:
        r, payload = by_id[k], (html or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first[html or ""] == k else ("revisit", first[html or ""]))
        assert r.html == ((html or "") if r.record_type == "response" else None)


def test_small_payloads_may_all_be_responses(spark, scratch):
    got = written(spark, scratch, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], revisit_from=5)
    assert sorted((r.page_id, r.record_type) for r in got) == [(1, "response"), (2, "response"), (3, "response"), (4, "revisit")]


def test_index_leads_to_each_record(spark, scratch):
    written(spark, scratch, [(i, "http://a.example", "text " * i) for i in range(120)])
    whole = glob.glob(f"{scratch}/whole/part-*")
    assert all(sum(1 for _ in warc.members(open(f, "rb").read())) <= 1 for f in whole)
    found = set()
    for name in glob.glob(f"{scratch}/members/file=*.index.gz/part-*"):
        archive, = glob.glob(name.rsplit("/", 1)[0].replace(".index.gz", ".warc.gz") + "/part-*")
        content = open(archive, "rb").read()
        assert gzip.decompress(content).startswith(b"WARC/1.1")
        for line in gzip.decompress(open(name, "rb").read()).decode().splitlines():
            offset, length, record_id = line.split(" ")
            fields, _ = warc.parse_record(gzip.decompress(content[int(offset):int(offset) + int(length)]))
            assert fields["warc-record-id"] == record_id
            found.add(record_id)
    assert len(found) == 120


def test_cut_archives_and_empty_tables(spark, scratch):
    with pytest.raises(ValueError, match="within a record"):
        list(warc._records([warc.record(1, "u", b"text", None, False, "d")[:-9]]))
    assert written(spark, scratch, []) == []
