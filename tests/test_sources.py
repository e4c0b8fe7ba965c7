"""Raw export parsing: typed price rows, quoted listing rows and the quarantines."""

from __future__ import annotations

import csv

import pytest

from bourse import queries as Q
from bourse.sources import listing_text, price_text
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("read_prices_csv", price_text.READ_PRICES_CSV_SQL),
    ("malformed_price_lines", price_text.MALFORMED_PRICE_LINES_SQL),
    ("read_listings_csv", listing_text.READ_LISTINGS_CSV_SQL),
    ("malformed_listing_lines", listing_text.MALFORMED_LISTING_LINES_SQL),
])
def test_price_lines_match_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(Q, name)(spark, root), root, sql)


def _python_listing_rows(lines):
    """Brute force: Python's csv module over each data line of each file."""
    first = {}
    for r in lines:
        if r["file"] not in first or r["line_id"] < first[r["file"]]:
            first[r["file"]] = r["line_id"]
    rows, counts = [], []
    for r in lines:
        text = r["line"].strip()
        if r["line_id"] == first[r["file"]] or not text:
            continue
        fields = next(csv.reader([text]))
        counts.append((r["line_id"], len(fields)))
        vals = [(f if f != "" else None) for f in fields[:5]] + [None] * max(0, 5 - len(fields))
        rows.append(tuple(vals))
    return rows, counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_lines_match_python_csv(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [r.asDict() for r in spark.read.parquet(f"{root}/listing_lines.parquet").collect()]
    want_rows, want_counts = _python_listing_rows(lines)
    got = [tuple(r) for r in Q.read_listings_csv(spark, root).collect()]
    key = lambda t: tuple("" if v is None else v for v in t)
    assert sorted(got, key=key) == sorted(want_rows, key=key)
    bad = {(r["line_id"], r["field_count"]) for r in Q.malformed_listing_lines(spark, root).collect()}
    assert bad == {(i, n) for i, n in want_counts if n != 5}


def test_listing_tokens_on_hand_made_lines(spark):
    # Made-up listing lines covering quoting corner cases.
    text = ["ticker,exchange,name,sector,industry",
            'AAA,NYSE,"ALPHA, INC.",TECH,SOFTWARE',
            'ONE,NYSE,"THE ""ONE"", LTD.",TECH,',
            'NUL,NYSE,BLANK,,',
            'SHORT,NYSE,"OPEN, QUOTE',
            '   ',
            'NA,NASDAQ,Nörth,N/A,N/A\r']
    lines = spark.createDataFrame([(i, "f.csv", t) for i, t in enumerate(text)], "line_id long, file string, line string")
    rows = {r.ticker: tuple(r) for r in listing_text.listing_lines_to_rows(lines).collect()}
    assert rows["AAA"] == ("AAA", "NYSE", "ALPHA, INC.", "TECH", "SOFTWARE")
    assert rows["ONE"] == ("ONE", "NYSE", 'THE "ONE", LTD.', "TECH", None)
    assert rows["NUL"] == ("NUL", "NYSE", "BLANK", None, None)
    assert rows["SHORT"] == ("SHORT", "NYSE", "OPEN, QUOTE", None, None)
    assert rows["NA"] == ("NA", "NASDAQ", "Nörth", "N/A", "N/A")
    bad = {r.line_id: r.field_count for r in listing_text.malformed_listing_lines(lines).collect()}
    assert bad == {4: 3}


def test_price_fields_on_hand_made_lines(spark):
    # Made-up export lines with the dirty forms the parser must handle.
    text = ["ticker,open,close,adj_close,low,high,volume,date",
            "AAA,1,2.5,3,4,5,100.0,2016-3-7",
            "BBB,abc,nan,,4,5,abc,2016-02-30",
            "CCC,1,2,3,4,5,7,2016-03-07\r",
            "",
            "ticker,open,close,adj_close,low,high,volume,date",
            "DDD,1,2,3"]
    lines = spark.createDataFrame([(i, "p.csv", t) for i, t in enumerate(text)], "line_id long, file string, line string")
    rows = {r.ticker: r for r in price_text.price_lines_to_rows(lines).collect()}
    assert len(rows) == 5
    assert rows["AAA"].volume == 100 and str(rows["AAA"].date) == "2016-03-07" and rows["AAA"].close == 2.5
    assert rows["BBB"].open is None and rows["BBB"].close is None and rows["BBB"].adj_close is None
    assert rows["BBB"].volume is None and rows["BBB"].date is None
    assert str(rows["CCC"].date) == "2016-03-07"
    assert rows["ticker"].open is None
    assert rows["DDD"].low is None and rows["DDD"].date is None
    bad = {r.line_id: r.bad_fields for r in price_text.malformed_price_lines(lines).collect()}
    assert bad == {2: ["open", "close", "adj_close", "volume", "date"],
                   5: ["open", "close", "adj_close", "low", "high", "volume", "date"],
                   6: ["low", "high", "volume", "date"]}
