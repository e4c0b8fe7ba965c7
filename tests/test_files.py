"""Sinks and sources round-trip exactly: keyed text, tab-separated reports, CSV, catalog tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.plans import incremental, jobs, ticker_summary
from bourse.sources import catalog, files, listing_text, price_text
from bourse.sources.tables import LISTINGS_SCHEMA

LINES_SCHEMA_TEXT = "line_id long, file string, line string"


def test_keyed_text_lines(spark, scratch):
    rows = [("AAA", dt.date(2017, 1, 3), dt.date(2017, 12, 29), 50.0, 9.0, 16.0),
            ("ZER", dt.date(2018, 1, 2), dt.date(2018, 12, 31), None, 0.0, 5.0),
            ("BIG", dt.date(2016, 1, 2), dt.date(2016, 1, 4), 1e-05, 12345678.5, 1.5e20)]
    df = spark.createDataFrame(rows, jobs.SUMMARY_SCHEMA)
    out = f"{scratch}/keyed"
    files.write_keyed_text(df, out, ["ticker"], order=[F.desc("last_date"), F.asc("ticker")])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted([
        "('AAA', ('2017-01-03', '2017-12-29', 50.0, 9.0, 16.0))",
        "('ZER', ('2018-01-02', '2018-12-31', None, 0.0, 5.0))",
        "('BIG', ('2016-01-02', '2016-01-04', 0.00001, 12345678.5, 150000000000000000000.0))",
    ])


def test_plain_double_text_reads_back(spark):
    values = [0.703125, -25.5, 1e-7, 3.14159e-5, 1.2345e7, 9.999e22, -1.5e-10, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(files.plain_double_text(F.col("x")).alias("t")).collect()]
    assert all("E" not in t and "." in t for t in got)
    assert [float(t) for t in got] == values


def test_tsv_round_trip_keeps_values(spark, scratch):
    rows = [("Tech, Inc", 2017, 0.1 + 0.2, None, 1e-300, "A\"B", 2 ** 40),
            ("Energy", 2018, None, "ZER", -25.0, None, 0)]
    df = spark.createDataFrame(rows, jobs.REPORT_SCHEMA)
    files.write_tsv(df, f"{scratch}/tsv")
    back = files.read_tsv(spark, f"{scratch}/tsv", jobs.REPORT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_listing_csv_round_trip(spark, scratch):
    # Made-up listing names with commas, quotes, line breaks, spaces and accents.
    rows = [("AAA", "NYSE", 'THE "ONE", LTD.', "", None),
            ("NA", "NASDAQ", "Nörth\nline", "N/A", " padded "),
            ("LONG", "NYSE", "x" * 500, None, "")]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", LISTINGS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_catalog_load_replaces_contents(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DecimalType(38, 13))])
    first = spark.createDataFrame([("a", "1.5"), ("b", "2")], "k string, v string")
    catalog.load_table(spark, "t_load_check", first, schema)
    second = spark.createDataFrame([("c", "0.12345678901234567")], "k string, v string")
    out = catalog.load_table(spark, "t_load_check", second, schema).collect()
    assert [(r.k, str(r.v)) for r in out] == [("c", "0.1234567890123")]
    catalog.drop_table(spark, "t_load_check")


def test_incremental_merge_equals_full_summary(spark, odd):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    full = {tuple(r) for r in ticker_summary.ticker_summary(quotes, ordered=False).collect()}
    for cutoff in ["2005-01-01 00:00:00", "2012-06-01 00:00:00", "2100-01-01 00:00:00"]:
        got = incremental.ticker_summary_incremental(spark, quotes, "inc_state_check", cutoff)
        assert {tuple(r) for r in got.collect()} == full
    before = {tuple(r) for r in incremental.stored_summary(spark, "inc_state_check").collect()}
    incremental.merge_batch(spark, "inc_state_check", quotes.limit(0))
    assert {tuple(r) for r in incremental.stored_summary(spark, "inc_state_check").collect()} == before


def test_command_line_job_writes_sorted_report(spark, scratch):
    from bourse import cli

    # A made-up two-file price export; each file starts with its header.
    header = "ticker,open,close,adj_close,low,high,volume,date"
    import os
    os.makedirs(f"{scratch}/prices")
    with open(f"{scratch}/prices/a.csv", "w") as f:
        f.write("\n".join([header, "AAA,1,10,1,9,11,5,2017-01-03", "AAA,1,15,1,13,16,5,2017-12-29", ""]))
    with open(f"{scratch}/prices/b.csv", "w") as f:
        f.write("\n".join([header, "BBB,1,20,1,18,21,5,2017-3-1\r", "BBB,1,abc,1,1,1,5,2017-11-30",
                           "BBB,1,30,1,28,33,5,2018-01-30"]))
    cli.main(["ticker-summary", "--prices", f"{scratch}/prices", "--output", f"{scratch}/out"])
    rows = [tuple(r) for r in jobs.read_summary_report(spark, f"{scratch}/out").collect()]
    assert sorted(rows) == [("AAA", dt.date(2017, 1, 3), dt.date(2017, 12, 29), 50.0, 9.0, 16.0),
                            ("BBB", dt.date(2017, 3, 1), dt.date(2018, 1, 30), 50.0, 18.0, 33.0)]


def test_keyed_text_report_matches_reference_sql(spark, sf001):
    from bourse import queries as Q
    from tests.compare import assert_same_rows

    assert_same_rows(Q.keyed_text_report(spark, sf001), sf001, ticker_summary.KEYED_TEXT_REPORT_SQL)


def test_table_jobs_rerun_replace_their_result(spark, sf0001):
    from bourse import queries as Q

    first = Q.ticker_summary_table_job(spark, sf0001).count()
    again = Q.ticker_summary_table_job(spark, sf0001)
    assert again.count() == first
    assert again.select("ticker").distinct().count() == first


def test_last_listing_line_wins_across_and_within_files(spark, scratch):
    import os

    from bourse.sources.listing_text import last_listing_per_ticker, read_listing_files

    # Made-up listing export split over two files; AAA and BBB appear more than once.
    header = "ticker,exchange,name,sector,industry"
    os.makedirs(f"{scratch}/listings")
    with open(f"{scratch}/listings/stocks_000.csv", "w") as f:
        f.write("\n".join([header, 'AAA,NYSE,"A, INC.",Energy,Oil', "BBB,NYSE,B,Tech,Chips",
                           "BBB,NYSE,B,Health,Drugs", ""]))
    with open(f"{scratch}/listings/stocks_001.csv", "w") as f:
        f.write("\n".join([header, "AAA,NYSE,A,Finance,Banks"]))
    got = {r.ticker: r.sector for r in
           last_listing_per_ticker(read_listing_files(spark, f"{scratch}/listings", with_position=True)).collect()}
    assert got == {"AAA": "Finance", "BBB": "Health"}


# Made-up export files with what a header rule can trip over: blank first lines, control characters, only a header.
ODD_FILES = {
    "part2.csv": ["", "ticker,open,close,adj_close,low,high,volume,date", "AAA,1,2,3,4,5,6,2016-01-02", "", "AAA,1,2,3,4,5,6,2016-01-03\r"],
    "part10.csv": ["\u0000ticker,exchange", "\u0000BBB,1,2,3,4,5,6,2016-01-02", "CC\u0001C,\u00012,3,4,5,6,7,2016-01-02", "DDD,9\u0001,8"],
    "part3.csv": ["   ", "   ", "EEE,1,2,3,4,5,6,2016-01-02"], "part4.csv": ["only,a,header"], "part5.csv": ["", "", ""],
    "part6.csv": ["header"] + [f"F{i},{i},1,1,1,1,1,2016-01-02" for i in range(300)],
}


@pytest.mark.parametrize("split_bytes", [100, 1_000_000])
def test_export_files_give_the_rows_of_the_line_table(spark, scratch, split_bytes):
    for name, lines in ODD_FILES.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("\n".join(lines))
    table = spark.createDataFrame([(i, name, line) for name, lines in ODD_FILES.items() for i, line in enumerate(lines)], LINES_SCHEMA_TEXT)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        prices = [repr(tuple(r)) for r in price_text.read_price_files(spark, scratch).collect()]
        listings = [repr(tuple(r)) for r in listing_text.read_listing_files(spark, scratch).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(prices) == sorted(repr(tuple(r)) for r in price_text.price_lines_to_rows(table).collect())
    assert sorted(listings) == sorted(repr(tuple(r)) for r in listing_text.listing_lines_to_rows(table).collect())


def test_inferred_types_of_a_small_file(spark, scratch):
    # A made-up export with a column of each type, and one that only looks like a number at first.
    with open(f"{scratch}/unknown.csv", "w") as f:
        f.write("ticker,volume,close,date,listed,code\nAAA,10,1.5,2016-01-02,true,007\nBBB,,2,2016-01-03,false,x1\n")
    got = files.read_inferred(spark, scratch)
    assert dict(got.dtypes) == {"ticker": "string", "volume": "int", "close": "double", "date": "date", "listed": "boolean", "code": "string"}
    assert [tuple(r)[:3] for r in got.orderBy("ticker").collect()] == [("AAA", 10, 1.5), ("BBB", None, 2.0)]
