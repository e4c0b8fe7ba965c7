"""Edge cases of the three reports on small made-up tables: ties, zeros, repeats, coverage."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators.profiling import duplicate_count
from bourse.plans import pairs, sector_report, ticker_summary
from bourse.sources.tables import LISTINGS_SCHEMA, PRICES_SCHEMA

# Made-up daily bars: ticker, open, close, adj_close, low, high, volume, date.
PRICE_ROWS = """\
AAA,14,15,1,13,16,2000000000,2017-12-29
AAA,10,10,1,9,11,2000000000,2017-01-03
BBB,20,20,1,18,21,2000000000,2017-03-01
BBB,29,30,1,28,33,2000000000,2017-11-30
ONE,70,70,1,69,71,5,2017-06-15
ZER,0,0,1,0,1,7,2018-01-02
ZER,4,4,1,3,5,7,2018-12-31
NA,8,8,1,7,9,3,2018-01-02
NA,6,6,1,5,7,3,2018-12-31
OLD,4,4,1,4,4,9,2008-12-31
OLD,5,5,1,5,5,2,2009-01-01
NOS,2,2,1,2,2,1,2017-05-02
NUL,2,2,1,2,2,1,2017-05-02
ORP,2,2,1,2,2,1,2017-05-02"""

# Made-up listings, with a quoted comma, doubled quotes and missing sectors.
LISTING_ROWS = [
    ("AAA", "NYSE", "ALPHA, INC.", "TECH", "SOFTWARE"),
    ("BBB", "NASDAQ", "ALPHA, INC.", "TECH", "SOFTWARE"),
    ("ONE", "NYSE", 'THE "ONE", LTD.', "TECH", "HARDWARE"),
    ("ZER", "NYSE", "ZERO", "ENERGY", "OIL"),
    ("NA", "NYSE", "NORTH", "ENERGY", "GAS"),
    ("OLD", "NYSE", "ELDER", "ENERGY", "COAL"),
    ("NOS", "NYSE", "NO SECTOR", "N/A", "N/A"),
    ("NUL", "NYSE", "BLANK", None, None),
]


def _prices(spark, text=PRICE_ROWS):
    rows = []
    for line in text.splitlines():
        t, o, c, a, lo, hi, v, d = line.split(",")
        rows.append((t, float(o), float(c), float(a), float(lo), float(hi), int(v), dt.date.fromisoformat(d)))
    return spark.createDataFrame(rows, PRICES_SCHEMA)


@pytest.fixture()
def prices(spark):
    return _prices(spark)


@pytest.fixture()
def listings(spark):
    return spark.createDataFrame(LISTING_ROWS, LISTINGS_SCHEMA)


def test_ticker_summary_order_changes_and_extremes(prices):
    rows = ticker_summary.ticker_summary(prices).collect()
    assert [r.ticker for r in rows] == ["NA", "ZER", "AAA", "BBB", "ONE", "NOS", "NUL", "ORP", "OLD"]
    assert [r.pct_change for r in rows] == [-25.0, None, 50.0, 50.0, 0.0, 0.0, 0.0, 0.0, 25.0]
    aaa = rows[2]
    assert (aaa.min_price, aaa.max_price) == (9.0, 16.0)


def test_clean_listings_keeps_na_ticker_and_counts_repeated_names(listings):
    kept = {r.ticker for r in sector_report.clean_listings(listings).collect()}
    assert kept == {"AAA", "BBB", "ONE", "ZER", "NA", "OLD"}
    assert duplicate_count(listings, "listings", ["name"]).first().duplicate_rows == 1


def test_sector_report_ties_losses_and_wide_volumes(prices, listings):
    stats = sector_report.ticker_year_stats(prices, listings)
    rows = [tuple(r) for r in sector_report.sector_year_report(stats).collect()]
    assert rows == [
        ("ENERGY", 2009, 0.0, "OLD", 0.0, "OLD", 2),
        ("ENERGY", 2018, 25.0, "NA", -25.0, "ZER", 14),
        ("TECH", 2017, 15.0, "BBB", 50.0, "AAA", 4000000000),
    ]


def test_repeated_row_counts_in_volume_only(spark, listings):
    text = PRICE_ROWS + "\nAAA,10,10,1,9,11,2000000000,2017-01-03"
    stats = sector_report.ticker_year_stats(_prices(spark, text), listings)
    tech = [r for r in sector_report.sector_year_report(stats).collect() if r.sector == "TECH"][0]
    assert tech.sector_pct_change == 15.0
    assert (tech.top_volume_ticker, tech.top_volume) == ("AAA", 6000000000)


def test_repeated_boundary_dates_take_smallest_first_and_largest_last(spark):
    text = ("DUP,1,10,1,1,20,1,2017-01-03\nDUP,1,8,1,1,20,1,2017-01-03\n"
            "DUP,1,12,1,1,20,1,2017-12-29\nDUP,1,16,1,1,20,1,2017-12-29")
    row = ticker_summary.ticker_summary(_prices(spark, text)).first()
    assert row.pct_change == 100.0


def test_ties_with_keep_all(prices, listings):
    stats = sector_report.ticker_year_stats(prices, listings)
    gain = {(r.sector, r.year, r.ticker) for r in sector_report.top_gainers_with_ties(stats).collect()}
    assert ("TECH", 2017, "AAA") in gain and ("TECH", 2017, "BBB") in gain
    vol = {(r.sector, r.year, r.ticker) for r in sector_report.top_volume_with_ties(stats).collect()}
    assert {("TECH", 2017, "AAA"), ("TECH", 2017, "BBB")} <= vol


def test_header_only_input_gives_empty_reports_with_schema(spark, listings):
    empty = spark.createDataFrame([], PRICES_SCHEMA)
    out = ticker_summary.ticker_summary(empty)
    assert out.count() == 0 and out.columns == ticker_summary.SUMMARY_COLUMNS
    rep = sector_report.sector_year_report(sector_report.ticker_year_stats(empty, listings))
    assert rep.count() == 0 and rep.columns == sector_report.REPORT_COLUMNS


def _pair_prices(spark):
    """Made-up 2017 quotes: close 100 on day 3 and the given close on day 25 of each listed month."""
    spec = {"P": (range(1, 13), 100.0), "Q": (range(1, 13), 101.0), "R": (range(1, 13), 101.5),
            "S": (range(1, 13), 100.0), "T": (range(1, 13), 99.5), "U": ((1, 2), 100.0), "V": ((1, 2), 100.0),
            "W": ((2, 3), 100.0), "X": ((5,), 100.0), "Y": ((5,), 100.0)}
    rows = []
    for t, (months, close) in spec.items():
        for m in months:
            last = 110.0 if (t == "S" and m == 12) else close
            rows.append((t, 1.0, 100.0, 1.0, 1.0, 1.0, 1, dt.date(2017, m, 3)))
            rows.append((t, 1.0, last, 1.0, 1.0, 1.0, 1, dt.date(2017, m, 25)))
    return spark.createDataFrame(rows, PRICES_SCHEMA)


def test_full_year_and_same_month_pairs(spark):
    monthly = pairs.monthly_change(_pair_prices(spark))
    full = {(r.ticker_1, r.ticker_2) for r in pairs.similar_pairs(monthly).collect()}
    assert full == {("P", "Q"), ("P", "T"), ("Q", "R")}
    same = {(r.ticker_1, r.ticker_2) for r in pairs.similar_pairs(monthly, coverage="same_months").collect()}
    assert same == full | {("U", "V"), ("X", "Y")}


def test_pairs_grid_join_equals_brute_force_and_grows_with_threshold(spark, sf001):
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    monthly = pairs.monthly_change(quotes, 2016)
    prof = {r.ticker: [m.pct_change for m in r.months] for r in pairs.monthly_profiles(monthly).collect()
            if r.full_year}
    last = set()
    for t in (0.5, 1.0, 3.0, 10.0):
        got = {(r.ticker_1, r.ticker_2) for r in pairs.similar_pairs(monthly, t).collect()}
        want = {(a, b) for a in prof for b in prof if a < b
                and all(abs(x - y) <= t for x, y in zip(prof[a], prof[b]))}
        assert got == want
        assert last <= got
        last = got


def test_wide_cells_format(spark):
    monthly = pairs.monthly_change(_pair_prices(spark))
    row = {(r.ticker_1, r.ticker_2): r for r in pairs.similar_pairs_wide(pairs.similar_pairs(monthly)).collect()}
    assert row[("P", "T")].sep == "SET: (0.00%, -0.50%)"
    assert row[("P", "Q")].gen == "GEN: (0.00%, 1.00%)"


def test_csv_read_in_many_splits_skips_one_header(spark, scratch):
    from bourse.sources.price_text import read_price_files

    # A made-up export file of 3000 data lines, read in splits of 4 KB.
    header = "ticker,open,close,adj_close,low,high,volume,date"
    lines = [header] + [f"T{i % 17},1,{i + 1},1,1,1,{i},2017-1-{1 + i % 28}" for i in range(3000)]
    with open(f"{scratch}/prices.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_price_files(spark, scratch)
        assert df.rdd.getNumPartitions() > 10
        assert df.count() == 3000
        assert df.where("ticker = 'ticker'").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_repeated_listing_ticker_is_counted(spark):
    rows = LISTING_ROWS + [("AAA", "NYSE", "ALPHA AGAIN", "TECH", "SOFTWARE")]
    listings = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    assert duplicate_count(listings, "listings", ["ticker"]).first().duplicate_rows == 1
