"""Reports and joins on rows that strain them: infinite changes, line breaks in text, empty feeds."""

import datetime
import math

from pyspark.sql import functions as F

from bourse.operators.similarity import band_self_join, probe_cells, similarity_self_join
from bourse.plans import jobs
from bourse.plans.ticker_summary import ticker_drawdown
from bourse.sources import files
from bourse.sources.price_text import read_price_files
from bourse.sources.tables import QUOTES_SCHEMA
from bourse.streaming import changelog

HUGE = [math.inf, -math.inf, 1e19, 1e19, -1e19, 1e300, 1e300, 2e9, 2e9 + 1, 2e9 - 1, -2e9, -2e9 - 1]


def test_pair_joins_match_brute_force_on_huge_changes(spark):
    values = HUGE + [x / 4 for x in range(-12, 12)]
    rows = list(enumerate(values))
    wanted = {(a, b) for a, x in rows for b, y in rows if a < b and abs(x - y) <= 1}
    one = spark.createDataFrame([(k, 1, v) for k, v in rows], "id int, month int, v double")
    assert {(r.id_1, r.id_2) for r in band_self_join(one, "id", ["month"], "v", 1.0).collect()} == wanted
    many = one.select("id", F.array("v", "v", F.lit(0.0)).alias("vs"))
    assert {(r.id_1, r.id_2) for r in similarity_self_join(many, "id", "vs", 1.0).collect()} == wanted
    assert one.agg(F.max(F.size(probe_cells(F.col("v"), 1.0, 2.0)))).first()[0] <= 3


def test_pairs_of_one_cell_spread_over_tasks(spark):
    same = spark.range(300).select("id", F.lit(1).alias("month"), F.lit(0.5).alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        pairs = band_self_join(same, "id", ["month"], "v", 1.0)
        tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r["count"] for r in tasks) == 300 * 299 // 2
    assert len(tasks) > 3


def test_tab_separated_text_keeps_one_line_per_row(spark, scratch):
    texts = ["a\nb", "a\tb", "a\\nb", "\\", "\\\\t\r", 'say "x"', None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    files.write_tsv(df, scratch + "/out")
    assert spark.read.text(scratch + "/out").count() == len(texts)
    back = files.read_tsv(spark, scratch + "/out", df.schema).orderBy("k").collect()
    assert [r.t for r in back] == texts


def test_text_reports_come_back_in_order_from_many_parts(spark, scratch):
    day = datetime.date(2018, 1, 1)
    rows = [(f"T{k:03}", day, day + datetime.timedelta(k % 7), 1.0, 1.0, 2.0) for k in range(200)]
    df = spark.createDataFrame(rows, jobs.SUMMARY_SCHEMA).repartition(5)
    files.write_tsv(df, scratch + "/summary")
    got = [(r.last_date, r.ticker) for r in jobs.read_summary_report(spark, scratch + "/summary").collect()]
    assert got == sorted(got, key=lambda r: (-r[0].toordinal(), r[1]))
    files.write_keyed_text(df, scratch + "/text", ["ticker"], order=["ticker"])
    lines = [r.line for r in files.read_ordered_text(spark, scratch + "/text").collect()]
    assert len(lines) == 200 and lines == sorted(lines)


def test_headers_stay_out_when_splits_change_after_planning(spark, scratch):
    header, row = "ticker,open,close,adj_close,low,high,volume,date", "AA,1,2,3,4,5,6,2018-01-02"
    lines = [(name, line) for name in ("a", "b") for line in [header, *[row] * 200, header]]
    (spark.createDataFrame(lines, "file string, line string").repartition(2, "file").sortWithinPartitions("file")
     .write.partitionBy("file").text(scratch + "/prices"))
    prices = read_price_files(spark, scratch + "/prices")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        assert prices.groupBy("ticker").count().collect() == read_price_files(
            spark, scratch + "/prices").groupBy("ticker").count().collect()
        assert {r.ticker: r["count"] for r in prices.groupBy("ticker").count().collect()} == {"AA": 400, "ticker": 2}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_feed_without_batches_gives_an_empty_table(spark, scratch):
    schema = spark.createDataFrame([], "k int, v int").schema
    assert changelog.latest_by_key(spark, scratch + "/none", schema, ["k"]).count() == 0


def test_a_ticker_that_never_rose_above_zero_is_kept(spark):
    days = [datetime.date(2018, 1, d) for d in (1, 2)]
    rows = [{"ticker": "ZERO", "close": 0.0, "date": d, "received_at": datetime.datetime(2018, 1, 3)} for d in days]
    quotes = spark.createDataFrame([tuple(r.get(c) for c in QUOTES_SCHEMA.names) for r in rows], QUOTES_SCHEMA)
    assert [(r.ticker, r.max_drawdown_pct) for r in ticker_drawdown(quotes).collect()] == [("ZERO", None)]
