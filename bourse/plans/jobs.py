"""End-to-end batch jobs: CSV exports in, reports out, and jobs over named catalog tables.

Each job takes its input and output locations as arguments, replaces an
earlier output at that location, and returns the location it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.plans import pairs, profile, sector_report, ticker_summary as ts
from bourse.session import checkpoint_root
from bourse.sources import catalog, files
from bourse.sources.listing_text import last_listing_per_ticker, read_listing_files
from bourse.sources.price_text import read_price_files
from bourse.sources.tables import LISTINGS_SCHEMA, QUOTE_COLUMNS, QUOTES_SCHEMA

SUMMARY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()), T.StructField("pct_change", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()), T.StructField("max_price", T.DoubleType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("sector", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("sector_pct_change", T.DoubleType()), T.StructField("top_gainer", T.StringType()),
    T.StructField("top_gainer_pct", T.DoubleType()), T.StructField("top_volume_ticker", T.StringType()),
    T.StructField("top_volume", T.LongType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("pct_change", T.DoubleType()),
])

PAIRS_TEXT_SCHEMA = T.StructType([
    T.StructField("ticker_1", T.StringType()), T.StructField("ticker_2", T.StringType()),
    T.StructField("months", T.StringType()),
])

DECIMAL_PRICES_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.DecimalType(38, 13)) for c in ("open", "close", "adj_close", "low", "high")]
    + [T.StructField("volume", T.LongType()), T.StructField("date", T.DateType())])


# Jobs over CSV exports -------------------------------------------------------

def ticker_summary_csv_job(spark: SparkSession, prices_dir: str, output_dir: str) -> str:
    """Job 1: price export files to a tab-separated summary in report order."""
    report = ts.ticker_summary(read_price_files(spark, prices_dir))
    files.write_tsv(report, output_dir)
    return output_dir


def read_summary_report(spark: SparkSession, path: str) -> DataFrame:
    return files.read_tsv(spark, path, SUMMARY_SCHEMA).orderBy(F.desc("last_date"), "ticker")


def _listed_sectors(spark: SparkSession, listings_dir: str) -> DataFrame:
    listings = last_listing_per_ticker(read_listing_files(spark, listings_dir, with_position=True))
    return sector_report.clean_listings(listings)


def sector_report_csv_job(spark: SparkSession, prices_dir: str, listings_dir: str, output_dir: str,
                          start_year: int = sector_report.START_YEAR,
                          end_year: int = sector_report.END_YEAR) -> str:
    """Job 2: price and listing export files to the tab-separated sector report.

    A ticker listed on several lines takes its last line in the export.
    """
    stats = sector_report.ticker_year_stats(read_price_files(spark, prices_dir),
                                            _listed_sectors(spark, listings_dir), start_year, end_year)
    files.write_tsv(sector_report.sector_year_report(stats), output_dir)
    return output_dir


def read_sector_report(spark: SparkSession, path: str) -> DataFrame:
    return files.read_tsv(spark, path, REPORT_SCHEMA).orderBy("sector", "year")


def similar_pairs_csv_job(spark: SparkSession, prices_dir: str, output_dir: str,
                          year: int = pairs.YEAR, threshold: float = pairs.THRESHOLD) -> str:
    """Job 3: price export files to one tab-separated line per similar pair (months as JSON)."""
    monthly = pairs.monthly_change(read_price_files(spark, prices_dir), year)
    files.write_tsv(pairs.similar_pairs(monthly, threshold), output_dir)
    return output_dir


def read_pairs_report(spark: SparkSession, path: str) -> DataFrame:
    text = files.read_tsv(spark, path, PAIRS_TEXT_SCHEMA)
    return text.select("ticker_1", "ticker_2",
                       F.from_json("months", T.ArrayType(pairs.PAIR_MONTH)).alias("months"))


def similar_pairs_same_months_csv_job(spark: SparkSession, prices_dir: str, output_dir: str,
                                      monthly_dir: str | None = None, year: int = pairs.YEAR,
                                      threshold: float = pairs.THRESHOLD) -> str:
    """Job 3 in two stages: monthly changes written as tab-separated text, then pairs.

    Stage two reads the intermediate back with a fixed schema and pairs tickers
    with the same set of months, every one within the threshold.
    """
    monthly_dir = monthly_dir or output_dir.rstrip("/") + "_monthly"
    files.write_tsv(pairs.monthly_change(read_price_files(spark, prices_dir), year), monthly_dir)
    monthly = files.read_tsv(spark, monthly_dir, MONTHLY_SCHEMA)
    files.write_tsv(pairs.similar_pairs(monthly, threshold, coverage="same_months"), output_dir)
    return output_dir


# Catalog tables --------------------------------------------------------------

def load_price_table(spark: SparkSession, name: str, prices_dir: str) -> DataFrame:
    """Declare a decimal-price table and overwrite it from the price export files."""
    rows = read_price_files(spark, prices_dir, numeric="decimal")
    return catalog.load_table(spark, name, rows, DECIMAL_PRICES_SCHEMA)


def load_listing_table(spark: SparkSession, name: str, listings_dir: str) -> DataFrame:
    """Declare a five-column listing table and overwrite it from the listing export files."""
    return catalog.load_table(spark, name, read_listing_files(spark, listings_dir), LISTINGS_SCHEMA)


def _as_double_prices(df: DataFrame) -> DataFrame:
    """Stored decimal prices are computed on as doubles, like every other input."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def ticker_summary_table_job(spark: SparkSession, prices_table: str, result_table: str) -> DataFrame:
    """Job 1 over a named price table, saved as ``result_table`` and shown in report order."""
    prices = _as_double_prices(catalog.read_table(spark, prices_table))
    catalog.save_table(ts.ticker_summary(prices, ordered=False), result_table)
    return catalog.read_table(spark, result_table).orderBy(F.desc("last_date"), "ticker")


def sector_report_table_job(spark: SparkSession, prices_table: str, listings_table: str,
                            result_table: str) -> DataFrame:
    """Job 2 over named price and listing tables, saved as ``result_table``, ordered by sector and year."""
    prices = _as_double_prices(catalog.read_table(spark, prices_table))
    stats_table = f"{result_table}_ticker_year_stats"
    catalog.save_table(sector_report.ticker_year_stats(prices, catalog.read_table(spark, listings_table)),
                       stats_table)
    catalog.save_table(sector_report.sector_year_report(catalog.read_table(spark, stats_table), ordered=False),
                       result_table)
    catalog.drop_table(spark, stats_table)
    return catalog.read_table(spark, result_table).orderBy("sector", "year")


def similar_pairs_table_job(spark: SparkSession, prices_table: str, result_table: str,
                            year: int = pairs.YEAR, threshold: float = pairs.THRESHOLD) -> DataFrame:
    """Job 3 over a named price table, saved in the wide text layout as ``result_table``."""
    prices = _as_double_prices(catalog.read_table(spark, prices_table))
    monthly_table = f"{result_table}_monthly_change"
    catalog.save_table(pairs.monthly_change(prices, year), monthly_table)
    wide = pairs.similar_pairs_wide(pairs.similar_pairs(catalog.read_table(spark, monthly_table), threshold))
    catalog.save_table(wide, result_table)
    catalog.drop_table(spark, monthly_table)
    return catalog.read_table(spark, result_table)


def similar_companies_job(prices: DataFrame, listings: DataFrame, output_dir: str,
                          year: int = pairs.YEAR, threshold: float = pairs.THRESHOLD) -> str:
    """Job 3 for companies: one tab-separated line per similar pair, months as JSON."""
    monthly = pairs.company_monthly_change(prices, listings, year)
    files.write_tsv(pairs.similar_companies(monthly, threshold), output_dir)
    return output_dir


# Preparation jobs -------------------------------------------------------------

def resample_sizes_job(quotes: DataFrame, output_dir: str, factors=profile.RESAMPLE_FACTORS,
                       seed: int = 42) -> str:
    """Write one exact-size resample per factor as CSV with a header, one folder per size label.

    The files are compressed, since as plain text they take many times the room of the
    prices; the rows of each are sorted so that like ones stand together.
    """
    sized = profile.resample_sizes(quotes, factors, seed).select(*QUOTE_COLUMNS, "size_label")
    sized.sortWithinPartitions("size_label", "ticker", "date").write.mode("overwrite").partitionBy("size_label") \
         .option("header", True).option("compression", "gzip") \
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(output_dir)
    return output_dir


def read_resamples(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(QUOTES_SCHEMA.fields + [T.StructField("size_label", T.IntegerType())])
    return (spark.read.schema(schema).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def data_profile_job(quotes: DataFrame, listings: DataFrame, output_dir: str) -> DataFrame:
    """Profile both tables; write the clean listing file and the 500,000- and 5-row test subsets.

    The first 5 prices are among the first 500,000, so only those are searched for them.
    """
    files.write_csv(sector_report.clean_listings(listings), f"{output_dir}/clean_listings")
    checkpoint_root(quotes.sparkSession)
    subset = profile.head_rows(quotes, 500_000).checkpoint()
    files.write_csv(subset, f"{output_dir}/quotes_head_500000")
    files.write_csv(profile.head_rows(subset, 5), f"{output_dir}/quotes_head_5")
    return profile.data_profile(quotes, listings)


def timings_long_job(timings: DataFrame, output_dir: str) -> str:
    """Write the long form of the timing table as CSV with a header."""
    files.write_csv(profile.timings_long(timings), output_dir)
    return output_dir


TIMINGS_LONG_SCHEMA = T.StructType([
    T.StructField("tech", T.StringType()), T.StructField("mode", T.StringType()),
    T.StructField("job", T.IntegerType()), T.StructField("size_mb", T.DoubleType()),
    T.StructField("minutes", T.DoubleType()),
])
