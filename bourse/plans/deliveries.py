"""Deliveries against what is stored: a new listing export, a second price source, and late price rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, usable, year_range
from bourse.operators.first_last import first_last_aggs
from bourse.operators.joins import lookup_join
from bourse.operators.reshape import union_tagged
from bourse.plans.sector_report import END_YEAR, REPORT_COLUMNS, SECTOR_YEAR_REPORT_SQL, START_YEAR, sector_lookup, sector_year_report
from bourse.sources import catalog
from bourse.sources.listing_text import LISTING_FIELDS_SQL, delivered_listings
from bourse.sources.price_text import READ_PRICES_CSV_SQL, price_lines_to_rows
from bourse.sources.tables import LISTING_COLUMNS, PRICE_COLUMNS

# Text that stands for a missing value, besides NULL, by listing column.
NO_VALUE = {"exchange": ("",), "name": ("",), "sector": ("", "N/A"), "industry": ("", "N/A")}

CUTOFF = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
# Percentages of two reports differ if they are farther apart than this.
SAME_PCT = 0.000001
# Price rows that one task compares; each takes a few hundred bytes there.
TASK_ROWS = 500_000


def _given(column: str, name: str) -> Column:
    """The value, or NULL where it only says that there is none."""
    return F.when(~F.col(column).isin(*NO_VALUE[name]), F.col(column))


def listing_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``ticker, status, changed_columns``: every ticker of either table as added, removed, changed or unchanged.

    Both tables hold a ticker once.  A changed ticker names the columns that
    differ; values compare exactly, but the ways to write a missing value are equal.
    """
    fields = LISTING_COLUMNS[1:]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select("ticker", F.struct(*fields).alias(name))

    both = packed(stored, "old").join(packed(delivered, "new"), "ticker", "full_outer")
    differing = F.array_compact(F.array(*(
        F.when(~_given(f"old.{c}", c).eqNullSafe(_given(f"new.{c}", c)), F.lit(c)) for c in fields)))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(in_both, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
    return both.withColumn("changed_columns", changed).select("ticker", status.alias("status"), "changed_columns")


def listing_refresh_job(spark: SparkSession, table: str, lines: DataFrame, output_dir: str) -> DataFrame:
    """Replace the stored listing table by a delivered export and report what that changed.

    The report is written to ``<output_dir>/changes`` before the table changes; the
    table's new rows go to ``<output_dir>/listings``.
    """
    delivered = delivered_listings(lines)
    listing_changes(catalog.read_table(spark, table), delivered).write.mode("error").parquet(f"{output_dir}/changes")
    catalog.replace_rows(spark, table, delivered, f"{output_dir}/listings")
    return spark.read.parquet(f"{output_dir}/changes")


def price_differences(history: DataFrame) -> DataFrame:
    """Per ticker, how the closes of the sources ``table`` and ``export`` agree by date.

    ``history`` holds the rows of both, tagged ``source``.  A date differs if no
    close of one source equals any close of the other.  The rows are dealt out by
    ticker and date once, over as many tasks as their number asks for: few bytes
    are shuffled for a row, so sizes of partitions do not tell what its groups take.
    """
    rows = history.where(usable("ticker", "date", "close", doubles=("close",)) & (F.col("ticker") != "")) \
        .select("ticker", "date", "close", "source").repartition(history.count() // TASK_ROWS + 1, "ticker", "date")
    stored, exported = (F.max(F.col("source") == name) for name in ("table", "export"))
    closes = rows.groupBy("ticker", "date", "close").agg(stored.alias("stored"), exported.alias("exported"))
    dates = closes.groupBy("ticker", "date").agg(
        F.max("stored").alias("stored"), F.max("exported").alias("exported"), F.max(F.col("stored") & F.col("exported")).alias("agree"))
    common = F.col("stored") & F.col("exported")
    return dates.groupBy("ticker").agg(
        F.count_if("stored").alias("table_dates"), F.count_if("exported").alias("export_dates"), F.count_if(common).alias("common_dates"),
        F.count_if(common & ~F.col("agree")).alias("differing_dates"), F.min(F.when(common & ~F.col("agree"), F.col("date"))).alias("first_difference"))


def price_reconciliation_job(quotes: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Store the prices and their raw export as one table tagged by ``source``, and compare the two in it."""
    both = union_tagged({"table": quotes.select(*PRICE_COLUMNS), "export": price_lines_to_rows(lines)}, "source")
    return price_differences(catalog.save_table(both, table))


def report_restatement(quotes: DataFrame, listings: DataFrame, cutoff: dt.datetime = CUTOFF,
                       start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """The sector report as it stood at ``cutoff`` beside the current one, where they differ.

    Both reports come from one pass over the prices: each ticker and year is
    reduced for the rows that had arrived by then and for all rows at once.
    """
    rows = quotes.where(year_range("date", start_year, end_year) & usable("ticker", "date", "close", "volume", doubles=("close",)))
    early = F.col("received_at") < F.lit(cutoff)
    close = F.when(early, F.struct(F.col("date").alias("d"), F.col("close").alias("v")))
    years = rows.groupBy("ticker", F.year("date").alias("year")).agg(
        *first_last_aggs("date", "close"), F.sum("volume").alias("volume"), F.min(close).alias("old_first"),
        F.max(close).alias("old_last"), F.sum(F.when(early, F.col("volume"))).alias("old_volume"))

    def state(name: str, first: str, last: str, volume: str) -> Column:
        return F.struct(F.lit(name).alias("state"), F.col(f"{first}.v").alias("first_close"), F.col(f"{last}.v").alias("last_close"),
                        F.col(volume).alias("total_volume"))

    stats = years.select("ticker", "year", F.inline(F.array(
        state("new", "_first", "_last", "volume"), state("old", "old_first", "old_last", "old_volume")))).where("first_close IS NOT NULL")
    stats = lookup_join(stats, sector_lookup(listings), "ticker").withColumn("pct_change", pct_change("first_close", "last_close"))
    figures = REPORT_COLUMNS[2:]
    report = sector_year_report(stats, ordered=False, keys=("state", "sector"))
    sides = report.groupBy("sector", "year").agg(*(
        F.max(F.when(F.col("state") == name, F.struct(*figures))).alias(name) for name in ("old", "new")))

    def differs(c: str) -> Column:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        same = old.eqNullSafe(new)
        return ~(same | F.coalesce(F.abs(old - new) <= SAME_PCT, F.lit(False)) if c.endswith(("pct", "pct_change")) else same)

    changed = F.col("old").isNull()
    for c in figures:
        changed = changed | differs(c)
    return sides.where(changed).select("sector", "year", *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in figures for s in ("old", "new")))


# Reference SQL (DuckDB dialect).
def _given_sql(side: str, column: str) -> str:
    return f"CASE WHEN {side}.{column} NOT IN ({', '.join(repr(x) for x in NO_VALUE[column])}) THEN {side}.{column} END"


LISTING_REFRESH_SQL = f"""
WITH d AS (SELECT f[1] AS ticker, f[2] AS exchange, f[3] AS name, f[4] AS sector, f[5] AS industry FROM ({LISTING_FIELDS_SQL})
           WHERE f[1] IS NOT NULL QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1),
c AS (SELECT coalesce(s.ticker, d.ticker) AS ticker, s.ticker IS NULL AS added, d.ticker IS NULL AS removed, list_filter([
        {', '.join(f"CASE WHEN {_given_sql('s', c)} IS DISTINCT FROM {_given_sql('d', c)} THEN '{c}' END" for c in LISTING_COLUMNS[1:])}],
        lambda x: x IS NOT NULL) AS differing
      FROM listings s FULL JOIN d ON s.ticker = d.ticker)
SELECT ticker, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' WHEN len(differing) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN added OR removed THEN [] ELSE differing END AS changed_columns FROM c
"""

PRICE_RECONCILIATION_SQL = f"""
WITH a AS (SELECT DISTINCT ticker, date, close FROM quotes WHERE ticker <> '' AND NOT isnan(close)),
b AS (SELECT DISTINCT ticker, date, close FROM ({READ_PRICES_CSV_SQL}) WHERE ticker <> '' AND date IS NOT NULL AND NOT isnan(close)),
ad AS (SELECT DISTINCT ticker, date FROM a), bd AS (SELECT DISTINCT ticker, date FROM b),
c AS (SELECT ticker, date, (ticker, date) IN (SELECT (a.ticker, a.date) FROM a JOIN b USING (ticker, date, close)) AS agree
      FROM ad JOIN bd USING (ticker, date))
SELECT t.ticker, (SELECT count(*) FROM ad WHERE ad.ticker = t.ticker) AS table_dates,
       (SELECT count(*) FROM bd WHERE bd.ticker = t.ticker) AS export_dates,
       (SELECT count(*) FROM c WHERE c.ticker = t.ticker) AS common_dates,
       (SELECT count(*) FROM c WHERE c.ticker = t.ticker AND NOT agree) AS differing_dates,
       (SELECT min(date) FROM c WHERE c.ticker = t.ticker AND NOT agree) AS first_difference
FROM (SELECT ticker FROM ad UNION SELECT ticker FROM bd) t
"""


def report_restatement_sql(cutoff: dt.datetime = CUTOFF) -> str:
    """The report over the rows of either state, joined."""
    pct = {c for c in REPORT_COLUMNS if c.endswith(("pct", "pct_change"))}
    differing = " OR ".join([f"(o.{c} IS DISTINCT FROM n.{c}" + (f" AND coalesce(abs(o.{c} - n.{c}) > {SAME_PCT}, true))" if c in pct else ")")
                             for c in REPORT_COLUMNS[2:]])
    early = SECTOR_YEAR_REPORT_SQL.replace("FROM quotes", f"FROM (SELECT * FROM quotes WHERE received_at < TIMESTAMPTZ '{cutoff.isoformat()}')")
    return f"""
SELECT n.sector, n.year, {', '.join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in REPORT_COLUMNS[2:])}
FROM ({SECTOR_YEAR_REPORT_SQL}) n LEFT JOIN ({early}) o ON n.sector = o.sector AND n.year = o.year
WHERE o.sector IS NULL OR {differing}
"""


REPORT_RESTATEMENT_SQL = report_restatement_sql()
