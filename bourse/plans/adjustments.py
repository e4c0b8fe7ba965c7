"""Prices as they were delivered over time, and as splits and dividends change their meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.plans.quality import VERSION_ORDER, latest_version
from bourse.session import checkpoint_root
from bourse.sources import catalog

VALUES = VERSION_ORDER[1:]


def price_versions(quotes: DataFrame) -> DataFrame:
    """Each version of a ticker's day with ``valid_from`` and ``valid_to``, numbered from 1; the last has no end.

    Deliveries that repeat the values before them start no new version.  Of several
    at one instant the greatest counts, by the order that picks the latest version.
    """
    delivered = quotes.groupBy("ticker", "date", "received_at").agg(F.max(F.struct(*VALUES)).alias("v"))
    in_order = Window.partitionBy("ticker", "date").orderBy("received_at")
    before = F.lag(F.struct("v")).over(in_order)
    new = delivered.withColumn("same", F.coalesce(before.eqNullSafe(F.struct("v")), F.lit(False))).where("NOT same")
    return new.select("ticker", "date", F.row_number().over(in_order).cast("long").alias("version"),
                      *(F.col(f"v.{c}").alias(c) for c in ("open", "close", "adj_close", "low", "high", "volume")),
                      F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


def prices_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The prices as they stood at an instant (with a time zone): one row per ticker and day known by then."""
    t = F.lit(instant)
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def _timeline(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Prices and actions of each ticker as rows of one history, an action before the price of its day.

    Actions carry their ``factor``, or the ``reason`` why they have none.
    """
    prices = latest_version(quotes, with_copies=False).where((F.col("close") > 0) & (F.col("close") < float("inf"))).select(
        "ticker", "date", F.lit(1).alias("turn"), "close", "adj_close")
    announced = actions.groupBy("ticker", F.col("ex_date").alias("date"), "kind").agg(
        F.max(F.struct("action_id", "value")).alias("a")).select("ticker", "date", "kind", "a.*", F.lit(0).alias("turn"))
    rows = prices.unionByName(announced, allowMissingColumns=True)
    earlier = Window.partitionBy("ticker").orderBy("date", "turn").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("price_before", F.last("close", ignorenulls=True).over(earlier))
    sound = F.coalesce((F.col("value") > 0) & (F.col("value") < float("inf")), F.lit(False))
    paid_from = F.coalesce(F.col("value") < F.col("price_before"), F.lit(False))
    reason = (F.when(~F.col("kind").isin("split", "dividend"), "unknown kind").when(~sound, "value is not a positive number")
              .when((F.col("kind") == "dividend") & ~paid_from, "dividend is not below the price before it"))
    factor = F.when(F.col("kind") == "split", 1 / F.col("value")).otherwise(1 - F.col("value") / F.col("price_before"))
    return rows.withColumn("reason", F.when(F.col("turn") == 0, reason)).withColumn(
        "factor", F.when((F.col("turn") == 0) & F.col("reason").isNull(), factor))


def adjusted_history_job(quotes: DataFrame, actions: DataFrame, table: str, unusable_dir: str) -> DataFrame:
    """Store every close times the factors of all later splits and dividends as ``table``.

    Of an action announced several times the last announcement counts.  Those that
    cannot be used are written to ``unusable_dir`` with the reason.
    """
    checkpoint_root(quotes.sparkSession)
    rows = _timeline(quotes, actions).checkpoint()
    rows.where("reason IS NOT NULL").select("action_id", "ticker", F.col("date").alias("ex_date"), "kind", "value", "reason").write.mode("error").parquet(unusable_dir)
    later = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = rows.withColumn("factors", F.coalesce(F.product("factor").over(later), F.lit(1.0))).where("turn = 1")
    return catalog.save_table(adjusted.select("ticker", "date", "close", F.col("adj_close").alias("delivered_adj_close"),
                                              (F.col("close") * F.col("factors")).alias("adjusted_close")), table)


# Reference SQL (DuckDB dialect).
_NEWEST = "close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST"

PRICE_VERSIONS_SQL = f"""
WITH d AS (SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY ticker, date, received_at ORDER BY {_NEWEST}) = 1),
c AS (SELECT *, row_number() OVER w AS n, {', '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER w AS same_{c}' for c in VALUES)}
      FROM d WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at)),
v AS (SELECT * FROM c WHERE n = 1 OR NOT ({' AND '.join(f'same_{c}' for c in VALUES)}))
SELECT ticker, date, row_number() OVER w AS version, open, close, adj_close, low, high, volume, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to FROM v WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at)
"""

ADJUSTED_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM (SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, {_NEWEST}) = 1)
           WHERE close > 0 AND isfinite(close)),
a AS (SELECT * FROM corporate_actions QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1),
b AS (SELECT a.ticker, a.ex_date, a.kind, a.value, arg_max(p.close, p.date) AS before
      FROM a LEFT JOIN p ON p.ticker = a.ticker AND p.date < a.ex_date GROUP BY ALL),
f AS (SELECT ticker, ex_date, CASE kind WHEN 'split' THEN 1 / value ELSE 1 - value / before END AS factor FROM b
      WHERE value > 0 AND isfinite(value) AND (kind = 'split' OR kind = 'dividend' AND value < before))
SELECT p.ticker, p.date, any_value(p.close) AS close, any_value(p.adj_close) AS delivered_adj_close,
       any_value(p.close) * coalesce(product(f.factor), 1) AS adjusted_close
FROM p LEFT JOIN f ON f.ticker = p.ticker AND f.ex_date > p.date GROUP BY p.ticker, p.date
"""
