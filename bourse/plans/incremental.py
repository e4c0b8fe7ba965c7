"""Keep the stored ticker summary current by merging new batches into a small state table.

The state holds, per ticker, exactly what the summary needs and nothing that
grows with history: the (date, close) of the first and last quote and the
extreme low and high.  Merging is ``min``/``max`` of those values, which is
associative, so a batch is merged without rereading older rows.  Each merge
writes a complete new version table and then repoints one view at it, so a
failed merge leaves the previous summary intact and readable.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change
from bourse.plans.ticker_summary import summary_rows


def batch_state(prices: DataFrame) -> DataFrame:
    """Per-ticker mergeable state of a batch of price rows."""
    pair = F.struct(F.col("date").alias("d"), F.col("close").alias("v"))
    return summary_rows(prices).groupBy("ticker").agg(
        F.min(pair).alias("first"), F.max(pair).alias("last"),
        F.min("low").alias("min_price"), F.max("high").alias("max_price"))


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("ticker").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


def summary_from_state(state: DataFrame) -> DataFrame:
    return state.select("ticker", F.col("first.d").alias("first_date"), F.col("last.d").alias("last_date"),
                        pct_change(F.col("first.v"), F.col("last.v")).alias("pct_change"),
                        "min_price", "max_price")


def _publish(spark: SparkSession, name: str, state: DataFrame) -> str:
    """Write ``state`` as a new version table, then repoint the view ``name`` at it in one step."""
    version = f"{name}_v{time.time_ns()}"
    state.write.mode("error").format("parquet").saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return version


def create_state(spark: SparkSession, name: str, prices: DataFrame) -> str:
    """Store the state of ``prices`` under the view ``name``; returns the version table written."""
    return _publish(spark, name, batch_state(prices))


def merge_batch(spark: SparkSession, name: str, batch: DataFrame) -> str:
    """Merge a batch of new price rows into the stored state ``name``; an empty batch changes nothing.

    Returns the new version table; the previous one is left in place for readers.
    """
    merged = merge_states(spark.table(name), batch_state(batch))
    return _publish(spark, name, merged)


def stored_summary(spark: SparkSession, name: str) -> DataFrame:
    return summary_from_state(spark.table(name))


def ticker_summary_incremental(spark: SparkSession, quotes: DataFrame, name: str, cutoff: str) -> DataFrame:
    """Summary of rows received before ``cutoff``, then the batch received at or after it merged in."""
    stamp = F.to_timestamp(F.lit(cutoff))
    first = create_state(spark, name, quotes.where(F.col("received_at") < stamp))
    merge_batch(spark, name, quotes.where(F.col("received_at") >= stamp))
    # The first version was made by this call and is no longer referenced.
    spark.sql(f"DROP TABLE IF EXISTS {first}")
    return stored_summary(spark, name)
