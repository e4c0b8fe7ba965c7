"""Analytics over the reports: approximate counts and quantiles, pair families, clusters, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import sector_present, usable
from bourse.operators.components import connected_components, with_component_size
from bourse.operators.joins import lookup_join
from bourse.plans import pairs, sector_report


def approx_tickers_per_year(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year: estimated distinct tickers (HyperLogLog++, relative error ``rsd``) and exact rows."""
    rows = prices.where(usable("ticker", "date", "close", doubles=("close",)))
    return rows.groupBy(F.year("date").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("ticker_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("rows_exact"))


def approx_change_quantiles(monthly: DataFrame, listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector: value count, approximate median and 90th percentile of monthly changes.

    ``percentile_approx`` returns members of the set whose rank error is at most
    ``n / accuracy``; each sector's sketch is built with partial aggregation.
    """
    values = lookup_join(monthly.where(F.col("pct_change").isNotNull()),
                         sector_report.sector_lookup(listings), "ticker")
    q = F.percentile_approx("pct_change", [0.5, 0.9], accuracy)
    return values.groupBy("sector").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "sector", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def pair_components(similar: DataFrame) -> DataFrame:
    """Families of tickers linked by chains of similar pairs; the family is named by its least ticker."""
    comps = with_component_size(connected_components(similar, "ticker_1", "ticker_2"))
    return comps.select(F.col("node").alias("ticker"), "component",
                        F.col("component_size").cast("bigint").alias("component_size"))


def full_year_profiles(monthly: DataFrame) -> DataFrame:
    """Tickers with 12 non-NULL monthly changes, as ``ticker, values`` (array of 12 doubles)."""
    prof = pairs.monthly_profiles(monthly).where("full_year")
    return prof.select("ticker", F.transform("months", lambda m: m["pct_change"]).alias("values"))


def profile_clusters(monthly: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """K-means over 12-month change profiles: ``ticker, cluster, distance`` to the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = full_year_profiles(monthly).withColumn("features", array_to_vector("values"))
    n = data.count()
    if n == 0:
        return data.select("ticker", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(data)
    # k centres of 12 values each: a small, bounded literal.
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(data)
    centre = F.element_at(centers, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("values", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("ticker", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


FEATURES = ["log_price", "price_spread", "log_volume", "zero_volume_share", "range_share", "history_rows",
            "monthly_mean", "monthly_std", "monthly_abs"]


def ticker_features(prices: DataFrame, monthly_all: DataFrame) -> DataFrame:
    """Per-ticker price-behaviour features, all from partial aggregations (no per-ticker sorts)."""
    rows = prices.where(usable("ticker", "date", "close", doubles=("close",)) & (F.col("close") > 0))
    daily = rows.groupBy("ticker").agg(
        F.avg(F.log("close")).alias("log_price"),
        F.coalesce(F.stddev(F.log("close")), F.lit(0.0)).alias("price_spread"),
        F.avg(F.log1p(F.greatest(F.col("volume"), F.lit(0)))).alias("log_volume"),
        F.avg((F.col("volume") == 0).cast("double")).alias("zero_volume_share"),
        F.avg(F.when(usable("low", "high", doubles=("low", "high")),
                     (F.col("high") - F.col("low")) / F.col("close"))).alias("range_share"),
        F.log1p(F.count(F.lit(1))).alias("history_rows"))
    monthly = monthly_all.where(F.col("pct_change").isNotNull()).groupBy("ticker").agg(
        F.avg("pct_change").alias("monthly_mean"),
        F.coalesce(F.stddev("pct_change"), F.lit(0.0)).alias("monthly_std"),
        F.avg(F.abs("pct_change")).alias("monthly_abs"))
    feats = daily.join(monthly, "ticker", "left")
    return feats.select("ticker", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES])


def fit_sector_model(labelled: DataFrame, seed: int = 42, trees: int = 60):
    """Random forest from ``FEATURES`` to ``sector`` over labelled tickers."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCol="sector", outputCol="label").fit(labelled)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, labelCol="label",
                               featuresCol="features"),
        IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels),
    ])
    return pipeline.fit(labelled)


def sector_imputation(prices: DataFrame, listings: DataFrame, seed: int = 42) -> DataFrame:
    """Predict a sector for listed tickers whose sector is missing, from their price behaviour.

    Trained on listed tickers with a present sector; returns, for each listed
    ticker without one (and with prices), ``predicted_sector`` and the model's
    ``confidence`` in it.
    """
    feats = ticker_features(prices, pairs.monthly_change_all_years(prices))
    listed = listings.select("ticker", "sector")
    labelled = feats.join(listed.where(sector_present("sector")), "ticker")
    missing = feats.join(listed.where(~sector_present("sector")).select("ticker"), "ticker")
    if labelled.select("sector").distinct().count() < 2:
        return missing.select("ticker", F.lit(None).cast("string").alias("predicted_sector"),
                              F.lit(None).cast("double").alias("confidence"))
    from pyspark.ml.functions import vector_to_array
    model = fit_sector_model(labelled, seed)
    scored = model.transform(missing)
    return scored.select("ticker", "predicted_sector",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


# Reference SQL (DuckDB dialect): components by recursive reachability over the pair edges.
PAIR_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS ({pairs.SIMILAR_PAIRS_SQL}),
e AS (SELECT ticker_1 AS a, ticker_2 AS b FROM p UNION SELECT ticker_2 AS a, ticker_1 AS b FROM p),
r(node, comp) AS (SELECT a, a FROM e UNION SELECT e.b, r.comp FROM r JOIN e ON r.node = e.a),
c AS (SELECT node, min(comp) AS comp FROM r GROUP BY node)
SELECT node AS ticker, comp AS component, CAST(count(*) OVER (PARTITION BY comp) AS BIGINT) AS component_size
FROM c
"""


def evaluate_sector_model(prices: DataFrame, listings: DataFrame, test_fraction: float = 0.25,
                          seed: int = 42) -> dict:
    """Held-out accuracy of the sector model against always guessing the most common sector.

    Listed tickers with a present sector are split at random; the model is
    trained on one part and scored on the other.
    """
    feats = ticker_features(prices, pairs.monthly_change_all_years(prices))
    labelled = feats.join(listings.where(sector_present("sector")).select("ticker", "sector"), "ticker")
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    n_test = test.count()
    if n_test == 0 or train.select("sector").distinct().count() < 2:
        return {"test_rows": n_test, "accuracy": None, "majority_accuracy": None}
    scored = fit_sector_model(train, seed).transform(test)
    hits = scored.where(F.col("predicted_sector") == F.col("sector")).count()
    top = train.groupBy("sector").count().orderBy(F.desc("count"), "sector").first()["sector"]
    majority = test.where(F.col("sector") == top).count()
    return {"test_rows": n_test, "accuracy": hits / n_test, "majority_accuracy": majority / n_test}
