"""Segment clients by shipping volume and frequency."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from costlane.functions.money import sum_or_zero
from costlane.runtime import materialize, run_concurrently

MEASURES = ("goods_count", "receipt_count", "charge")


def client_segments(
    goods: DataFrame, segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each client's goods count, receipt count, total charge and ``segment``, numbered by ascending client size.

    Clusters the three log-transformed, standardised measures with k-means, fitting ``num_runs`` models with
    different seeds and keeping the one with the lowest training cost.
    """
    clients = materialize(
        goods.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            count("*").alias("goods_count"),
            count_distinct("receipt_id").alias("receipt_count"),
            sum_or_zero(when(F.col("amount") > 0, F.col("amount"))).alias("charge"),
        )
    )
    if clients.isEmpty():
        return clients.withColumn("segment", lit(0))

    features = clients.withColumn(
        "features", array_to_vector(_standardise_features(clients))
    )
    fit_tasks = [
        partial(KMeans(k=segments, seed=seed, tol=1e-2).fit, features)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(goods.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = (array_position(lit(sorted_clusters), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features).select(
        *clients.columns, segment.alias("segment")
    )


def _standardise_features(clients: DataFrame) -> Column:
    log_cols = [log1p(F.col(name).cast("double")) for name in MEASURES]
    stats = clients.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return array(
        *(
            (col - mean) / stddev if has_variance else lit(0.0)
            for col, (mean, stddev, has_variance) in zip(log_cols, stats)
        )
    )
