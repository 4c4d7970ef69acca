"""Log-linear regression for positive, skewed targets such as costs and durations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from costlane.functions.values import positive_or_null
from costlane.operators.groups import union_all
from costlane.runtime import materialize, materialize_with_metrics, run_concurrently

# All categorical values are hashed into this many buckets, which bounds the size of the target encoding table.
CATEGORY_HASH_BUCKETS = 2**18

# Target encoding smoothing: a category value with this many rows is shrunk halfway to the global mean.
SMOOTHING_ROWS = 10

Predictor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LogLinearModel:
    """Models the log of a rate, so that effects are multiplicative and a single outlier cannot dominate.

    Attributes:
        target: the label column. Reversals and zeros are not representative and are excluded from training.
        categories: categorical features, target-encoded with rare values shrunk towards the mean.
        sizes: numeric features. Non-finite and non-positive values are treated as missing.
        per: the exposure column, to which the target is roughly proportional.
    """

    target: str
    categories: Sequence[str]
    sizes: Sequence[str] = ()
    per: str | None = None

    def fit(self, df: DataFrame) -> Predictor:
        """Fit the model in two passes and return a predictor that adds a finite ``prediction`` to every row."""
        log_exposure = _log_or_zero(self.per) if self.per else lit(0.0)
        train_df = df.withColumn("_value", positive_or_null(self.target)).filter(
            "_value is not null"
        )
        train_df = train_df.withColumn("_rate", log("_value") - log_exposure)
        bucket_stats, metrics = materialize_with_metrics(
            train_df.withColumn(
                "slot", explode(array(*map(_hash_bucket, self.categories)))
            )
            .groupBy("slot")
            .agg(
                *map(
                    expr,
                    (
                        "sum(_rate) as rates",
                        "count(*) as n",
                        "min(_value) as low",
                        "max(_value) as high",
                    ),
                )
            ),
            mean=expr("sum(rates) / sum(n)"),
            low=F.min("low"),
            high=F.max("high"),
        )
        if metrics.low == metrics.high:
            return lambda input_df: input_df.withColumn(
                "prediction", lit(metrics.low or 0.0)
            )

        encodings = bucket_stats.select(
            "slot",
            (col("rates") - col("n") * metrics.mean) / (col("n") + SMOOTHING_ROWS),
        )
        features = [
            *(zeroifnull(f"_level_{name}") for name in self.categories),
            *(_log_or_zero(name) for name in self.sizes),
            *(isnull(positive_or_null(name)).cast("double") for name in self.sizes),
        ]
        examples = self._with_levels(train_df, encodings).select(
            array_to_vector(array(*features)), "_rate"
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(
            examples.toDF("features", "label")
        )
        terms = (
            float(coefficient) * feature
            for coefficient, feature in zip(model.coefficients.toArray(), features)
        )
        estimate = exp(sum(terms, log_exposure + model.intercept))
        clipped_estimate = least(
            greatest(estimate, lit(metrics.low)), lit(metrics.high)
        ).alias("prediction")
        return lambda input_df: self._with_levels(input_df, encodings).select(
            *input_df.columns, clipped_estimate
        )

    def predict_held_out(
        self, df: DataFrame, key: str, num_folds: int = 3
    ) -> DataFrame:
        """Add an out-of-fold ``prediction`` to every row, assigning folds by a hash of ``key``."""
        df = materialize(df)
        fold = pmod(xxhash64(key), num_folds)

        def predict_fold(fold_id: int) -> DataFrame:
            return self.fit(df.filter(fold != fold_id))(df.filter(fold == fold_id))

        return union_all(
            run_concurrently(
                df.sparkSession,
                [partial(predict_fold, fold_id) for fold_id in range(num_folds)],
            )
        )

    def _with_levels(self, df: DataFrame, encodings: DataFrame) -> DataFrame:
        for name in self.categories:
            category_encodings = broadcast(encodings.toDF("_slot", f"_level_{name}"))
            df = df.withColumn("_slot", _hash_bucket(name)).join(
                category_encodings, "_slot", "left"
            )
        return df


def _hash_bucket(category: str) -> Column:
    return expr(f"pmod(xxhash64('{category}', {category}), {CATEGORY_HASH_BUCKETS})")


def _log_or_zero(name: str) -> Column:
    return zeroifnull(log(positive_or_null(name)))
