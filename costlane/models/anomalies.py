"""Detect goods whose allocated cost is anomalous for their size, type and route."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, percentile_approx, struct

from costlane.catalog.freight import GOODS
from costlane.catalog.mart import EXPENSE_KINDS, ExpenseKind
from costlane.functions.money import total
from costlane.functions.months import month_label
from costlane.models.regression import LogLinearModel
from costlane.operators.bases import with_linked_goods
from costlane.operators.groups import union_all
from costlane.operators.transfers import get_latest_headers
from costlane.runtime import run_concurrently, spool
from costlane.sources.tables import TableReader

EXPECTED_COST_MODEL = LogLinearModel(
    "cost",
    sizes=("charge", "weight", "volume", "legs"),
    categories=(
        "goods_type_id",
        "route_id",
        "type_transfer",
        "department_id",
        "department_month",
    ),
    per="charge",
)

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the robust standard deviation, because some costs track the good's charge almost exactly.
MIN_DEVIATION = 0.1


def score_allocations(
    mart: DataFrame, tables: TableReader, threshold: float = 3.5
) -> DataFrame:
    """Return each good's cost by expense kind, month and department, with its ``usual_cost`` and ``anomaly_score``.

    The score is a robust z-score of the log-scale residual between actual and expected cost, computed per expense
    kind. ``is_anomaly`` flags scores whose absolute value exceeds ``threshold``, and ``excess_cost`` is the actual
    cost minus the expected cost.
    """
    group_cols = ["type_expense", "month", "department_id", "goods_id"]
    costs = (
        mart.withColumn("month", month_label("date"))
        .groupBy(*group_cols)
        .agg(total("amount").alias("cost"))
    )
    features = spool(costs.join(_build_goods_features(tables), "goods_id"))
    features = features.withColumn("department_month", struct("department_id", "month"))

    def score_expense_kind(kind: ExpenseKind) -> DataFrame:
        kind_features = features.filter(col("type_expense") == kind.label)
        # asinh behaves like log for typical costs, but is also defined for zero and for refunds.
        residual = asinh(col("cost").cast("double") * 100) - asinh(
            col("prediction") * 100
        )
        predictions = EXPECTED_COST_MODEL.fit(kind_features)(kind_features)
        q1, median, q3 = predictions.agg(
            percentile_approx(residual, [0.25, 0.5, 0.75])
        ).first()[0] or (0, 0, 0)
        robust_stddev = max((q3 - q1) / NORMAL_IQR, MIN_DEVIATION)
        return predictions.select(
            *group_cols,
            "cost",
            F.round("prediction", 2).alias("usual_cost"),
            F.round(col("cost") - col("prediction"), 2).alias("excess_cost"),
            F.round((residual - median) / robust_stddev, 2).alias("anomaly_score"),
        )

    scored = union_all(
        run_concurrently(
            tables.spark, [partial(score_expense_kind, kind) for kind in EXPENSE_KINDS]
        )
    )
    return scored.withColumn("is_anomaly", F.abs("anomaly_score") > threshold)


def _build_goods_features(tables: TableReader) -> DataFrame:
    """Return each good's size, type and number of ``legs``, with the route and transfer type of its first leg."""
    journeys = (
        with_linked_goods(
            get_latest_headers(tables, "route_id", "type_transfer"), tables
        )
        .groupBy("goods_id")
        .agg(
            count("*").alias("legs"),
            F.min(struct("date", "route_id", "type_transfer")).alias("first"),
        )
        .select("goods_id", "legs", "first.route_id", "first.type_transfer")
    )
    return (
        tables.read(GOODS)
        .select(
            col("id").alias("goods_id"),
            col("amount").alias("charge"),
            "weight",
            "volume",
            "goods_type_id",
        )
        .join(journeys, "goods_id", "left")
    )
