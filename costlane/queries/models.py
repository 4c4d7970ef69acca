"""Jobs that run the machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costlane.catalog.freight import GOODS
from costlane.models import anomalies, estimates, forecast, segments
from costlane.operators.allocation import allocate
from costlane.sources.tables import TableFolder

TRANSIT_CUTOFF = date(2025, 4, 1)


def impute_goods_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each good's amount, to impute the missing values that exclude goods from allocation."""
    return estimates.estimate_goods_amounts(TableFolder(spark, data_dir).read(GOODS))


def predict_transfer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each transfer's direct cost, to accrue unbilled transfers and identify anomalous invoices."""
    return estimates.estimate_transfer_costs(TableFolder(spark, data_dir))


def predict_transit_days(
    spark: SparkSession, data_dir: str, cutoff: date = TRANSIT_CUTOFF
) -> DataFrame:
    """Predict transit days for transfers dispatched on or after the cutoff, training on earlier transfers."""
    return estimates.estimate_transit_days(TableFolder(spark, data_dir), cutoff)


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by shipping volume and frequency."""
    return segments.client_segments(
        TableFolder(spark, data_dir).read(GOODS), segments=5
    )


def forecast_department_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's warehouse expenses for the next three months."""
    return forecast.forecast_expenses(
        forecast.monthly_activity(TableFolder(spark, data_dir)), months_ahead=3
    )


def detect_allocation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each good's allocated cost against the expected cost for similar goods, and flag outliers."""
    tables = TableFolder(spark, data_dir)
    return anomalies.score_allocations(allocate(tables).shares(), tables)
