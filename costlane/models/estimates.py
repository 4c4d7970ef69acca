"""Predict missing or future values: goods amounts, transfer costs and transit times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    struct,
    trim,
    when,
)

from costlane.catalog.freight import LOCATIONS, WAREHOUSES
from costlane.functions.months import SECONDS_PER_DAY, seconds_between
from costlane.functions.values import positive_or_null
from costlane.models.regression import LogLinearModel
from costlane.operators.transfers import (
    sum_direct_costs,
    get_latest_headers,
    aggregate_cargo,
    compute_transit_times,
)
from costlane.runtime import materialize
from costlane.sources.tables import TableReader

CUBIC_CENTIMETRES_PER_M3 = 1_000_000
KILOGRAMS_PER_TON = 1_000

_ROUTE_FEATURES = (
    "type_transfer",
    "route_id",
    "out_warehouse_id",
    "in_warehouse_id",
    "corridor",
)

AMOUNT_MODEL = LogLinearModel(
    "amount",
    ("by_weight", "is_mail", "is_return"),
    ("tariff_charge",),
    per="tariff_charge",
)
COST_MODEL = LogLinearModel(
    "actual_cost",
    _ROUTE_FEATURES,
    ("kilograms", "cubic_metres", "parcels", "charge"),
    per="kilograms",
)
TRANSIT_MODEL = LogLinearModel("actual_days", _ROUTE_FEATURES)


def estimate_goods_amounts(goods: DataFrame) -> DataFrame:
    """Return out-of-fold predictions of each good's amount, based on its size and tariff."""
    features = goods.select(
        col("id").alias("goods_id"),
        "amount",
        _tariff_charge().alias("tariff_charge"),
        *AMOUNT_MODEL.categories,
    )
    predictions = AMOUNT_MODEL.predict_held_out(features, "goods_id")
    return predictions.select(
        "goods_id", "amount", col("prediction").alias("predicted_amount")
    )


def estimate_transfer_costs(tables: TableReader) -> DataFrame:
    """Return out-of-fold predictions of each transfer's direct cost, based on its cargo and route."""
    features = (
        _get_transfer_routes(tables)
        .join(aggregate_cargo(tables), "transfer_id", "left")
        .join(
            sum_direct_costs(tables).withColumnRenamed("direct_cost", "actual_cost"),
            "transfer_id",
            "left",
        )
    )
    predictions = COST_MODEL.predict_held_out(features, "transfer_id")
    return predictions.select(
        "transfer_id", "actual_cost", col("prediction").alias("predicted_cost")
    )


def estimate_transit_days(tables: TableReader, cutoff: date) -> DataFrame:
    """Predict transit days for transfers dispatched on or after ``cutoff``, training on those that arrived before it."""
    transit_times = compute_transit_times(
        tables.read(LOCATIONS).withColumnRenamed("registrar_id", "transfer_id"),
        ["transfer_id"],
    )
    days = (
        seconds_between(col("dispatched_at"), col("arrived_at")).cast("double")
        / SECONDS_PER_DAY
    )
    features = materialize(
        _get_transfer_routes(tables)
        .join(transit_times, "transfer_id")
        .withColumn("actual_days", days)
    )
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    predict = TRANSIT_MODEL.fit(features.filter(col("arrived_at") < cutoff_ts))
    return predict(features.filter(col("dispatched_at") >= cutoff_ts)).select(
        "transfer_id",
        "dispatched_at",
        "actual_days",
        col("prediction").alias("predicted_days"),
    )


def _tariff_charge() -> Column:
    """Multiply weight or volume by the tariff, using whichever of the redundant columns are populated."""
    box_volume = (
        positive_or_null("length")
        * positive_or_null("width")
        * positive_or_null("height")
        / CUBIC_CENTIMETRES_PER_M3
    )
    volume = coalesce(positive_or_null("volume"), box_volume)
    weight = positive_or_null("weight")
    price = positive_or_null("price")
    price_per_kg = positive_or_null("price_per_ton") / KILOGRAMS_PER_TON
    price_per_m3 = positive_or_null("price_per_m3")
    return coalesce(
        when(col("by_weight"), weight * coalesce(price, price_per_kg)),
        when(~col("by_weight"), volume * coalesce(price, price_per_m3)),
        greatest(weight * price_per_kg, volume * price_per_m3),
    )


def _get_transfer_routes(tables: TableReader) -> DataFrame:
    """Return each transfer's latest header with its ``corridor``: transfer type, origin country and destination country."""
    headers = get_latest_headers(
        tables, "type_transfer", "route_id", "out_warehouse_id", "in_warehouse_id"
    )
    for direction in ("out", "in"):
        countries = (
            tables.read(WAREHOUSES)
            .select("id", "country_id")
            .toDF(f"{direction}_warehouse_id", f"{direction}_country_id")
        )
        headers = headers.join(countries, f"{direction}_warehouse_id", "left")
    return headers.withColumn("type_transfer", lower(trim("type_transfer"))).withColumn(
        "corridor", struct("type_transfer", "out_country_id", "in_country_id")
    )
