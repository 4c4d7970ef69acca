"""Streaming jobs for location scans. Scans may arrive out of order, and late data is never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, struct, when
from pyspark.sql.streaming import DataStreamWriter

from costlane.catalog.freight import ARRIVED, DISPATCHED
from costlane.catalog.specs import Table
from costlane.functions.months import month_label, month_label_sql, seconds_between
from costlane.runtime import materialize_lookup
from costlane.sources.store import Partition, Store
from costlane.streaming.runner import for_each_update

_TRANSIT_KEYS = ("registrar_id", "goods_id")

POSITIONS = Table(
    "goods_positions",
    {
        "goods_id": "string",
        "date": "timestamp_ntz",
        "registrar_id": "string",
        "warehouse_id": "string",
        "goods_status": "int",
        "first_date": "timestamp_ntz",
        "scan_count": "bigint",
    },
    {"first_month": month_label_sql("first_date")},
)

TRANSITS = Table(
    "goods_transits",
    {
        "registrar_id": "string",
        "goods_id": "string",
        "dispatched_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        "transit_seconds": "bigint",
    },
    {"month": month_label_sql("dispatched_at")},
)


def keep_positions(store: Store, scans: DataFrame) -> DataStreamWriter:
    """Maintain the latest scan, first scan date and scan count per ``goods_id``. State is one small row per key."""
    latest_scan = F.max(
        struct("date", "registrar_id", "registrar_type", "warehouse_id", "goods_status")
    )
    positions_df = scans.groupBy("goods_id").agg(
        latest_scan.alias("latest"),
        F.min("date").alias("first_date"),
        count("*").alias("scan_count"),
        collect_set(month_label("date")).alias("months"),
    )
    upsert = partial(_upsert, store, POSITIONS, ["goods_id"])
    return for_each_update(
        store, positions_df.select("*", "latest.*"), "positions", upsert
    )


def match_arrivals(store: Store, scans: DataFrame) -> DataStreamWriter:
    """Maintain the earliest dispatch and the first arrival at or after it, per transfer and ``goods_id``.

    A late dispatch event with an earlier timestamp can match any past arrival, so the state retains all
    arrival times for each transit.
    """
    dispatch_time, arrival_time = (
        when(col("goods_status") == status, col("date"))
        for status in (DISPATCHED, ARRIVED)
    )
    transits_df = (
        scans.filter(col("goods_status").isin(DISPATCHED, ARRIVED))
        .groupBy(*_TRANSIT_KEYS)
        .agg(
            F.min(dispatch_time).alias("dispatched_at"),
            collect_set(arrival_time).alias("arrivals"),
            collect_set(when(dispatch_time.isNotNull(), month_label("date"))).alias(
                "months"
            ),
        )
        .filter(col("dispatched_at").isNotNull())
        .withColumn(
            "arrived_at",
            array_min(F.filter("arrivals", lambda date: date >= col("dispatched_at"))),
        )
        .withColumn(
            "transit_seconds",
            seconds_between(col("dispatched_at"), col("arrived_at")).cast("bigint"),
        )
    )
    return for_each_update(
        store, transits_df, "arrivals", partial(_upsert, store, TRANSITS, _TRANSIT_KEYS)
    )


def _upsert(
    store: Store,
    table: Table,
    key: Sequence[str],
    updated: DataFrame,
    months: set[Partition],
) -> None:
    store.merge(
        table, updated, [materialize_lookup(updated.select(*key))], within=months
    )
