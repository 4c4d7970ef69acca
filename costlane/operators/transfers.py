"""Transfer-level facts shared by several reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from costlane.catalog.freight import (
    ARRIVED,
    DIRECT_EXPENSES,
    DISPATCHED,
    GOODS,
    TRANSFER_LINKS,
    TRANSFERS,
)
from costlane.functions.money import total
from costlane.functions.values import positive_or_null
from costlane.operators.groups import get_latest_records, aggregate_by_key
from costlane.sources.tables import TableReader


def get_latest_headers(tables: TableReader, *columns: str) -> DataFrame:
    """Return the ``date`` and the given columns of the latest header row for each ``transfer_id``."""
    headers = tables.read(TRANSFERS).select(
        col("id").alias("transfer_id"), "date", *columns
    )
    return get_latest_records(headers, ["transfer_id"], ["date"])


def sum_direct_costs(tables: TableReader) -> DataFrame:
    """Return the total ``direct_cost`` for each ``transfer_id`` across all posting dates."""
    return (
        tables.read(DIRECT_EXPENSES)
        .groupBy(col("goods_doc_id").alias("transfer_id"))
        .agg(total("amount").alias("direct_cost"))
    )


def aggregate_cargo(tables: TableReader) -> DataFrame:
    """Aggregate known goods by ``transfer_id`` into ``parcels``, ``kilograms``, ``cubic_metres`` and ``charge``.

    Only finite, positive values are summed.
    """
    return (
        tables.read(TRANSFER_LINKS)
        .select("transfer_id", col("goods_id").alias("id"))
        .join(tables.read(GOODS), "id")
        .groupBy("transfer_id")
        .agg(
            count("*").alias("parcels"),
            F.sum(positive_or_null("weight")).alias("kilograms"),
            F.sum(positive_or_null("volume")).alias("cubic_metres"),
            F.sum(positive_or_null("amount")).alias("charge"),
        )
    )


def compute_transit_times(scans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest ``dispatched_at`` and the first ``arrived_at`` at or after it, per key with a dispatch scan."""
    status = col("goods_status")
    dispatches = aggregate_by_key(
        scans.filter(status == DISPATCHED), keys, dispatched_at=F.min("date")
    )
    arrival_time = when(
        (status == ARRIVED) & (col("date") >= col("dispatched_at")), col("date")
    )
    transit_scans = scans.filter(status.isin(DISPATCHED, ARRIVED)).join(
        dispatches, list(keys)
    )
    return aggregate_by_key(
        transit_scans, [*keys, "dispatched_at"], arrived_at=F.min(arrival_time)
    )
