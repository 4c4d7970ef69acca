"""Allocation bases: the goods that each kind of expense is allocated to, and their weights.

A basis has one row per pool, department and good, with ``copies`` holding the number of times that the good is
counted. Bases contain no expense data, so the large joins run once, before the fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from costlane.catalog.freight import (
    COUNTRIES,
    DEPARTMENTS,
    DISPATCHED,
    GOODS,
    LOCATIONS,
    TRANSFER_LINKS,
    TRANSFERS,
    WAREHOUSES,
)
from costlane.functions.money import PLACES, round_money
from costlane.functions.months import filter_by_months
from costlane.operators.groups import aggregate_by_key
from costlane.sources.tables import TableReader

# Source system values for the "loading onto a truck" transfer type and the origin country of exports.
TRUCK_LOADING = "Погрузка в машину"
ORIGIN_COUNTRY = "КИТАЙ"

IMPLAUSIBLE_KILOGRAMS = 1e12

Months = Collection[str] | None


def by_value() -> Column:
    """Use the amount charged to the client as a good's allocation weight."""
    return col("amount")


def by_kilograms() -> Column:
    """Use physical weight as a good's allocation weight. Negative, NaN or implausible values become null."""
    kilograms = col("weight")
    return when(
        (kilograms >= 0) & (kilograms < IMPLAUSIBLE_KILOGRAMS),
        round_money(kilograms, PLACES),
    )


@dataclass(frozen=True)
class Policy:
    """Configuration for an allocation.

    Attributes:
        weight: builds the weight expression from the goods table's columns. Goods with a null weight are excluded.
        strictly_proportional: compute a separate weight total for each expense. By default a registrar's expenses
            in a month share one total, so they are under-allocated and the remainder is distributed equally.
        precision: number of decimal places in a share.
        export_type: the transfer type that can qualify as an export.
        origin_country: the name of the country that exports originate from.
        dispatched_status: the location status that indicates a dispatch.
    """

    weight: Callable[[], Column] = by_value
    strictly_proportional: bool = False
    precision: int = 2
    export_type: str = TRUCK_LOADING
    origin_country: str = ORIGIN_COUNTRY
    dispatched_status: int = DISPATCHED


DEFAULT_POLICY = Policy()


def with_weights(
    basis_df: DataFrame, tables: TableReader, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep the rows of known goods that have a ``weight``, and add it. Zero and negative weights stay."""
    weights_df = tables.read(GOODS).select(
        col("id").alias("goods_id"), policy.weight().alias("weight")
    )
    return basis_df.join(weights_df.filter("weight is not null"), "goods_id")


def transfer_departures(tables: TableReader) -> DataFrame:
    """Return ``transfer_id``, ``transfer_date`` and ``department_id`` for headers with a known outbound warehouse."""
    warehouses_df = tables.read(WAREHOUSES).selectExpr(
        "id as out_warehouse_id", "department_id"
    )
    return (
        tables.read(TRANSFERS)
        .join(warehouses_df, "out_warehouse_id")
        .selectExpr("id as transfer_id", "date as transfer_date", "department_id")
    )


def with_linked_goods(transfers_df: DataFrame, tables: TableReader) -> DataFrame:
    """Join to the transfer links on ``transfer_id``, repeating each row for every linked ``goods_id``."""
    return (
        tables.read(TRANSFER_LINKS)
        .select("transfer_id", "goods_id")
        .join(transfers_df, "transfer_id")
    )


def carried_goods(
    tables: TableReader, documents_df: DataFrame | None = None
) -> DataFrame:
    """Return the basis for direct expenses: the goods on each transfer, pooled by ``goods_doc_id``.

    A good is counted once per transfer header row, regardless of date. If ``documents_df`` is given, only
    the transfers in its ``goods_doc_id`` column are processed.
    """
    departures_df = transfer_departures(tables)
    if documents_df is not None:
        transfer_ids_df = documents_df.selectExpr(
            "goods_doc_id as transfer_id"
        ).distinct()
        departures_df = departures_df.join(transfer_ids_df, "transfer_id", "left_semi")
    header_counts_df = aggregate_by_key(
        departures_df, ["transfer_id", "department_id"], copies=count("*")
    )
    return with_linked_goods(header_counts_df, tables).withColumnRenamed(
        "transfer_id", "goods_doc_id"
    )


def dispatched_goods(
    tables: TableReader, months: Months = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the basis for warehouse expenses: dispatched goods, pooled by ``month`` and ``department_id``.

    The sender's department must exist in the departments table. A scan is counted once per transfer header row.
    """
    departments_df = tables.read(DEPARTMENTS).selectExpr("id as department_id")
    senders_df = (
        tables.read(WAREHOUSES)
        .selectExpr("id as sender_warehouse_id", "department_id")
        .join(departments_df, "department_id", "left_semi")
    )
    transfer_ids_df = tables.read(TRANSFERS).selectExpr("id as registrar_id")
    return (
        filter_by_months(tables.read(LOCATIONS), months)
        .filter(col("goods_status") == policy.dispatched_status)
        .join(senders_df, "sender_warehouse_id")
        .join(
            aggregate_by_key(transfer_ids_df, ["registrar_id"], headers=count("*")),
            "registrar_id",
        )
        .groupBy("month", "department_id", "goods_id")
        .agg(F.sum("headers").alias("copies"))
    )


def export_transfers(
    tables: TableReader, months: Months = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``transfer_id``, ``month`` and ``department_id`` for export transfers leaving the origin country."""
    countries_df = tables.read(COUNTRIES).selectExpr(
        "id as country_id", "name as country"
    )
    warehouses_df = tables.read(WAREHOUSES).join(countries_df, "country_id")
    is_origin = col("country") == policy.origin_country
    origins_df = warehouses_df.filter(is_origin).selectExpr(
        "id as out_warehouse_id", "department_id"
    )
    destinations_df = warehouses_df.filter(~is_origin).selectExpr(
        "id as in_warehouse_id"
    )
    return (
        filter_by_months(tables.read(TRANSFERS), months)
        .filter(col("type_transfer") == policy.export_type)
        .join(origins_df, "out_warehouse_id")
        .join(destinations_df, "in_warehouse_id", "left_semi")
        .selectExpr("id as transfer_id", "month", "department_id")
    )


def exported_goods(
    tables: TableReader, months: Months = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the basis for general expenses: goods loaded for export, pooled by ``month``."""
    header_counts_df = aggregate_by_key(
        export_transfers(tables, months, policy),
        ["transfer_id", "month", "department_id"],
        headers=count("*"),
    )
    return (
        with_linked_goods(header_counts_df, tables)
        .groupBy("month", "department_id", "goods_id")
        .agg(F.sum("headers").alias("copies"))
    )
