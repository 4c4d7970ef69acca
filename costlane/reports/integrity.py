"""Integrity checks for errors in stored data that key constraints do not prevent and that distort allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from costlane.catalog.freight import (
    COUNTRIES,
    DEPARTMENTS,
    DIRECT_EXPENSES,
    DISPATCHED,
    GOODS,
    LOCATIONS,
    TRANSFER_LINKS,
    TRANSFERS,
    WAREHOUSE_EXPENSES,
    WAREHOUSES,
)
from costlane.catalog.specs import Source
from costlane.functions.months import SECONDS_PER_DAY, seconds_between
from costlane.operators.groups import running_max, union_all, with_preceding_aggregates
from costlane.sources.tables import TableReader

# Join keys used by allocations, as (source table, foreign key column, referenced table).
FOREIGN_KEYS = (
    (TRANSFER_LINKS, "transfer_id", TRANSFERS),
    (DIRECT_EXPENSES, "goods_doc_id", TRANSFERS),
    (TRANSFER_LINKS, "goods_id", GOODS),
    (LOCATIONS, "goods_id", GOODS),
    (TRANSFERS, "out_warehouse_id", WAREHOUSES),
    (TRANSFERS, "in_warehouse_id", WAREHOUSES),
    (LOCATIONS, "warehouse_id", WAREHOUSES),
    (LOCATIONS, "sender_warehouse_id", WAREHOUSES),
    (WAREHOUSES, "department_id", DEPARTMENTS),
    (DIRECT_EXPENSES, "department_id", DEPARTMENTS),
    (WAREHOUSE_EXPENSES, "department_id", DEPARTMENTS),
    (WAREHOUSES, "country_id", COUNTRIES),
)


def find_orphaned_keys(tables: TableReader) -> DataFrame:
    """Return foreign key values missing from their referenced table, with a row count for each."""

    def find_orphans(source: Source, column: str, target: Source) -> DataFrame:
        return (
            tables.read(source)
            .filter(col(column).isNotNull())
            .groupBy(col(column).alias("id"))
            .agg(count("*").alias("row_count"))
            .join(tables.read(target), "id", "left_anti")
            .select(
                lit(source.table_name).alias("table_name"),
                lit(column).alias("column_name"),
                col("id").alias("missing_id"),
                "row_count",
            )
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_dispatch_mismatches(tables: TableReader) -> DataFrame:
    """Find goods on known transfers that lack a link or do not have exactly one dispatch scan."""
    links = tables.read(TRANSFER_LINKS).select(
        "transfer_id", "goods_id", lit(True).alias("is_link")
    )
    scans = (
        tables.read(LOCATIONS)
        .filter(col("goods_status") == DISPATCHED)
        .select(
            col("registrar_id").alias("transfer_id"),
            "goods_id",
            lit(False).alias("is_link"),
        )
    )
    dispatch_count = count_if(~col("is_link"))
    issue = (
        when(~bool_or("is_link"), "not_linked")
        .when(dispatch_count == 0, "not_dispatched")
        .when(dispatch_count > 1, "dispatched_again")
    )
    return (
        links.unionByName(scans)
        .groupBy("transfer_id", "goods_id")
        .agg(issue.alias("issue"), dispatch_count.alias("dispatches"))
        .filter(col("issue").isNotNull())
        .join(
            tables.read(TRANSFERS).select(col("id").alias("transfer_id")),
            "transfer_id",
            "left_semi",
        )
    )


def find_duplicate_postings(
    direct_expenses: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find direct expenses posted at most ``within_days`` after one with the same document, category and amount."""
    order_cols = ["date", "registrar_id", "registrar_type"]
    postings = with_preceding_aggregates(
        direct_expenses.filter(col("amount") != 0).select(
            *DIRECT_EXPENSES.key, "amount"
        ),
        ["goods_doc_id", "cost_category_id", "amount"],
        order_cols,
        earlier=running_max(struct(*order_cols)),
    )
    is_within_window = (
        seconds_between(col("earlier.date"), col("date"))
        <= within_days * SECONDS_PER_DAY
    )
    return postings.filter(is_within_window).select(
        *DIRECT_EXPENSES.key,
        "amount",
        col("earlier.registrar_id").alias("earlier_registrar_id"),
        col("earlier.date").alias("earlier_date"),
    )
