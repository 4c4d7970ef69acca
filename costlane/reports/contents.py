"""Reports on the contents of stored tables and the impact of deletions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from costlane.catalog.freight import DELETION_QUEUE
from costlane.catalog.specs import Catalog, Source
from costlane.functions.money import MONEY, total
from costlane.functions.months import month_label, month_number, utc_day
from costlane.operators.groups import union_all
from costlane.operators.tombstones import is_declared_source
from costlane.sources.tables import TableReader


def union_tables(
    tables: TableReader, sources: Iterable[Source], **column_types: str
) -> DataFrame:
    """Union several tables, selecting ``table_name``, ``scope_id`` and the given typed columns.

    A column is null for any table that lacks it or declares it with a different type.
    """

    def select_columns(source: Source) -> DataFrame:
        declared_types = source.table.columns
        return tables.read(source).selectExpr(
            f"'{source.table_name}' as table_name",
            f"`{source.owner}` as scope_id",
            *(
                (
                    f"`{name}`"
                    if declared_types.get(name) == spark_type
                    else f"cast(null as {spark_type}) as `{name}`"
                )
                for name, spark_type in column_types.items()
            ),
        )

    return union_all(map(select_columns, sources))


def scope_summary(tables: TableReader, sources: Iterable[Source]) -> DataFrame:
    """Return row count, total amount, and latest business date and load time per table and scope (first column)."""
    return (
        union_tables(
            tables, sources, amount=MONEY, date="timestamp_ntz", created_at="timestamp"
        )
        .groupBy("table_name", "scope_id")
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("amount"),
            F.max("date").alias("last_date"),
            F.max("created_at").alias("created_at"),
        )
    )


def month_summary(tables: TableReader, sources: Iterable[Source]) -> DataFrame:
    """Return row count, date range and total amount per month for each month-partitioned table."""

    def summarize_source(source: Source) -> DataFrame:
        amount = (
            col("amount") if "amount" in source.table.columns else lit(None).cast(MONEY)
        )
        return (
            tables.read(source)
            .groupBy(lit(source.table_name).alias("table_name"), "month")
            .agg(
                count("*").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                total(amount).alias("amount"),
            )
        )

    return union_all(map(summarize_source, sources))


def posting_delays(tables: TableReader, sources: Iterable[Source]) -> DataFrame:
    """Return row count, document count and total amount by table, month and load delay in months (UTC)."""
    months_late = month_number(utc_day("created_at")) - month_number("date")
    return (
        union_tables(
            tables, sources, amount=MONEY, date="timestamp_ntz", created_at="timestamp"
        )
        .groupBy(
            "table_name",
            month_label("date").alias("month"),
            months_late.alias("months_late"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("scope_id").alias("scope_count"),
            total("amount").alias("amount"),
        )
    )


def count_deleted_rows(
    before: TableReader, after: TableReader, sources: Iterable[Source]
) -> DataFrame:
    """Count deleted and remaining rows for each table and scope (first column) whose row count decreased."""
    sources = list(sources)
    combined_df = (
        union_tables(before, sources)
        .withColumn("stays", lit(False))
        .unionByName(union_tables(after, sources).withColumn("stays", lit(True)))
    )
    remaining_count = count_if("stays")
    return (
        combined_df.groupBy("table_name", "scope_id")
        .agg(
            (count_if(~col("stays")) - remaining_count).alias("rows_deleted"),
            remaining_count.alias("rows_left"),
        )
        .filter(col("rows_deleted") > 0)
    )


def tombstone_preview(tables: TableReader, catalog: Catalog) -> DataFrame:
    """Count the rows that each queued tombstone would delete directly and by cascade if applied in isolation."""
    queue_df = tables.read(DELETION_QUEUE).select(*DELETION_QUEUE.key)

    def find_matching_rows(
        source: Source, column: str, source_names: set[str]
    ) -> DataFrame:
        tombstones_df = queue_df.filter(
            col("name_metadata").isin(*sorted(source_names))
        )
        is_direct_delete = (col("name_metadata") == source.source_name) & lit(
            column == source.owner
        )
        object_ids_df = tables.read(source).select(col(column).alias("object_id"))
        return object_ids_df.join(tombstones_df, "object_id").withColumn(
            "is_own", is_direct_delete
        )

    matched_dfs = [
        find_matching_rows(source, column, source_names)
        for source in catalog
        if source in tables
        for column, source_names in catalog.deleted_by(source).items()
    ]
    direct_count = count_if("is_own")
    cascade_count = count_if(~col("is_own"))
    outcome = (
        when(~is_declared_source(catalog), "stays_queued")
        .when(direct_count + cascade_count == 0, "no_match")
        .otherwise("deletes")
    )
    return (
        union_all(
            [queue_df.withColumn("is_own", lit(None).cast("boolean")), *matched_dfs]
        )
        .groupBy(*DELETION_QUEUE.key)
        .agg(
            outcome.alias("outcome"),
            direct_count.alias("own_rows"),
            cascade_count.alias("child_rows"),
        )
    )
