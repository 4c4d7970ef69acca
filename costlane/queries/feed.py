"""Queries that inspect the package log without modifying any business table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from costlane.catalog.freight import FREIGHT_CATALOG, GOODS, DELETION_QUEUE
from costlane.catalog.specs import Table
from costlane.functions.months import format_timestamp
from costlane.operators.groups import get_latest_records
from costlane.operators.loading import changes_to, compute_net_changes
from costlane.operators.packages import (
    STATUS_OK,
    LOAD_ORDER,
    accepted_blocks,
    validate_for_sources,
    judge_packages,
    with_status_details,
)
from costlane.plans.job_status import last_successes, record_successes
from costlane.plans.load import PACKAGE_STATUS, apply_changes
from costlane.queries.inputs import create_empty_store
from costlane.queries.tables import EXPENSE_REGISTERS, MONTHLY_DOCUMENTS
from costlane.reports import feed
from costlane.reports.contents import union_tables
from costlane.runtime import spool
from costlane.sources.tables import TableFolder

BUSINESS_SOURCES = [source for source in FREIGHT_CATALOG if source != DELETION_QUEUE]

# Use a separate table from the load statuses, otherwise a load would treat these packages as already loaded.
PACKAGE_RESPONSES = replace(PACKAGE_STATUS, name="etl_package_answers")

ROW_QUARANTINE = Table(
    "etl_row_quarantine",
    {
        "package_id": "bigint",
        "block_pos": "int",
        "row_pos": "int",
        "column_name": "string",
        "table_name": "string",
        "fault": "string",
        "raw_value": "string",
        "raw_row": "string",
    },
)


def validate_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each package and return the status that a load would assign it."""
    validated_df = judge_packages(
        TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG
    )
    return validated_df.select(
        "package_id", "status", "blocks", "accepted_blocks", "accepted_rows"
    )


def package_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a response per package for upstream, with the source, block, row and columns of any load failure."""
    tables = TableFolder(spark, data_dir)
    store = create_empty_store(tables, output)
    store.write(
        PACKAGE_RESPONSES,
        with_status_details(judge_packages(tables.packages(), FREIGHT_CATALOG)),
    )
    item_count = when(col("status") == STATUS_OK, col("blocks")).alias("items")
    error_columns = ("block_pos", "source_name", "row_pos", "bad_columns", "detail")
    return store.read(PACKAGE_RESPONSES).select(
        "package_id", "status", item_count, *error_columns
    )


def route_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every block with its target table and whether it would be applied."""
    return feed.block_routes(TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG)


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and return every validation error, so upstream can fix them all at once."""
    tables = TableFolder(spark, data_dir)
    store = create_empty_store(tables, output)
    store.write(
        ROW_QUARANTINE, feed.find_validation_errors(tables.packages(), FREIGHT_CATALOG)
    )
    return store.read(ROW_QUARANTINE).drop("raw_row")


def repeated_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within a block, which make the block invalid."""
    return feed.find_duplicate_keys(
        TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG
    )


def parse_goods_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all received goods rows, including rejected ones, into typed columns for inspection and repair."""
    parsed_df = feed.parse_source_rows(TableFolder(spark, data_dir).packages(), GOODS)
    return parsed_df.withColumn("arrival_date", format_timestamp("arrival_date"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upstream source names and fields that are not declared in the catalog."""
    return feed.detect_schema_drift(
        TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG
    )


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each upstream field, and count the values that the load nulls or rounds."""
    return feed.profile_field_completeness(
        TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG
    )


def compact_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each object or document in the log, and report what each supersedes."""
    tables = TableFolder(spark, data_dir)
    staged_df = spool(judge_packages(tables.packages(), FREIGHT_CATALOG).drop("body"))
    apply_changes(
        create_empty_store(tables, output),
        compute_net_changes(staged_df, FREIGHT_CATALOG, BUSINESS_SOURCES),
        BUSINESS_SOURCES,
    )
    return feed.scope_versions(staged_df, BUSINESS_SOURCES)


def resend_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects last written by a resent package, and the corrections that it overwrote."""
    validated_df = judge_packages(
        TableFolder(spark, data_dir).packages(), FREIGHT_CATALOG
    )
    return feed.find_resend_overwrites(validated_df, BUSINESS_SOURCES)


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month partitions that a load must rewrite, including those that documents move out of."""
    tables = TableFolder(spark, data_dir)
    return feed.months_to_rewrite(
        changes_to(MONTHLY_DOCUMENTS, tables.packages()), tables, MONTHLY_DOCUMENTS
    )


def goods_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of each good's amount, which the load overwrites."""
    tables = TableFolder(spark, data_dir)
    return feed.amount_history(
        validate_for_sources([GOODS], tables.packages(), FREIGHT_CATALOG),
        tables.read(GOODS),
    )


def job_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's freshness: its latest accepted block's time, falling back to the register's load time."""
    tables = TableFolder(spark, data_dir)
    store = create_empty_store(tables)
    registers_df = union_tables(tables, EXPENSE_REGISTERS, created_at="timestamp")
    blocks_df = accepted_blocks(judge_packages(tables.packages(), FREIGHT_CATALOG))
    latest_blocks_df = get_latest_records(
        blocks_df.select("table_name", *LOAD_ORDER, "received_at"),
        ["table_name"],
        LOAD_ORDER,
    )
    for successes_df in (
        registers_df.groupBy("table_name").agg(F.max("created_at")),
        latest_blocks_df.drop(*LOAD_ORDER),
    ):
        record_successes(store, successes_df.toDF("job_name", "last_success_at"))
    return last_successes(store, [source.table_name for source in FREIGHT_CATALOG])
