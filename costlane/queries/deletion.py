"""Queries that apply the tombstones in the deletion queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costlane.catalog.freight import (
    DIRECT_EXPENSES,
    FREIGHT_CATALOG,
    GOODS,
    LOCATIONS,
    DELETION_QUEUE,
    RECEIPTS,
    TRANSFER_LINKS,
    TRANSFERS,
)
from costlane.catalog.specs import Cascade, Catalog
from costlane.plans.delete import apply_deletion_queue
from costlane.queries.inputs import create_working_copy
from costlane.reports import contents
from costlane.sources.tables import TableFolder

# Deleting goods cascades to their transfer links and location scans.
GOODS_CASCADES = (
    Cascade(GOODS.source_name, TRANSFER_LINKS.table_name, "goods_id"),
    Cascade(GOODS.source_name, LOCATIONS.table_name, "goods_id"),
)

# Deleting an additional cost bill cascades to the expenses it posted.
BILL_CASCADE = Cascade(
    FREIGHT_CATALOG["doc_additional_transfer_costs"].source_name,
    DIRECT_EXPENSES.table_name,
    "registrar_id",
)

# Deletes cascade recursively from a transfer to the transfers based on it, and from a receipt to its goods.
DEPENDENT_OBJECTS = (
    Cascade(TRANSFERS.source_name, TRANSFERS.table_name, "document_id"),
    Cascade(RECEIPTS.source_name, GOODS.table_name, "receipt_id"),
)


def apply_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the queued objects, including child rows of transfers and receipts, and return deleted row counts."""
    return _delete_and_summarise(TableFolder(spark, data_dir), FREIGHT_CATALOG)


def custom_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the queued objects using extra cascade rules for goods and additional cost bills."""
    return _delete_and_summarise(
        TableFolder(spark, data_dir),
        FREIGHT_CATALOG.with_cascades(*GOODS_CASCADES, BILL_CASCADE),
    )


def cascade_delete_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the queued objects and all their transitive dependents."""
    return _delete_and_summarise(
        TableFolder(spark, data_dir),
        FREIGHT_CATALOG.with_cascades(*GOODS_CASCADES),
        DEPENDENT_OBJECTS,
    )


def tombstone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each queued tombstone would delete, and which ones would stay in the queue."""
    return contents.tombstone_preview(TableFolder(spark, data_dir), FREIGHT_CATALOG)


def _delete_and_summarise(
    tables: TableFolder, catalog: Catalog, transitive_cascades: Sequence[Cascade] = ()
) -> DataFrame:
    store = create_working_copy(tables)
    changed_sources = apply_deletion_queue(store, catalog, transitive_cascades)
    return contents.count_deleted_rows(
        tables, store, changed_sources or [DELETION_QUEUE]
    )
