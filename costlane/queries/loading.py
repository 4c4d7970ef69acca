"""Jobs that apply the package log to tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costlane.catalog.freight import (
    CATALOGUES,
    DIRECT_EXPENSES,
    FREIGHT_CATALOG,
    GOODS,
    LOCATIONS,
    PAYMENTS,
    HEADER_ONLY_DOCUMENTS,
    PRICE_TYPES,
    DELETION_QUEUE,
    TRANSFER_LINKS,
    TRANSFERS,
)
from costlane.catalog.specs import Cascade, Catalog, Field, FieldType, Source
from costlane.functions.months import format_timestamp
from costlane.operators.changes import diff_amounts
from costlane.operators.loading import LoadPreview, changes_to
from costlane.plans import load
from costlane.plans.recover import recover_rejected_packages
from costlane.queries.inputs import (
    create_empty_store,
    read_declared_columns,
    create_working_copy,
)
from costlane.reports import contents, freight
from costlane.runtime import new_work_folder
from costlane.sources.package_files import write_package_files
from costlane.sources.store import Store
from costlane.sources.tables import TableFolder

CUSTOMS_DUTIES = Source(
    "reg_customs_duties",
    "ТаможенныеПошлины",
    (
        Field("registrar_id", FieldType.UUID, "Регистратор", key=True),
        Field("goods_id", FieldType.UUID, "Товар", key=True),
        Field("date", FieldType.DATETIME, "Период", key=True),
        Field("declaration", FieldType.TEXT, "НомерДекларации", 30),
        Field("amount", FieldType.MONEY, "СуммаUSD"),
    ),
    by_month=True,
    large=True,
)

FREIGHT_WITH_CUSTOMS = FREIGHT_CATALOG.with_sources(CUSTOMS_DUTIES).with_cascades(
    Cascade(TRANSFERS.source_name, CUSTOMS_DUTIES.table_name, "registrar_id")
)

GOODS_REMARK = Field("remark", FieldType.TEXT, "Комментарий")
RECEIVABLES_AS_OF_DATE = date(2025, 9, 15)


def load_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all packages to the tables, and summarize the final state of each object and document."""
    return _load_and_summarise(TableFolder(spark, data_dir), atomic=False)


def load_packages_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each package atomically, so that an error never leaves a partial document in the tables."""
    return _load_and_summarise(TableFolder(spark, data_dir), atomic=True)


def first_load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as one JSON file per package, and run an initial load from that folder into empty tables."""
    tables = TableFolder(spark, data_dir)
    package_dir = new_work_folder(spark, "package-files")
    store = create_empty_store(tables)
    write_package_files(tables.packages(), package_dir)
    load.load_folder(store, package_dir)
    return contents.scope_summary(store, FREIGHT_CATALOG).drop("created_at")


def load_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customs duties, a custom source that requires only a declaration and a cascade rule."""
    store = _replay_into_store(
        TableFolder(spark, data_dir),
        [CUSTOMS_DUTIES],
        FREIGHT_WITH_CUSTOMS,
        with_tombstones=True,
    )
    return read_declared_columns(store, CUSTOMS_DUTIES)


def replay_refused_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the packages, replay the rejected ones with customs duties declared, and return the changes."""
    tables = TableFolder(spark, data_dir)
    store = create_working_copy(tables)
    load.load_packages(store, tables.packages())
    return recover_rejected_packages(store, tables.packages(), FREIGHT_WITH_CUSTOMS)


def backfill_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``remark`` column to the goods table, and backfill it from the packages already received."""
    tables = TableFolder(spark, data_dir)
    store = create_working_copy(tables)
    evolved_source = load.backfill_field(store, tables.packages(), GOODS, GOODS_REMARK)
    return store.read(evolved_source).select("id", "remark", "amount")


def upsert_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert goods from the packages into the goods table, replacing whole rows by id."""
    goods_df = read_declared_columns(
        _replay_into_store(TableFolder(spark, data_dir), [GOODS]), GOODS
    )
    return goods_df.withColumn("arrival_date", format_timestamp("arrival_date"))


def upsert_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the small reference tables and return their entries."""
    store = _replay_into_store(TableFolder(spark, data_dir), CATALOGUES)
    entries_df = contents.union_tables(
        store, CATALOGUES, code="string", name="string", created_at="timestamp"
    )
    return entries_df.withColumnRenamed("scope_id", "id")


def replace_direct_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace direct expenses by registrar, rewriting only the affected month partitions."""
    tables = TableFolder(spark, data_dir)
    store = create_empty_store(tables)
    load.import_tables(store, tables, [DIRECT_EXPENSES])
    load.replay_packages(store, tables.packages(), [DIRECT_EXPENSES])
    return read_declared_columns(store, DIRECT_EXPENSES)


def replace_goods_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the location register, handling arbitrarily interleaved repostings and deletions."""
    return read_declared_columns(
        _replay_into_store(
            TableFolder(spark, data_dir), [LOCATIONS], with_tombstones=True
        ),
        LOCATIONS,
    )


def replace_transfer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace transfer headers and their lines from the packages, and return the resulting documents."""
    return freight.transfer_documents(
        _replay_into_store(TableFolder(spark, data_dir), [TRANSFERS, TRANSFER_LINKS])
    )


def document_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined journal of the header-only documents that remain after all deletions."""
    tables = TableFolder(spark, data_dir)
    journal_df = contents.union_tables(
        LoadPreview(
            tables,
            changes_to(
                HEADER_ONLY_DOCUMENTS,
                tables.packages(),
                queue=tables.read(DELETION_QUEUE),
            ),
        ),
        HEADER_ONLY_DOCUMENTS,
        date="timestamp_ntz",
        number="string",
        view_name="string",
        created_at="timestamp",
    )
    return journal_df.withColumnRenamed("scope_id", "id")


def expense_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net inserts, updates and deletes that the packages apply to direct expenses."""
    tables = TableFolder(spark, data_dir)
    preview = LoadPreview(
        tables,
        changes_to(
            [DIRECT_EXPENSES], tables.packages(), queue=tables.read(DELETION_QUEUE)
        ),
    )
    value_columns = [field.name for field in DIRECT_EXPENSES.fields if not field.key]
    return diff_amounts(
        tables.read(DIRECT_EXPENSES),
        preview.read(DIRECT_EXPENSES),
        DIRECT_EXPENSES.key,
        value_columns,
    )


def goods_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the charges and payments in the packages by good and movement type."""
    tables = TableFolder(spark, data_dir)
    preview = LoadPreview(
        tables, changes_to([PAYMENTS, PRICE_TYPES], tables.packages())
    )
    return freight.payment_totals(preview.read(PAYMENTS), preview.read(PRICE_TYPES))


def client_receivables(
    spark: SparkSession, data_dir: str, as_of: date = RECEIVABLES_AS_OF_DATE
) -> DataFrame:
    """Report each client's outstanding balance and receivables aging after the packages are loaded."""
    tables = TableFolder(spark, data_dir)
    required_sources = [PAYMENTS, PRICE_TYPES, GOODS]
    preview = LoadPreview(
        tables,
        changes_to(
            required_sources, tables.packages(), queue=tables.read(DELETION_QUEUE)
        ),
    )
    return freight.receivables(*map(preview.read, required_sources), as_of)


def _load_and_summarise(tables: TableFolder, *, atomic: bool) -> DataFrame:
    store = create_working_copy(tables)
    load.load_packages(store, tables.packages(), atomic=atomic)
    return contents.scope_summary(store, FREIGHT_CATALOG)


def _replay_into_store(
    tables: TableFolder,
    sources: Sequence[Source],
    catalog: Catalog = FREIGHT_CATALOG,
    *,
    with_tombstones: bool = False,
) -> Store:
    store = create_working_copy(tables)
    load.replay_packages(
        store, tables.packages(), sources, catalog, with_tombstones=with_tombstones
    )
    return store
