"""Load packages into a store.

A load updates the tables first and writes package statuses last, so it is safe to interrupt before that point:
the next load picks up the packages that still have no status and reapplies the same changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, element_at, lit, when

from costlane.catalog.freight import FREIGHT_CATALOG, DELETION_QUEUE
from costlane.catalog.specs import (
    RECEIVED_MONTH_PARTITIONS,
    Catalog,
    Field,
    FieldType,
    Source,
    Table,
)
from costlane.operators.changes import keep_latest_block
from costlane.operators.loading import (
    NetChanges,
    changes_to,
    validate_for_load,
    compute_net_changes,
)
from costlane.operators.packages import (
    STATUS_OK,
    LOAD_ORDER,
    validate_row,
    is_json_string,
    judge_packages,
    explode_validated_blocks,
    lookup_source,
    explode_rows,
    build_cast_exprs,
    with_status_details,
)
from costlane.runtime import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    spool,
)
from costlane.sources.package_files import read_package_files
from costlane.sources.store import Store
from costlane.sources.tables import TableReader

_STATUS_COLUMNS = {
    "received_at": "timestamp",
    "status": "string",
    "blocks": "int",
    "accepted_blocks": "int",
    "accepted_rows": "bigint",
    "block_pos": "int",
    "source_name": "string",
    "row_pos": "int",
    "bad_columns": "string",
    "detail": "string",
}
_QUARANTINE_COLUMNS = {"received_at": "timestamp", "body": "string", "status": "string"}

PACKAGE_STATUS = Table(
    "etl_package_status",
    {"package_id": "bigint", **_STATUS_COLUMNS},
    RECEIVED_MONTH_PARTITIONS,
)
PACKAGE_QUARANTINE = Table(
    "etl_package_quarantine",
    {"package_id": "bigint", **_QUARANTINE_COLUMNS},
    RECEIVED_MONTH_PARTITIONS,
)
FILE_STATUS = Table(
    "etl_file_status",
    {"file_name": "string", **_STATUS_COLUMNS},
    RECEIVED_MONTH_PARTITIONS,
)
FILE_QUARANTINE = Table(
    "etl_file_quarantine",
    {"file_name": "string", **_QUARANTINE_COLUMNS},
    RECEIVED_MONTH_PARTITIONS,
)


@dataclass(frozen=True)
class LoadJournal:
    """The status and quarantine tables that record validation results for packages, identified by ``key``."""

    key: str
    statuses: Table
    quarantine: Table

    def opening_queue(self, store: Store, loaded: int) -> DataFrame:
        """Return the deletion queue snapshot taken by the first load attempt after ``loaded`` packages.

        Retries reuse the snapshot because an interrupted attempt may have drained the queue.
        """
        path = store.keep_once(
            f"queue-by-{self.key}/{loaded}", store.read(DELETION_QUEUE)
        )
        return store.spark.read.schema(DELETION_QUEUE.table.schema).parquet(path)


PACKAGE_JOURNAL = LoadJournal("package_id", PACKAGE_STATUS, PACKAGE_QUARANTINE)
FILE_JOURNAL = LoadJournal("file_name", FILE_STATUS, FILE_QUARANTINE)


@dataclass(frozen=True)
class PreparedLoad:
    """Validated packages and their net changes, not yet written; see :func:`prepare_load`."""

    store: Store
    catalog: Catalog
    journal: LoadJournal
    judged: DataFrame
    refused_count: int
    changes: NetChanges

    def write(
        self,
        pre_write_hook: Callable[[], None] = lambda: None,
        hook_sources: Iterable[Source] = (),
    ) -> None:
        """Update the tables, then write the package statuses.

        Only updates to ``hook_sources``, the tables that ``pre_write_hook`` reads, wait for the hook to finish.
        """
        hook_tables = {source.table_name for source in hook_sources}
        deferred_sources = [
            source for source in self.catalog if source.table_name in hook_tables
        ]
        other_sources = [
            source for source in self.catalog if source.table_name not in hook_tables
        ]

        def write_deferred() -> None:
            pre_write_hook()
            apply_changes(self.store, self.changes, deferred_sources)

        writes = [
            write_deferred,
            *_build_table_updates(self.store, self.changes, other_sources),
        ]
        if self.refused_count:
            rejected = self.judged.filter(col("status") != STATUS_OK)
            keys = broadcast_if_small(
                rejected.select(self.journal.key), self.refused_count
            )
            writes.append(
                partial(self.store.merge, self.journal.quarantine, rejected, [keys])
            )
        run_concurrently(self.store.spark, writes)
        self.store.merge(self.journal.statuses, with_status_details(self.judged))


def import_tables(
    store: Store, tables: TableReader, sources: Iterable[Source] = FREIGHT_CATALOG
) -> None:
    """Copy exported tables into the store using their declared layouts, overwriting any existing data in them."""
    writes = [
        partial(store.write, source, tables.read(source))
        for source in sources
        if source in tables
    ]
    run_concurrently(store.spark, writes)


def load_packages(
    store: Store, packages: DataFrame, catalog: Catalog = FREIGHT_CATALOG, **options
) -> None:
    """Apply packages in ID order, replacing rows by scope and deleting tombstoned objects.

    Every package gets a status, and invalid ones are quarantined unmodified. Packages that already have a status
    are skipped, so the job can be rerun incrementally as the log grows. ``options`` are passed to :func:`prepare_load`.
    """
    if load := prepare_load(store, packages, catalog, **options):
        load.write()


def prepare_load(
    store: Store,
    packages: DataFrame,
    catalog: Catalog = FREIGHT_CATALOG,
    *,
    atomic: bool = False,
    journal: LoadJournal = PACKAGE_JOURNAL,
) -> PreparedLoad | None:
    """Validate packages with no status in ``journal`` and compute their net changes; return None if there are none.

    Blocks before a package's first invalid block are accepted, unless ``atomic`` is set, which rejects them too.
    """
    loaded_count = 0
    if journal.statuses in store:
        loaded_keys = store.read(journal.statuses).select(journal.key)
        loaded_count, max_key = loaded_keys.agg(count("*"), F.max(journal.key)).first()
        packages = (
            _filter_new_packages(packages, loaded_keys, max_key)
            if loaded_count
            else packages
        )
    rejected_count = count_if(col("status") != STATUS_OK)
    validated, metrics = materialize_with_metrics(
        validate_for_load(packages, catalog, atomic=atomic),
        keep=spool,
        refused=rejected_count,
    )
    if not metrics.rows:
        return None
    changes = compute_net_changes(
        validated, catalog, queue=journal.opening_queue(store, loaded_count)
    )
    return PreparedLoad(store, catalog, journal, validated, metrics.refused, changes)


def apply_changes(store: Store, changes: NetChanges, sources: Iterable[Source]) -> None:
    """Merge net changes into the given tables concurrently."""
    run_concurrently(store.spark, _build_table_updates(store, changes, sources))


def replay_packages(
    store: Store,
    packages: DataFrame,
    sources: Sequence[Source],
    catalog: Catalog = FREIGHT_CATALOG,
    *,
    with_tombstones: bool = False,
) -> None:
    """Replay the full log into the given tables, e.g. to backfill tables declared after the log began.

    Does not write statuses or modify the deletion queue. Replaying the same log is idempotent.
    """
    queue = store.read(DELETION_QUEUE) if with_tombstones else None
    apply_changes(store, changes_to(sources, packages, catalog, queue), sources)


def load_folder(
    store: Store,
    folder: str,
    catalog: Catalog = FREIGHT_CATALOG,
    *,
    with_tombstones: bool = False,
    now: datetime | None = None,
) -> None:
    """Load a folder of package files into the tables and record a status per file.

    An invalid file does not block the others. Tombstones are only queued by default; with ``with_tombstones``,
    the deletion queue is applied after each valid file.
    """
    packages = read_package_files(store.spark, folder).withColumn(
        "received_at", lit(now or datetime.now(UTC))
    )
    staged = spool(judge_packages(packages, catalog).drop("body"))
    changes = compute_net_changes(
        staged, catalog, queue=store.read(DELETION_QUEUE) if with_tombstones else None
    )
    apply_changes(
        store, changes, [source for source in catalog if source != DELETION_QUEUE]
    )
    write_status = partial(
        store.merge,
        FILE_STATUS,
        with_status_details(staged),
        [staged.select("file_name")],
    )
    run_concurrently(
        store.spark,
        [*_build_table_updates(store, changes, [DELETION_QUEUE]), write_status],
    )


def backfill_field(
    store: Store,
    packages: DataFrame,
    source: Source,
    new_field: Field,
    catalog: Catalog = FREIGHT_CATALOG,
) -> Source:
    """Add a field that upstream already sends to a table's schema, and backfill it by reloading rows from the log.

    Blocks are validated against the original schema, so an invalid value for the new field becomes null.
    Values are read only from the field's JSON key, and text fields accept only strings. Returns the extended source.
    """
    extended_source = source.with_field(new_field)
    blocks = (
        explode_validated_blocks(packages, catalog)
        .filter(col("accepted") & (col("table_name") == source.table_name))
        .withColumn(
            "fields",
            lookup_source(col("source_name"), Catalog((extended_source,)))["fields"],
        )
    )
    row, key = col("row"), lit(new_field.json_key)
    has_value = (
        is_json_string(row, key)
        if new_field.kind == FieldType.TEXT
        else is_json_string(row, key).isNotNull()
    )
    versions = materialize(
        explode_rows(blocks)
        .withColumn("cells", validate_row(row, col("fields")))
        .withColumns(
            {
                "values": col("cells.value"),
                "usable": has_value & element_at("cells.fault", -1).isNull(),
            }
        )
        .selectExpr(
            *build_cast_exprs(extended_source),
            "received_at as created_at",
            "usable",
            *LOAD_ORDER,
        )
        .withColumn(new_field.name, when(col("usable"), col(new_field.name)))
    )
    latest_rows = keep_latest_block(versions, source.scope, LOAD_ORDER)
    store.merge(
        extended_source, latest_rows, [versions.select(*source.scope).distinct()]
    )
    return extended_source


def _build_table_updates(
    store: Store, changes: NetChanges, sources: Iterable[Source]
) -> list[Callable[[], None]]:
    def update_table(source: Source) -> None:
        has_inserts = source.table_name in changes.rows
        delete_keys = changes.removals(source) if source in store else []
        if has_inserts or delete_keys:
            store.merge(
                source, changes.inserts(source) if has_inserts else None, delete_keys
            )

    large_first = sorted(sources, key=lambda source: not source.large)
    return [partial(update_table, source) for source in large_first]


def _filter_new_packages(
    packages: DataFrame, loaded_keys: DataFrame, max_key: int | str
) -> DataFrame:
    """Filter out packages that are already loaded.

    IDs almost always increase, so only those up to ``max_key`` are checked against ``loaded_keys``.
    """
    is_newer = col(loaded_keys.columns[0]) > max_key
    if packages.filter(~is_newer).isEmpty():
        return packages
    duplicate_keys = materialize_lookup(
        loaded_keys.join(packages.filter(~is_newer), loaded_keys.columns, "left_semi")
    )
    return packages.join(duplicate_keys, loaded_keys.columns, "left_anti")
