"""Apply the queue of tombstones to a store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import current_timestamp

from costlane.catalog.freight import FREIGHT_CATALOG, DELETION_QUEUE
from costlane.catalog.specs import Cascade, Catalog, Source, Table
from costlane.operators.tombstones import (
    deletions,
    is_declared_source,
    cascade_tombstones,
)
from costlane.runtime import run_concurrently
from costlane.sources.store import Store

UNDECLARED_TOMBSTONES = Table("etl_undeclared_tombstones", DELETION_QUEUE.table.columns)


def apply_deletion_queue(
    store: Store,
    catalog: Catalog = FREIGHT_CATALOG,
    recursive_rules: Sequence[Cascade] = (),
) -> list[Source]:
    """Delete the queued objects and their child rows, drain the queue, and return the affected tables.

    Tombstones with undeclared source names stay queued and are listed in a report table. ``recursive_rules``
    cascade to any depth: the owner of each matched row is deleted as if it had been queued too.
    The queue is drained last, so an interrupted run loses no tombstones.
    """
    queue = store.read(DELETION_QUEUE)
    pending = deletions(
        (
            cascade_tombstones(queue, store, catalog, recursive_rules)
            if recursive_rules
            else queue
        ),
        catalog,
    )
    if recursive_rules:
        # Enqueue cascaded tombstones first: the deletes remove the references a rerun would need to derive them.
        cascaded = pending.tombstones.join(queue, DELETION_QUEUE.key, "left_anti")
        store.merge(
            DELETION_QUEUE, cascaded.withColumn("created_at", current_timestamp())
        )
    delete_keys = {
        source: keys
        for source in catalog
        if source in store and (keys := pending.keys(source))
    }
    delete_tasks = [
        partial(store.merge, source, None, keys)
        for source, keys in delete_keys.items()
        if source != DELETION_QUEUE
    ]
    report_task = partial(
        store.write, UNDECLARED_TOMBSTONES, queue.filter(~is_declared_source(catalog))
    )
    run_concurrently(store.spark, [*delete_tasks, report_task])
    if DELETION_QUEUE in delete_keys:
        store.merge(DELETION_QUEUE, None, delete_keys[DELETION_QUEUE])
    return list(delete_keys)
