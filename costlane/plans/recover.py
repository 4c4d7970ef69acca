"""Reprocess packages rejected by earlier loads, once the missing source has been declared."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from costlane.catalog.freight import DELETION_QUEUE
from costlane.catalog.specs import Catalog, Source
from costlane.operators.changes import get_matching_rows
from costlane.operators.groups import union_all
from costlane.operators.loading import (
    NetChanges,
    validate_for_load,
    compute_net_changes,
)
from costlane.operators.packages import STATUS_OK, with_status_details
from costlane.plans.load import PACKAGE_JOURNAL, PACKAGE_QUARANTINE, PACKAGE_STATUS
from costlane.reports.contents import scope_summary
from costlane.runtime import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    spool,
    repartition_by_keys,
)
from costlane.sources.store import Store

_OWNER_KEYS = ["table_name", "scope_id"]


def recover_rejected_packages(
    store: Store, package_log: DataFrame, catalog: Catalog, *, atomic: bool = False
) -> DataFrame:
    """Revalidate the loaded packages in the full ``package_log`` against ``catalog`` and repair the tables to match.

    Recovered blocks keep their original load order, so later corrections still take precedence. Only partitions with
    changed objects are rewritten, so a rerun writes none. Returns each changed object's ``table_name`` and ``scope_id``
    with its row count and amount before and after recovery.
    """
    statuses = store.read(PACKAGE_STATUS)
    validated = with_status_details(
        spool(
            validate_for_load(
                _filter_loaded_packages(package_log, statuses), catalog, atomic=atomic
            )
        )
    )
    changes = compute_net_changes(
        validated, catalog, queue=PACKAGE_JOURNAL.opening_queue(store, loaded=0)
    )
    owners, metrics = materialize_with_metrics(
        _find_changed_owners(store, changes, catalog), tables=collect_set("table_name")
    )
    owners, sources = broadcast_if_small(owners, metrics.rows), [
        catalog[name] for name in metrics.tables
    ]
    old_summary = _summarise_owners(store, sources, owners, "old")

    def repair_table(source: Source) -> None:
        owner_keys = [
            owners.filter(col("table_name") == source.table_name).selectExpr(
                f"scope_id as `{source.owner}`"
            )
        ]
        repaired = changes.apply(
            source, get_matching_rows(store.read(source), owner_keys)
        )
        store.merge(
            source, materialize(get_matching_rows(repaired, owner_keys)), owner_keys
        )

    run_concurrently(store.spark, [partial(repair_table, source) for source in sources])
    changed_packages, metrics = materialize_with_metrics(
        validated.drop("accepted").join(statuses, ["package_id", "detail"], "left_anti")
    )
    if metrics.rows:
        package_ids = [
            broadcast_if_small(changed_packages.select("package_id"), metrics.rows)
        ]
        store.merge(
            PACKAGE_QUARANTINE,
            changed_packages.filter(col("status") != STATUS_OK),
            package_ids,
        )
        store.merge(PACKAGE_STATUS, changed_packages, package_ids)

    comparison = old_summary.drop("created_at").join(
        _summarise_owners(store, sources, owners, "new"), _OWNER_KEYS, "full"
    )
    count_cols = ["old_rows", "new_rows"]
    return comparison.fillna(0, count_cols).select(
        *_OWNER_KEYS, *count_cols, "old_amount", "new_amount", "created_at"
    )


def _filter_loaded_packages(package_log: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return packages that have a status. Few are pending, so anti-joining on those avoids shuffling package bodies."""
    pending_ids = materialize_lookup(
        package_log.select("package_id").join(statuses, "package_id", "left_anti")
    )
    return package_log.filter("package_id is not null").join(
        pending_ids, "package_id", "left_anti"
    )


def _find_changed_owners(
    store: Store, changes: NetChanges, catalog: Catalog
) -> DataFrame:
    """Return the keys of objects whose rows to insert differ from their rows to delete."""

    def to_signed_rows(source: Source, df: DataFrame, sign: int) -> DataFrame:
        # Compare created_at as epoch microseconds: timestamp strings are ambiguous in the hour repeated when DST ends.
        value_exprs = [
            *(f"`{field.name}`" for field in source.fields),
            "unix_micros(created_at)",
        ]
        contents_sql = ", ".join(f"string({expr})" for expr in value_exprs)
        owner_exprs = [
            f"'{source.table_name}' as table_name",
            f"`{source.owner}` as scope_id",
        ]
        return df.selectExpr(
            *owner_exprs, f"array({contents_sql}) as contents", f"{sign} as sign"
        )

    versions = []
    for source in catalog:
        versions.append(
            to_signed_rows(
                source,
                get_matching_rows(store.read(source), changes.removals(source)),
                -1,
            )
        )
        versions.append(to_signed_rows(source, changes.inserts(source), 1))
    group_cols = [*_OWNER_KEYS, "contents"]
    repartitioned = repartition_by_keys(
        union_all(versions), group_cols, changes.version_count
    )
    net_counts = repartitioned.groupBy(*group_cols).agg(F.sum("sign").alias("surplus"))
    return net_counts.filter("surplus != 0").select(*_OWNER_KEYS).distinct()


def _summarise_owners(
    store: Store, sources: Sequence[Source], owners: DataFrame, prefix: str
) -> DataFrame:
    summary = (
        scope_summary(store, sources or [DELETION_QUEUE])
        .join(owners, _OWNER_KEYS, "left_semi")
        .drop("last_date")
    )
    return materialize(
        summary.withColumnsRenamed(
            {"row_count": f"{prefix}_rows", "amount": f"{prefix}_amount"}
        )
    )
