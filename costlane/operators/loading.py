"""Compute the net changes that a batch of packages makes to the tables.

In a sequential load, each accepted block overwrites the rows for its scope values, and queued tombstones are
applied after each valid package (``STATUS_OK``). The same final state can be derived from three rules:

* a scope value's rows come from the latest block that contains it;
* a tombstone is applied after the first valid package at or after its own;
* a tombstone that matches on the scope acts as an empty block at the end of that package. One that matches on
  any other column deletes the rows loaded in that package or earlier.

No rule depends on the stored rows, so each table is read and updated once regardless of the log's length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    desc_nulls_last,
    expr,
    transform,
    when,
)

from costlane.catalog.freight import FREIGHT_CATALOG, DELETION_QUEUE
from costlane.catalog.specs import Catalog, Source
from costlane.operators.changes import drop_matching_rows
from costlane.operators.groups import (
    get_latest_records,
    max_rows_by_value,
    running_min,
    with_preceding_aggregates,
)
from costlane.operators.packages import (
    STATUS_OK,
    LOAD_ORDER,
    accepted_rows,
    get_accepted_scopes,
    validate_for_sources,
    judge_packages,
    cast_to_source_schema,
    build_cast_exprs,
)
from costlane.operators.tombstones import Deletions, deletions
from costlane.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    spool,
    spool_by,
    repartition_by_keys,
    estimate_task_count,
    get_task_row_limit,
)
from costlane.sources.tables import TableReader, create_empty_df

_MAX_BLOCK_POS = 2**31 - 1


def validate_for_load(
    packages: DataFrame, catalog: Catalog, *, atomic: bool = False
) -> DataFrame:
    """Validate packages, keeping ``body`` only for those whose status is not OK.

    With ``atomic``, no blocks are accepted from a package whose status is not OK.
    """
    validated_df = judge_packages(packages, catalog)
    is_valid = col("status") == STATUS_OK
    if atomic:
        count_exprs = {
            name: when(is_valid, col(name)).otherwise(0)
            for name in ("accepted_blocks", "accepted_rows")
        }
        validated_df = validated_df.withColumns(
            {"accepted": when(is_valid, col("accepted")), **count_exprs}
        )
    return validated_df.withColumn("body", when(~is_valid, col("body")))


@dataclass(frozen=True)
class NetChanges:
    """The net inserts and deletes from a batch of packages; see :func:`compute_net_changes`.

    Attributes:
        rows: accepted rows not superseded by a later block, by table name.
        row_count: approximate number of those rows across all tables.
        scopes: ``scope`` values whose stored rows are removed, by table name.
        scope_counts: upper bound on the number of those scope values, by table name.
        deletions: the applied tombstones, if any.
    """

    spark: SparkSession
    rows: Mapping[str, DataFrame]
    row_count: int
    scopes: Mapping[str, DataFrame]
    scope_counts: Mapping[str, int]
    deletions: Deletions | None

    @property
    def version_count(self) -> int:
        """Estimated count of new and replaced rows, with a lower bound since a few tombstones can delete many rows."""
        return max(
            2 * self.row_count + (self.deletions.count if self.deletions else 0),
            get_task_row_limit(self.spark),
        )

    def inserts(self, source: Source) -> DataFrame:
        """Return the new rows that remain after tombstones are applied."""
        if source.table_name not in self.rows:
            return create_empty_df(self.spark, source)
        inserts_df = cast_to_source_schema(self.rows[source.table_name], source)
        for keys_df in self._deleted_otherwise(source, "applied_after"):
            key_conditions = [
                f"`{name}` = deleted.`{name}`" for name in keys_df.columns[:-1]
            ]
            is_deleted = expr(
                " and ".join([*key_conditions, "package_id <= deleted.applied_after"])
            )
            inserts_df = inserts_df.join(
                keys_df.selectExpr("struct(*) as deleted"), is_deleted, "left_anti"
            )
        return inserts_df.drop(*LOAD_ORDER)

    def removals(self, source: Source) -> list[DataFrame]:
        """Return the keys of the stored rows to delete, or an empty list if the table is unaffected."""
        if source.table_name not in self.scopes:
            return self._deleted_otherwise(source)
        table_scopes_df = self.scopes[source.table_name].filter(
            f"table_name = '{source.table_name}'"
        )
        scope_keys_df = table_scopes_df.selectExpr("scope as `values`").selectExpr(
            *build_cast_exprs(source)[: source.scope_width]
        )
        return [
            broadcast_if_small(scope_keys_df, self.scope_counts[source.table_name]),
            *self._deleted_otherwise(source),
        ]

    def apply(self, source: Source, target_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with the deletes and inserts applied."""
        remaining_df = drop_matching_rows(
            target_df.selectExpr(*source.table.quoted_columns), self.removals(source)
        )
        return remaining_df.unionByName(self.inserts(source))

    def _deleted_otherwise(self, source: Source, *extra_cols: str) -> list[DataFrame]:
        return (
            self.deletions.keys(source, *extra_cols, except_scope=True)
            if self.deletions
            else []
        )


def compute_net_changes(
    staged_df: DataFrame,
    catalog: Catalog,
    sources: Sequence[Source] | None = None,
    queue: DataFrame | None = None,
) -> NetChanges:
    """Compute the net changes from validated, spooled packages for ``sources`` (all tables by default).

    ``queue`` holds the tombstones pending from earlier loads. If it is omitted, no tombstones are applied
    and they are loaded like the rows of any other table.
    """
    accepted_df = accepted_rows(staged_df, sources)
    scope_cols = ["scope", "table_name"]
    scopes_df = get_accepted_scopes(staged_df, sources)
    applied_deletions = (
        None
        if queue is None
        else deletions(get_applied_tombstones(staged_df, queue), catalog)
    )
    if applied_deletions:
        empty_block_exprs = [
            "applied_after as package_id",
            f"{_MAX_BLOCK_POS} as block_pos",
            "0D as rows_per_scope",
        ]
        scopes_df = scopes_df.unionByName(
            applied_deletions.scopes(sources or catalog.sources).selectExpr(
                *scope_cols, *empty_block_exprs
            )
        )

    latest_scopes_df, metrics = materialize_with_metrics(
        get_latest_records(scopes_df, scope_cols, LOAD_ORDER),
        row_count=expr("bigint(zeroifnull(round(sum(rows_per_scope))))"),
        tables=collect_set("table_name"),
        filled_tables=expr(
            f"collect_set(if(block_pos < {_MAX_BLOCK_POS}, table_name, null))"
        ),
    )
    # Join on both scope and block so that a frequently resent scope value does not cause skew.
    spark = staged_df.sparkSession
    join_keys = [*scope_cols, *LOAD_ORDER]
    latest_scopes_df = latest_scopes_df.select(*join_keys)
    if metrics.rows <= get_task_row_limit(spark):
        latest_blocks_df = broadcast(latest_scopes_df)
    else:
        accepted_df, latest_blocks_df = (
            repartition_by_keys(df, join_keys, metrics.rows + metrics.row_count)
            for df in (accepted_df, latest_scopes_df)
        )
    latest_rows_df = accepted_df.join(latest_blocks_df, join_keys, "left_semi").drop(
        "scope"
    )

    # Each table reads only its own rows, but a directory per table is only worth the overhead for large inputs.
    if estimate_task_count(spark, metrics.rows) > 1:
        spool_inputs = [
            (latest_rows_df, metrics.filled_tables),
            (latest_scopes_df, metrics.tables),
        ]
        rows_by_table, scopes_by_table = run_concurrently(
            spark,
            [
                partial(spool_by, df, "table_name", table_names)
                for df, table_names in spool_inputs
            ],
        )
    else:
        rows_by_table = dict.fromkeys(
            metrics.filled_tables,
            _cluster_by_table(latest_rows_df, len(metrics.filled_tables)),
        )
        scopes_by_table = dict.fromkeys(metrics.tables, latest_scopes_df)
    return NetChanges(
        spark,
        rows_by_table,
        metrics.row_count,
        scopes_by_table,
        max_rows_by_value(latest_scopes_df, metrics.rows, "table_name"),
        applied_deletions,
    )


def get_applied_tombstones(staged_df: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the tombstones applied by a valid package, each with the ID of the last package that applies it.

    Tombstones and valid packages are unioned and sorted by descending package ID, so a running minimum gives
    each tombstone's next valid package. Already queued tombstones have no package ID and count as the oldest.
    """
    tombstones_df = cast_to_source_schema(
        accepted_rows(staged_df, [DELETION_QUEUE]), DELETION_QUEUE
    ).select(*DELETION_QUEUE.key, "package_id")
    valid_packages_df = staged_df.filter(col("status") == STATUS_OK).selectExpr(
        "package_id", "package_id as clean_id"
    )
    events_df = tombstones_df.unionByName(
        queue.select(*DELETION_QUEUE.key), allowMissingColumns=True
    ).unionByName(valid_packages_df, allowMissingColumns=True)
    order_by = [desc_nulls_last("package_id"), asc_nulls_first("object_id")]
    return (
        with_preceding_aggregates(
            events_df, [], order_by, next_clean_id=running_min("clean_id")
        )
        .filter("object_id is not null and next_clean_id is not null")
        .groupBy(*DELETION_QUEUE.key)
        .agg(F.max("next_clean_id").alias("applied_after"))
    )


def changes_to(
    sources: Sequence[Source],
    packages: DataFrame,
    catalog: Catalog = FREIGHT_CATALOG,
    queue: DataFrame | None = None,
) -> NetChanges:
    """Compute the net changes from raw packages for ``sources``, applying tombstones only if ``queue`` is given."""
    validated_df = (
        validate_for_sources(sources, packages, catalog)
        if queue is None
        else judge_packages(packages, catalog)
    )
    table_names = [source.table_name for source in (*sources, DELETION_QUEUE)]
    relevant_blocks = transform(
        "accepted", lambda block: when(block["table_name"].isin(table_names), block)
    )
    return compute_net_changes(
        spool(validated_df.drop("body").withColumn("accepted", relevant_blocks)),
        catalog,
        sources,
        queue,
    )


class LoadPreview:
    """A read-only view of the tables covered by a set of net changes, with those changes applied."""

    def __init__(self, tables: TableReader, changes: NetChanges):
        self.spark = tables.spark
        self._tables, self._changes = tables, changes

    def __contains__(self, source: Source) -> bool:
        return source in self._tables or source.table_name in self._changes.rows

    def read(self, source: Source) -> DataFrame:
        if source not in self._tables:
            return self._changes.inserts(source)
        return self._changes.apply(source, self._tables.read(source))


def _cluster_by_table(df: DataFrame, table_count: int) -> DataFrame:
    """Materialize ``df``, sorting multi-table data by table name so Parquet statistics enable data skipping."""
    if table_count <= 1:
        return materialize(df)
    return spool(df.hint("rebalance", "table_name").sortWithinPartitions("table_name"))
