"""Resolve tombstones to the keys and scopes they delete.

A tombstone is an ``object_id`` with a source name, ``name_metadata``. It deletes the rows that the object owns
in that source's table, and the child rows matched by the catalog's cascade rules, one level deep.
A tombstone with an undeclared source name deletes nothing and stays in the queue.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    struct,
    try_element_at,
)

from costlane.catalog.freight import DELETION_QUEUE
from costlane.catalog.specs import Cascade, Catalog, Source
from costlane.functions.values import nested_literal
from costlane.operators.graphs import find_reachable_nodes
from costlane.operators.groups import max_rows_by_value, union_all
from costlane.runtime import broadcast_if_small, materialize_with_metrics
from costlane.sources.tables import TableReader


def is_declared_source(catalog: Catalog) -> Column:
    return col("name_metadata").isin(*catalog.source_names)


@dataclass(frozen=True)
class Deletions:
    """Pending tombstones, with their count and distinct source names; see :func:`deletions`.

    ``name_counts`` holds an upper bound on the number of tombstones per source name.
    """

    catalog: Catalog
    tombstones: DataFrame
    count: int
    names: frozenset[str]
    name_counts: Mapping[str, int]

    def keys(
        self, source: Source, *extra_columns: str, except_scope: bool = False
    ) -> list[DataFrame]:
        """Return one DataFrame of delete keys per column that tombstones match on, aliased to that column's name.

        For the deletion queue, the keys of these tombstones are included too. ``extra_columns`` are passed through,
        and ``except_scope`` excludes the deletes that :meth:`scopes` covers.
        """

        def select_delete_keys(column: str, source_names: set[str]) -> DataFrame:
            matching = self.tombstones.filter(
                col("name_metadata").isin(*sorted(source_names))
            )
            max_rows = min(
                self.count, sum(self.name_counts[name] for name in source_names)
            )
            return broadcast_if_small(
                matching.selectExpr(f"object_id as `{column}`", *extra_columns),
                max_rows,
            )

        keys = [
            select_delete_keys(column, source_names)
            for column, source_names in self.catalog.deleted_by(source).items()
            if source_names & self.names
            and not (except_scope and [column] == source.scope)
        ]
        if source == DELETION_QUEUE and self.names and not except_scope:
            keys.append(
                broadcast_if_small(
                    self.tombstones.select(*DELETION_QUEUE.key, *extra_columns),
                    self.count,
                )
            )
        return keys

    def scopes(self, sources: Sequence[Source]) -> DataFrame:
        """Return one row per tombstone and ``table_name`` in which it deletes an entire ``scope``."""
        tables_by_source = defaultdict(list)
        for source in sources:
            for name in (
                self.catalog.deleted_by(source)[source.owner]
                if source.scope_width == 1
                else ()
            ):
                tables_by_source[name].append(source.table_name)
        target_tables = try_element_at(
            nested_literal(tables_by_source, "map<string, array<string>>"),
            "name_metadata",
        )
        deleted_scopes = self.tombstones.withColumns(
            {"table_name": explode(target_tables), "scope": array("object_id")}
        )
        if DELETION_QUEUE not in sources:
            return deleted_scopes
        queue_scope_exprs = [
            f"'{DELETION_QUEUE.table_name}' as table_name",
            "array(object_id, name_metadata) as scope",
        ]
        return deleted_scopes.unionByName(
            self.tombstones.selectExpr("*", *queue_scope_exprs)
        )


def deletions(tombstones: DataFrame, catalog: Catalog) -> Deletions:
    """Filter tombstones to declared sources and collect the source names they reference."""
    pending, metrics = materialize_with_metrics(
        tombstones.filter(is_declared_source(catalog)),
        names=collect_set("name_metadata"),
    )
    return Deletions(
        catalog,
        pending,
        metrics.rows,
        frozenset(metrics.names),
        max_rows_by_value(pending, metrics.rows, "name_metadata"),
    )


def cascade_tombstones(
    tombstones: DataFrame,
    tables: TableReader,
    catalog: Catalog,
    rules: Sequence[Cascade],
) -> DataFrame:
    """Apply the cascade ``rules`` recursively, adding a tombstone for the owner of every matched row."""
    parent_sources = {rule.source_name for rule in rules}
    transitive_rules = [
        rule for rule in rules if catalog[rule.table_name].source_name in parent_sources
    ]
    nodes_to_delete = tombstones.select(struct(*DELETION_QUEUE.key).alias("node"))
    if transitive_rules:
        nodes_to_delete = find_reachable_nodes(
            nodes_to_delete,
            union_all(
                _build_cascade_edges(tables, catalog, rule) for rule in transitive_rules
            ),
        )
    parents = nodes_to_delete.withColumnRenamed("node", "parent")
    leaves = [
        _build_cascade_edges(tables, catalog, rule)
        .join(parents, "parent", "left_semi")
        .select("node")
        for rule in rules
        if rule not in transitive_rules
    ]
    return union_all([nodes_to_delete, *leaves]).select("node.*").distinct()


def _build_cascade_edges(
    tables: TableReader, catalog: Catalog, rule: Cascade
) -> DataFrame:
    def build_tombstone(column: str, source_name: str) -> Column:
        return struct(
            col(column).alias("object_id"), lit(source_name).alias("name_metadata")
        )

    child = catalog[rule.table_name]
    return (
        tables.read(child)
        .filter(col(rule.column).isNotNull())
        .select(
            build_tombstone(child.owner, child.source_name).alias("node"),
            build_tombstone(rule.column, rule.source_name).alias("parent"),
        )
    )
