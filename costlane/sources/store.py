"""A store of plain partitioned Parquet tables, appended to and overwritten with Spark's built-in writer.

``spark.read.parquet("<store>/<table>")`` returns exactly a table's current rows. Spark replaces a partition only once
it is fully written, but writes are not atomic across partitions or tables. The store therefore supports a single
writer at a time, and every job orders its writes so that a rerun after an interruption completes the work.
"""

from __future__ import annotations

import json
import math
import secrets
import threading
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    to_json,
)

from costlane.catalog.specs import Source, Table
from costlane.operators.changes import get_matching_rows, drop_matching_rows
from costlane.operators.groups import union_all
from costlane.runtime import partitioned_writer, run_concurrently
from costlane.sources.files import Folder
from costlane.sources.tables import TableReader, create_empty_df, resolve_table

# The values of a table's partition columns, such as ("2024-12", "general").
Partition = tuple[str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILE_BYTES = 8 * 2**20


class Store:
    """Reads and writes Parquet tables under ``root``.

    Args:
        seed: fallback reader for tables that the store has not written yet. Without one, tables start empty.
    """

    def __init__(self, spark: SparkSession, root: str, seed: TableReader | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._seed = seed
        self._first_write = threading.Lock()

    def __contains__(self, spec: Source | Table) -> bool:
        return self._is_seeded(spec) or self.has_written(spec)

    def has_written(self, spec: Source | Table) -> bool:
        return self.folder.has(resolve_table(spec).name + "/{_SUCCESS,*=*}")

    def partitions(self, spec: Source | Table) -> set[Partition]:
        """Return the non-empty partitions of a written table."""
        if not self.has_written(spec):
            return set()
        return set(
            map(
                tuple,
                self._scan(resolve_table(spec))
                .select(*resolve_table(spec).layout)
                .distinct()
                .collect(),
            )
        )

    def read(
        self, spec: Source | Table, within: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table with its partition columns last. ``within`` limits a written table to the given partitions."""
        table = resolve_table(spec)
        if self.has_written(table):
            return self._scan(table, within).selectExpr(
                *table.quoted_columns, *table.partitions
            )
        if self._is_seeded(table):
            return self._seed.read(table)
        return _with_partition_columns(
            table, create_empty_df(self.spark, table)
        ).selectExpr(*table.quoted_columns, *table.partitions)

    def write(
        self,
        spec: Source | Table,
        df: DataFrame,
        replacing: Collection[Partition] | None = None,
        *,
        clustered: bool = False,
    ) -> set[Partition]:
        """Overwrite the whole table or, if ``replacing`` is given, those partitions plus any present in ``df``.

        Rows are rebalanced into well-sized files unless already ``clustered`` by partition. ``df`` may read from
        the target table. Returns the partitions that received rows.
        """
        table = resolve_table(spec)
        if replacing is None:
            replacing = self.partitions(table)
        elif self._is_seeded(table):
            self._begin(table, self._seed.read(table))
        written_partitions = self._overwrite(table, df, replacing, clustered)
        if not written_partitions:
            self._begin(table, create_empty_df(self.spark, table))
        return written_partitions

    def merge(
        self,
        spec: Source | Table,
        inserts: DataFrame | None,
        delete_keys: Sequence[DataFrame] = (),
        within: Collection[Partition] | None = None,
    ) -> None:
        """Delete rows that match any ``delete_keys`` DataFrame on all of its columns, then add ``inserts``.

        A single scan of the key columns, optionally limited by ``within``, finds the partitions with deletes. Only
        those are rewritten; other inserts are appended. The merge is idempotent if the delete keys cover the inserts.
        """
        table = resolve_table(spec)
        inserts_df = (
            create_empty_df(self.spark, table)
            if inserts is None
            else inserts.selectExpr(*table.quoted_columns)
        )

        def apply_changes(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return drop_matching_rows(
                stored_df.selectExpr(*table.quoted_columns), delete_keys
            ).union(new_df)

        is_written = self.has_written(table)
        if not is_written and self._is_seeded(table):
            self._append(
                table, apply_changes(self._seed.read(table), inserts_df), clustered=True
            )
        elif not is_written or not delete_keys:
            self._append(table, inserts_df)
        elif not table.partitions:
            self._overwrite(
                table, apply_changes(self._scan(table), inserts_df), [Table.WHOLE]
            )
        else:
            rewrite_partitions, insert_partitions = self._touched(
                table, inserts_df, delete_keys, within
            )
            if insert_partitions - rewrite_partitions:
                self._append(
                    table, inserts_df.filter(~in_partitions(table, rewrite_partitions))
                )
            if rewrite_partitions:
                # Retained rows are already clustered by partition when read, so only the inserts need a shuffle.
                new_df = repartition_for_write(
                    table, inserts_df.filter(in_partitions(table, rewrite_partitions))
                )
                self._overwrite(
                    table,
                    apply_changes(self._scan(table, rewrite_partitions), new_df),
                    rewrite_partitions,
                    clustered=True,
                )

    def compact(self, spec: Source | Table) -> None:
        """Compact partitions in which appends have left many small files, without changing the data."""
        table = resolve_table(spec)

        def is_fragmented(partition: Partition) -> bool:
            folder = f"{table.name}/{_partition_path(table, partition)}"
            return self.folder.count(f"{folder}/*.parquet") > math.ceil(
                self.folder.size_of(folder) / _SMALL_FILE_BYTES
            )

        if fragmented := set(filter(is_fragmented, self.partitions(table))):
            self._overwrite(table, self._scan(table, fragmented), fragmented)

    def keep_once(self, name: str, df: DataFrame) -> str:
        """Write a named snapshot unless it exists and return its path, so a restarted job sees the original data."""
        if not self.folder.has(f"_kept/{name}/_SUCCESS"):
            _append_writer(df).parquet(self.folder.path_of("_kept", name))
        return self.folder.path_of("_kept", name)

    def _is_seeded(self, spec: Source | Table) -> bool:
        return self._seed is not None and spec in self._seed

    def _scan(
        self, table: Table, within: Collection[Partition] | None = None
    ) -> DataFrame:
        schema = ", ".join([table.schema, *(f"{name} string" for name in table.layout)])
        df = self.spark.read.schema(schema).parquet(self.folder.path_of(table.name))
        return (
            df
            if within is None
            else df.filter(_matches_partitions(list(map(col, table.layout)), within))
        )

    def _touched(
        self,
        table: Table,
        inserts: DataFrame,
        delete_keys: Sequence[DataFrame],
        within: Collection[Partition] | None,
    ) -> tuple[set[Partition], set[Partition]]:
        """Return the partitions affected by deletes and the partitions affected by inserts."""
        changes = {
            True: get_matching_rows(self._scan(table, within), delete_keys),
            False: _with_partition_columns(table, inserts),
        }
        affected_df = union_all(
            df.select(lit(is_delete).alias("loses"), *table.layout)
            for is_delete, df in changes.items()
        )
        affected = affected_df.distinct().collect()
        return {row[1:] for row in affected if row.loses}, {
            row[1:] for row in affected if not row.loses
        }

    def _begin(self, table: Table, df: DataFrame) -> None:
        with self._first_write:
            if not self.has_written(table):
                self._append(table, df)

    def _append(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        df = _with_partition_columns(table, df)
        output_df = (
            df.hint("rebalance", *table.partitions)
            if table.partitions and not clustered
            else df
        )
        _append_writer(output_df, *table.layout).parquet(
            self.folder.path_of(table.name)
        )

    def _overwrite(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[Partition],
        clustered: bool = False,
    ) -> set[Partition]:
        observation = Observation()
        df = _with_partition_columns(table, df)
        output_df = df if clustered else df.hint("rebalance", *table.partitions)
        observed_df = output_df.observe(
            observation, to_json(collect_set(array(*table.layout))).alias("filled")
        )
        writer = partitioned_writer(observed_df, *table.layout).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path_of(table.name)
        )
        written_partitions = set(map(tuple, json.loads(observation.get["filled"])))

        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate them explicitly.
        def truncate(partition: Partition) -> None:
            folder = self.folder.path_of(table.name, _partition_path(table, partition))
            create_empty_df(self.spark, table).write.mode("overwrite").parquet(folder)

        run_concurrently(
            self.spark,
            [
                partial(truncate, partition)
                for partition in set(replacing) - written_partitions
            ],
        )
        return written_partitions


def in_partitions(table: Table, partitions: Collection[Partition]) -> Column:
    """Build a predicate on the table's data columns that matches rows belonging to any of ``partitions``."""
    return _matches_partitions(list(map(expr, table.layout.values())), partitions)


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns and rebalance the rows so that each partition gets a few well-sized files."""
    return (
        _with_partition_columns(table, df)
        .hint("rebalance", *table.partitions)
        .selectExpr(*table.quoted_columns)
    )


def _matches_partitions(
    values: Sequence[Column], partitions: Collection[Partition]
) -> Column:
    path = concat_ws(
        "/", *(coalesce(value, lit(_NULL_PARTITION_VALUE)) for value in values)
    )
    return path.isin(
        sorted(
            "/".join(value or _NULL_PARTITION_VALUE for value in partition)
            for partition in partitions
        )
    )


def _partition_path(table: Table, partition: Partition) -> str:
    return "/".join(
        f"{name}={value or _NULL_PARTITION_VALUE}"
        for name, value in zip(table.layout, partition)
    )


def _with_partition_columns(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *table.quoted_columns,
        *(f"{sql} as {name}" for name, sql in table.layout.items()),
    )


def _append_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    writer = partitioned_writer(df, *partition_by).mode("append")
    # With the default attempt ID, Hadoop would also commit task files left behind by a killed job.
    return writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
