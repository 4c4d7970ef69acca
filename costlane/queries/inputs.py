"""Helpers for creating and reading the stores used by the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from costlane.catalog.specs import Source, Table
from costlane.runtime import new_work_folder
from costlane.sources.store import Store
from costlane.sources.tables import TableFolder, TableReader, resolve_table


def create_working_copy(
    tables: TableFolder, required_sources: Iterable[Source] = ()
) -> Store:
    """Create a store that is seeded from ``tables`` and receives all writes. Only ``required_sources`` must exist."""
    tables.require(required_sources)
    return Store(tables.spark, new_work_folder(tables.spark, "store"), seed=tables)


def create_empty_store(tables: TableFolder, output_dir: str | None = None) -> Store:
    """Create a store for a job's output tables in ``output_dir``, defaulting to a new work folder."""
    return Store(tables.spark, output_dir or new_work_folder(tables.spark, "store"))


def read_declared_columns(tables: TableReader, table_spec: Source | Table) -> DataFrame:
    """Read a table's declared columns, excluding partition columns."""
    return tables.read(table_spec).select(*resolve_table(table_spec).columns)
