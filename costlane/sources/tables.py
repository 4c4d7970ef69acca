"""Read a folder that holds one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from costlane.catalog.specs import Source, Table
from costlane.functions.values import nested_literal
from costlane.runtime import run_concurrently
from costlane.sources.files import Folder

PACKAGES = Table(
    "packages", {"package_id": "bigint", "received_at": "timestamp", "body": "string"}
)

_BYTES_PER_SCAN_TASK = 128 * 2**20


class TableReader(Protocol):
    """Interface that operators use to read tables."""

    spark: SparkSession

    def __contains__(self, spec: Source | Table) -> bool:
        """Return whether the table exists."""

    def read(self, spec: Source | Table) -> DataFrame:
        """Read the table's declared columns, followed by any partition columns it is stored with."""


def resolve_table(spec: Source | Table) -> Table:
    return spec.table if isinstance(spec, Source) else spec


def create_empty_df(spark: SparkSession, spec: Source | Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    columns = resolve_table(spec).columns.items()
    null_exprs = [
        f"cast(null as {spark_type}) as `{name}`" for name, spark_type in columns
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_df_from_values(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        explode(nested_literal(values, "array<string>")).alias(column)
    )


class TableFolder:
    """A read-only folder of exported Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._present = set(self._folder.find("*.parquet"))
        if not self._present:
            raise FileNotFoundError(f"no <table>.parquet in {path}")

    def __contains__(self, spec: Source | Table) -> bool:
        return f"{resolve_table(spec).name}.parquet" in self._present

    def require(self, specs: Iterable[Source | Table]) -> None:
        """Raise ``FileNotFoundError`` if a table is missing, since results without it would be silently wrong."""
        if missing := [
            f"{resolve_table(spec).name}.parquet" for spec in specs if spec not in self
        ]:
            raise FileNotFoundError(f"no {', '.join(missing)} in {self._folder.path}")

    def read(self, spec: Source | Table) -> DataFrame:
        table = resolve_table(spec)
        self.require([table])
        return self.spark.read.schema(table.schema).parquet(
            self._folder.path_of(f"{table.name}.parquet")
        )

    def packages(self) -> DataFrame:
        """Read the package log, repartitioning it if small: bodies compress well but are expensive to validate."""
        packages_df = self.read(PACKAGES)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            self._folder.size_of("packages.parquet")
            < parallelism * _BYTES_PER_SCAN_TASK
        )
        return (
            packages_df.repartition(parallelism, "package_id")
            if is_small
            else packages_df
        )


def export_tables(
    reader: TableReader, specs: Iterable[Source | Table], output_dir: str
) -> None:
    """Export tables to a folder readable by :class:`TableFolder`. Skips missing tables and never overwrites."""

    def export_table(table: Table) -> None:
        reader.read(table).select(*table.columns).write.parquet(
            f"{output_dir}/{table.name}.parquet"
        )

    run_concurrently(
        reader.spark,
        [
            partial(export_table, resolve_table(spec))
            for spec in specs
            if spec in reader
        ],
    )
