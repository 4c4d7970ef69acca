"""Types for declaring sources, table schemas and cascade delete rules."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import cached_property
from typing import ClassVar

from costlane.functions.money import MONEY
from costlane.functions.months import month_label_sql, utc_day_sql


class FieldType(StrEnum):
    """The logical data type of a field."""

    UUID = "uuid"
    TEXT = "text"
    DATETIME = "datetime"
    MONEY = "money"
    DOUBLE = "double"
    INT = "int"
    BOOLEAN = "boolean"


SPARK_TYPES = {
    FieldType.UUID: "string",
    FieldType.TEXT: "string",
    FieldType.DATETIME: "timestamp_ntz",
    FieldType.MONEY: MONEY,
    FieldType.DOUBLE: "double",
    FieldType.INT: "int",
    FieldType.BOOLEAN: "boolean",
}

# Metadata and partition columns added during ingestion and on write.
RESERVED_NAMES = (
    "created_at",
    "package_id",
    "block_pos",
    "month",
    "load_month",
    "part",
)

MONTH_PARTITIONS = {"month": month_label_sql("date")}
LOAD_MONTH_PARTITIONS = {"load_month": month_label_sql(utc_day_sql("created_at"))}
RECEIVED_MONTH_PARTITIONS = {"month": month_label_sql(utc_day_sql("received_at"))}


@dataclass(frozen=True)
class Table:
    """The schema and partitioning of a stored table.

    Attributes:
        name: the table's directory name in the store.
        columns: ordered mapping of column names to Spark types.
        partitions: SQL expressions for the derived string partition columns, used for pruning and partition overwrite.
    """

    name: str
    columns: Mapping[str, str]
    partitions: Mapping[str, str] = field(default_factory=dict)

    WHOLE: ClassVar[tuple[str]] = ("all",)

    @property
    def layout(self) -> Mapping[str, str]:
        """The physical partitioning. Defaults to one partition, since Spark can only overwrite partitions safely."""
        return self.partitions or {"part": f"'{self.WHOLE[0]}'"}

    @property
    def quoted_columns(self) -> list[str]:
        return [f"`{name}`" for name in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {spark_type}" for name, spark_type in self.columns.items()
        )


@dataclass(frozen=True)
class Field:
    """A column definition and its upstream JSON key."""

    name: str
    kind: FieldType
    json_key: str
    max_length: int | None = None
    key: bool = False


@dataclass(frozen=True)
class Source:
    """A table loaded from change packages.

    Attributes:
        table_name: the target table name.
        source_name: the upstream name used in blocks and tombstones.
        fields: column definitions. The first identifies the object or document that owns a row.
        by_month: whether to partition by the month of the ``date`` column.
        large: whether the table grows with freight volume. If so, it is partitioned by load month unless ``by_month``.
        scope_width: the number of leading columns in the *scope* key. Rows in a scope are always replaced together.
    """

    table_name: str
    source_name: str
    fields: tuple[Field, ...]
    by_month: bool = False
    large: bool = False
    scope_width: int = 1

    def __post_init__(self) -> None:
        if not all(
            name.isidentifier() for name in (self.table_name, *self.table.columns)
        ):
            raise ValueError(
                f"the table and column names of {self.table_name} must be plain identifiers"
            )
        names = [*(column.name for column in self.fields), *RESERVED_NAMES]
        if len(set(names)) != len(names):
            raise ValueError(
                f"{self.table_name} declares a column twice, or one of {', '.join(RESERVED_NAMES)}"
            )
        if not self.scope or not set(self.scope) <= set(self.key):
            raise ValueError(
                f"the scope of {self.table_name} must be part of its primary key"
            )
        if self.by_month and "date" not in self.key:
            raise ValueError(
                f"{self.table_name} needs a date in its primary key to be stored by month"
            )

    @property
    def owner(self) -> str:
        """The column that this source's tombstone ids are matched against."""
        return self.fields[0].name

    @property
    def scope(self) -> list[str]:
        return [column.name for column in self.fields[: self.scope_width]]

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.fields if column.key]

    @cached_property
    def table(self) -> Table:
        columns = {column.name: SPARK_TYPES[column.kind] for column in self.fields}
        partitions = (
            MONTH_PARTITIONS
            if self.by_month
            else LOAD_MONTH_PARTITIONS if self.large else {}
        )
        return Table(self.table_name, columns | {"created_at": "timestamp"}, partitions)

    def with_field(self, new_field: Field) -> Source:
        """Return a copy of the source with a column appended. The new column is null for existing rows."""
        return replace(self, fields=(*self.fields, new_field))


@dataclass(frozen=True)
class Cascade:
    """A cascade delete rule: a ``source_name`` tombstone deletes ``table_name`` rows with its id in ``column``."""

    source_name: str
    table_name: str
    column: str


@dataclass(frozen=True)
class Catalog:
    """A registry of sources and cascade rules. Supports iteration over sources and lookup by table name."""

    sources: tuple[Source, ...]
    cascades: tuple[Cascade, ...] = ()

    def __post_init__(self) -> None:
        for names in (self.source_names, [source.table_name for source in self]):
            if len(set(names)) != len(names):
                raise ValueError("a source or table name is declared twice")
        for rule in self.cascades:
            if rule.source_name not in self.source_names:
                raise ValueError(f"{rule} starts from a source that is not declared")
            if rule.column not in self[rule.table_name].table.columns:
                raise ValueError(f"{rule} names a column that is not declared")

    def __iter__(self) -> Iterator[Source]:
        return iter(self.sources)

    def __getitem__(self, table_name: str) -> Source:
        return {source.table_name: source for source in self}[table_name]

    @property
    def source_names(self) -> list[str]:
        return [source.source_name for source in self]

    def with_sources(self, *new_sources: Source) -> Catalog:
        return replace(self, sources=(*self.sources, *new_sources))

    def with_cascades(self, *new_cascades: Cascade) -> Catalog:
        return replace(self, cascades=(*self.cascades, *new_cascades))

    def deleted_by(self, source: Source) -> dict[str, set[str]]:
        """Map each delete key column of a table to the source names whose tombstones match on it."""
        source_names_by_column = {source.owner: {source.source_name}}
        for rule in self.cascades:
            if rule.table_name == source.table_name:
                source_names_by_column.setdefault(rule.column, set()).add(
                    rule.source_name
                )
        return source_names_by_column
