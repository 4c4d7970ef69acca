"""Pure-Python reference loader that validates and applies packages sequentially. The set-based load must match it."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from costlane.catalog.freight import FREIGHT_CATALOG, DELETION_QUEUE
from costlane.catalog.specs import Catalog, Field, FieldType, Source, Table

Rows = list[dict]
State = dict[str, Rows]

INVALID_VALUE = object()

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}
_BOOLEANS = {
    **dict.fromkeys(["true", "t", "yes", "y", "on", "1"], True),
    **dict.fromkeys(["false", "f", "no", "n", "off", "0"], False),
}


def is_blank(value: object) -> bool:
    return isinstance(value, str) and not value.strip()


def get_raw_value(row: dict, field: Field) -> object:
    return row.get(field.json_key, row.get(field.name))


def cast_value(value: object, field_type: FieldType) -> object:
    """Cast a JSON value to ``field_type``, returning ``INVALID_VALUE`` if the cast fails."""
    if value is None or is_blank(value):
        return None
    if isinstance(value, list | dict):
        return INVALID_VALUE
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    match field_type:
        case FieldType.TEXT:
            return text
        case FieldType.UUID:
            is_uuid = re.fullmatch(
                r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text.lower()
            )
            return text.lower() if is_uuid else INVALID_VALUE
        case FieldType.BOOLEAN:
            return _BOOLEANS.get(text.lower(), INVALID_VALUE)
        case FieldType.DATETIME:
            return _parse_timestamp_ntz(text)
    return _parse_number(text, field_type)


def _parse_timestamp_ntz(text: str) -> object:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", text, re.ASCII
    ):
        return INVALID_VALUE
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return INVALID_VALUE


def _parse_number(text: str, field_type: FieldType) -> object:
    if not re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII):
        return INVALID_VALUE
    number = Decimal(text)
    if field_type == FieldType.DOUBLE:
        return float(number) if math.isfinite(float(number)) else INVALID_VALUE
    if field_type == FieldType.INT:
        return (
            int(number)
            if -(2**31) <= number < 2**31 and number == int(number)
            else INVALID_VALUE
        )
    is_in_range = number.copy_abs() < Decimal("99999999999999.99995")
    return (
        number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if is_in_range
        else INVALID_VALUE
    )


def get_row_errors(row: object, source: Source) -> dict[str, str]:
    """Return a row's validation errors, keyed by column name."""
    if not isinstance(row, dict):
        return {"": "not_an_object"}
    errors = {}
    for field in source.fields:
        value = cast_value(get_raw_value(row, field), field.kind)
        if value is INVALID_VALUE:
            errors[field.name] = "bad_type"
        elif value is None and field.key:
            errors[field.name] = "null_key"
        elif value and field.max_length and len(value) > field.max_length:
            errors[field.name] = "too_long"
    return errors


def cast_row(row: dict, source: Source) -> dict:
    return {
        field.name: cast_value(get_raw_value(row, field), field.kind)
        for field in source.fields
    }


@dataclass
class Block:
    package_id: int
    position: int
    received_at: datetime
    name: str | None
    source: Source | None
    sent: list | None

    @property
    def rows(self) -> Rows:
        return [
            cast_row(row, self.source) | {"created_at": self.received_at}
            for row in self.sent
        ]

    @property
    def fault(self) -> str | None:
        if self.source is None:
            return "unknown_source"
        if self.sent is None:
            return "not_a_list"
        if any(get_row_errors(row, self.source) for row in self.sent):
            return "bad_row"
        keys = {get_column_values(row, self.source.key) for row in self.rows}
        return "repeated_key" if len(keys) < len(self.sent) else None


class Package:
    def __init__(
        self,
        package_id: int,
        received_at: datetime,
        body: str | None,
        catalog: Catalog = FREIGHT_CATALOG,
    ):
        self.id = package_id
        self.received_at = received_at
        self.body = body
        sources_by_name = {source.source_name: source for source in catalog}
        parsed = _parse_body(body)
        self.readable = parsed is not None
        self.blocks = []
        for position, block in enumerate(parsed or []):
            name = block.get("НаименованиеМетаданных")
            rows = block.get("Данные")
            name = name if isinstance(name, str) else None
            rows = rows if isinstance(rows, list) else None
            self.blocks.append(
                Block(
                    package_id,
                    position,
                    received_at,
                    name,
                    sources_by_name.get(name),
                    rows,
                )
            )
        self.accepted = list(takewhile(lambda block: not block.fault, self.blocks))
        rejected = self.blocks[len(self.accepted) :]
        self.status = (
            "unreadable" if parsed is None else rejected[0].fault if rejected else "ok"
        )


def _parse_body(body: str | None) -> list[dict] | None:
    try:
        parsed = json.loads(body or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(block, dict) for block in parsed)
        else None
    )


def get_column_values(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(row[name] for name in columns)


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_column_values(row, columns)].append(row)
    return groups


def accepted_blocks(
    packages: Iterable[Package], source: Source | None = None
) -> Iterator[Block]:
    return (
        block
        for package in packages
        for block in package.accepted
        if source in (None, block.source)
    )


def load_packages(
    initial_state: State,
    packages: Iterable[Package],
    catalog: Catalog = FREIGHT_CATALOG,
    *,
    deleting: bool = True,
    atomic: bool = False,
) -> State:
    """Return the state after replacing rows by scope in package order, applying queued deletes after each valid package."""
    state = {
        source.table_name: initial_state.get(source.table_name, [])
        for source in catalog
    }
    for package in packages:
        if atomic and package.status != "ok":
            continue
        for block in package.accepted:
            source, rows = block.source, block.rows
            replaced_scopes = set(group_rows(rows, *source.scope))
            retained_rows = [
                row
                for row in state[source.table_name]
                if get_column_values(row, source.scope) not in replaced_scopes
            ]
            state[source.table_name] = retained_rows + rows
        if deleting and package.status == "ok":
            _apply_deletion_queue(state, catalog)
    return state


def _apply_deletion_queue(state: State, catalog: Catalog) -> None:
    queue = group_rows(state[DELETION_QUEUE.table_name], "name_metadata")
    for source in catalog:
        if not (
            ids_to_delete := {
                row["object_id"] for row in queue.get((source.source_name,), [])
            }
        ):
            continue
        cascades = [
            rule for rule in catalog.cascades if rule.source_name == source.source_name
        ]
        targets = [
            (source.table_name, source.owner),
            *((rule.table_name, rule.column) for rule in cascades),
        ]
        for table, column in targets:
            state[table] = [
                row for row in state[table] if row[column] not in ids_to_delete
            ]
    known_sources = set(catalog.source_names)
    state[DELETION_QUEUE.table_name] = [
        row
        for row in state[DELETION_QUEUE.table_name]
        if row["name_metadata"] not in known_sources
    ]


def summarize_scopes(state: State, catalog: Catalog = FREIGHT_CATALOG) -> list[tuple]:
    summary = []
    for source in catalog:
        for (owner,), rows in group_rows(
            state[source.table_name], source.owner
        ).items():
            amounts = [
                row["amount"] for row in rows if isinstance(row.get("amount"), Decimal)
            ]
            last_date = max(
                (row["date"] for row in rows if row.get("date")), default=None
            )
            loaded_at = max(row["created_at"] for row in rows)
            total_amount = sum(amounts) if amounts else None
            summary.append(
                (
                    source.table_name,
                    owner,
                    len(rows),
                    total_amount,
                    last_date,
                    loaded_at,
                )
            )
    return summary


def get_table_rows(state: State, source: Source) -> list[tuple]:
    return [
        get_column_values(row, source.table.columns) for row in state[source.table_name]
    ]


def read_state(folder: str) -> State:
    paths = {
        source.table_name: Path(folder, f"{source.table_name}.parquet")
        for source in FREIGHT_CATALOG
    }
    return {
        name: pq.read_table(path).to_pylist() if path.exists() else []
        for name, path in paths.items()
    }


def read_log(folder: str, catalog: Catalog = FREIGHT_CATALOG) -> list[Package]:
    log = pq.read_table(Path(folder, "packages.parquet")).sort_by("package_id")
    return [Package(**row, catalog=catalog) for row in log.to_pylist()]


def write_table(folder: Path, table: Table, rows: Rows) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[spark_type] for name, spark_type in table.columns.items()}
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table.name}.parquet")


def write_state(folder: Path, state: State) -> Path:
    for name, rows in state.items():
        write_table(folder, FREIGHT_CATALOG[name].table, rows)
    return folder
