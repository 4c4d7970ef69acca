"""Builders for small test inputs. All IDs, names and amounts are synthetic."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlane.catalog import freight
from costlane.catalog.specs import Source
from costlane.sources.store import Store
from costlane.sources.tables import PACKAGES, TableFolder
from tests.support import one_by_one

STORED_AT = datetime(2025, 7, 1, tzinfo=UTC)
JANUARY, FEBRUARY, MARCH = (f"2025-0{month}-15T10:00:00" for month in (1, 2, 3))


def uid(label: str) -> str:
    """Return a deterministic UUID for a label. Labels that differ in their first six bytes keep their sort order."""
    prefix = label.encode()[:6].ljust(6, b"\0")
    return str(uuid.UUID(bytes=prefix + hashlib.sha256(label.encode()).digest()[:10]))


def parse_amounts(text: str) -> list[Decimal | None]:
    return [None if token == "null" else Decimal(token) for token in text.split()]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Iterable]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def make_row(**values: object) -> dict:
    """Build a raw source row keyed by column name, converting ID labels to UUIDs."""
    return {
        name: uid(value) if name.endswith("id") and value else value
        for name, value in values.items()
    }


def make_direct_expense(
    registrar: str,
    document: str,
    amount: str | None,
    date: str = JANUARY,
    **overrides: object,
) -> dict:
    defaults = {"cost_category_id": "freight", "registrar_type": "bill"}
    return make_row(
        registrar_id=registrar,
        goods_doc_id=document,
        amount=amount,
        date=date,
        **defaults | overrides,
    )


def make_overhead_expense(
    registrar: str, amount: str | None, date: str = JANUARY, **overrides: object
) -> dict:
    return make_row(
        registrar_id=registrar,
        amount=amount,
        date=date,
        **{"cost_category_id": "rent"} | overrides,
    )


def make_transfer(label: str, date: str = JANUARY, **overrides: object) -> dict:
    export_defaults = {
        "type_transfer": "Погрузка в машину",
        "out_warehouse_id": "port",
        "in_warehouse_id": "depot",
    }
    return make_row(id=label, date=date, **export_defaults | overrides)


def make_scan(
    registrar: str, good: str, date: str = JANUARY, **overrides: object
) -> dict:
    dispatch_defaults = {
        "registrar_type": "transfer",
        "goods_status": 2,
        "sender_warehouse_id": "port",
    }
    return make_row(
        registrar_id=registrar,
        goods_id=good,
        date=date,
        **dispatch_defaults | overrides,
    )


def make_block(source: Source, *rows: object) -> dict:
    return {"НаименованиеМетаданных": source.source_name, "Данные": list(rows)}


def tombstones(source: Source, *labels: str) -> dict:
    return make_block(
        freight.DELETION_QUEUE,
        *(
            make_row(object_id=label, name_metadata=source.source_name)
            for label in labels
        ),
    )


def body(*blocks: dict) -> str:
    return json.dumps(blocks, ensure_ascii=False)


def make_log_rows(bodies: Iterable[str | None], first_id: int = 1) -> list[tuple]:
    return [
        (package_id, STORED_AT + timedelta(hours=package_id), payload)
        for package_id, payload in enumerate(bodies, first_id)
    ]


def create_package_log(
    spark: SparkSession, *bodies: str | None, first_id: int = 1
) -> DataFrame:
    return create_df(spark, PACKAGES.schema, make_log_rows(bodies, first_id))


def build_state(rows_by_source: Mapping[Source, Iterable[dict]]) -> one_by_one.State:
    return {
        source.table_name: [
            one_by_one.cast_row(row, source) | {"created_at": STORED_AT}
            for row in raw_rows
        ]
        for source, raw_rows in rows_by_source.items()
    }


def create_seeded_store(
    spark: SparkSession, folder: Path, rows_by_source: Mapping[Source, Iterable[dict]]
) -> Store:
    seed_dir = one_by_one.write_state(folder / "seed", build_state(rows_by_source))
    return Store(spark, str(folder / "store"), TableFolder(spark, str(seed_dir)))


def build_two_shipment_dataset() -> dict[Source, list[dict]]:
    """Build two shipments from the port: goods a and b in January, c in February. Each month has every expense kind."""
    return {
        freight.COUNTRIES: [
            make_row(id="origin", name="КИТАЙ"),
            make_row(id="abroad", name="УЗБЕКИСТАН"),
        ],
        freight.DEPARTMENTS: [make_row(id="east"), make_row(id="west")],
        freight.WAREHOUSES: [
            make_row(id="port", country_id="origin", department_id="east"),
            make_row(id="depot", country_id="abroad", department_id="west"),
        ],
        freight.GOODS: [
            make_row(id="a", amount="1"),
            make_row(id="b", amount="3"),
            make_row(id="c", amount="5"),
        ],
        freight.TRANSFERS: [make_transfer("t1"), make_transfer("t2", FEBRUARY)],
        freight.TRANSFER_LINKS: [
            make_row(transfer_id=label, goods_id=good)
            for label, good in (("t1", "a"), ("t1", "b"), ("t2", "c"))
        ],
        freight.LOCATIONS: [
            make_scan("t1", "a"),
            make_scan("t1", "b"),
            make_scan("t2", "c", FEBRUARY),
        ],
        freight.DIRECT_EXPENSES: [
            make_direct_expense("d1", "t1", "100"),
            make_direct_expense("d2", "t2", "7", FEBRUARY),
        ],
        freight.WAREHOUSE_EXPENSES: [
            make_overhead_expense("w1", "40", department_id="east"),
            make_overhead_expense("w2", "8", FEBRUARY, department_id="east"),
        ],
        freight.GENERAL_EXPENSES: [
            make_overhead_expense("g1", "20"),
            make_overhead_expense("g2", "9", FEBRUARY),
        ],
    }
