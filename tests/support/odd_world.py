"""Generate small, deliberately dirty synthetic tables and a package log for fuzz tests.

IDs have low cardinality so that objects are frequently reposted, deleted and reinserted. The distribution is
heavily skewed towards the first ID of each entity type.
"""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path
from random import Random

from costlane.catalog import freight
from costlane.catalog.specs import Field, FieldType, Source
from costlane.queries.allocation import ORDER_LINES, ORDERS
from costlane.queries.loading import CUSTOMS_DUTIES
from costlane.sources.tables import PACKAGES
from tests.support import one_by_one
from tests.support.builders import make_block, body, make_log_rows, build_state, uid

_ID_CARDINALITIES = {
    "good": 40,
    "document": 24,
    "warehouse": 7,
    "department": 4,
    "country": 4,
    "type": 8,
    "other": 3,
}
_ID_COLUMNS_BY_ENTITY = {
    "good": ("ref_goods", "goods_id"),
    "warehouse": (
        "ref_warehouses",
        "warehouse_id",
        "out_warehouse_id",
        "in_warehouse_id",
        "sender_warehouse_id",
    ),
    "department": ("ref_departments", "department_id"),
    "country": ("ref_countries", "country_id"),
    "type": ("ref_goods_types", "goods_type_id", "parent_id", "client_id"),
    "other": ("ref_price_types", "price_type_id", "cost_category_id", "route_id"),
}
_STORED_ROW_COUNTS = {
    freight.COUNTRIES: 12,
    freight.DEPARTMENTS: 6,
    freight.WAREHOUSES: 25,
    freight.GOODS: 120,
    freight.TRANSFERS: 45,
    freight.TRANSFER_LINKS: 150,
    freight.LOCATIONS: 400,
    freight.DIRECT_EXPENSES: 120,
    freight.WAREHOUSE_EXPENSES: 40,
    freight.GENERAL_EXPENSES: 25,
    freight.DELETION_QUEUE: 10,
}
_VALUES_BY_KIND = {
    FieldType.DATETIME: (
        *(
            "2024-11-30T23:59:59.999999",
            "2024-12-01T00:00:00",
            "2024-12-08 00:00:00",
            "2024-12-08T00:00:00.5Z",
        ),
        *(
            "2024-12-31T23:59:59+05:00",
            "2025-03-09T02:30:00",
            "2025-03-31T12:00:00",
            "2025-07-01T00:00:00",
        ),
    ),
    FieldType.MONEY: (
        "0",
        "10",
        "10",
        "-10",
        "0.01",
        "0.0049",
        "33.33335",
        99.99,
        "100",
        "7e2",
        "12345678.9012",
    ),
    FieldType.DOUBLE: (0, 1.00005, 2.5, "2.5", -1, 1e12, 1e-7, 280),
    FieldType.INT: (1, 2, 2, "2", 2.0, 3, 3, 4),
    FieldType.BOOLEAN: (True, False, "ON", 0),
    FieldType.TEXT: ("a", "a ", "Я", "\U0001d11e", "\uffff", "{}", "it's"),
    "type_transfer": (
        "Погрузка в машину",
        "Погрузка в машину",
        "Погрузка в машину",
        "погрузка в машину",
    ),
    "name": ("КИТАЙ", "КИТАЙ", "Китай", "КИТАЙ "),
    "name_metadata": (
        *(
            source.source_name
            for source in (*_STORED_ROW_COUNTS, *freight.HEADER_ONLY_DOCUMENTS[:2])
        ),
        *(
            source.source_name
            for source in (
                freight.TRANSFERS,
                freight.RECEIPTS,
                freight.RECEIPTS,
                freight.GOODS,
            )
        ),
        "товары",
    ),
}
_PRICES = (
    None,
    math.nan,
    math.inf,
    1e12,
    0.0,
    1.005,
    10.0,
    10.0,
    -10.0,
    33.33,
    99999.995,
)


class _RandomDataGenerator(Random):
    def id_of(self, entity: str) -> str:
        return uid(
            f"{0 if self.random() < 0.3 else self.randrange(_ID_CARDINALITIES[entity])} {entity}"
        )

    def value(self, source: Source, field: Field) -> object:
        if not field.key and self.random() < 0.1:
            return self.choice([None, "", "\u00a0\t"])
        if field.kind != FieldType.UUID:
            return self.choice(
                _VALUES_BY_KIND.get(field.name, _VALUES_BY_KIND[field.kind])
            )
        if field.name == "object_id":
            return uid(
                f"{self.randrange(1, 24)} {self.choice(['document', 'document', 'good'])}"
            )
        name = source.table_name if field.name == "id" else field.name
        return self.id_of(
            next(
                (
                    entity
                    for entity, names in _ID_COLUMNS_BY_ENTITY.items()
                    if name in names
                ),
                "document",
            )
        )

    def rows(self, source: Source, count: int) -> list[dict]:
        """Generate up to ``count`` rows, deduplicated by key."""
        rows = [
            {field.json_key: self.value(source, field) for field in source.fields}
            for _ in range(count)
        ]
        rows_by_key = {
            one_by_one.get_column_values(
                one_by_one.cast_row(row, source), source.key
            ): row
            for row in rows
        }
        return list(rows_by_key.values())

    def sent_block(self) -> dict:
        rare_sources = [
            freight.PAYMENTS,
            freight.PRICE_TYPES,
            freight.GOODS_TYPES,
            freight.RECEIPTS,
            CUSTOMS_DUTIES,
        ]
        source = self.choice(
            [
                *_STORED_ROW_COUNTS,
                freight.DELETION_QUEUE,
                freight.GOODS,
                *rare_sources,
                *freight.HEADER_ONLY_DOCUMENTS[:2],
            ]
        )
        comments = ["fragile", " ", 7]
        rows = [
            row | {"Комментарий": self.choice(comments)}
            for row in self.rows(source, self.randrange(5))
        ]
        if rows and self.random() < 0.1:
            corrupted_row = rows[0] | {
                self.choice(source.fields).json_key: self.choice([[1], "x" * 300, None])
            }
            rows.append(self.choice([rows[0], corrupted_row, corrupted_row, 17]))
        return make_block(source, *rows)


def generate_fuzzed_bodies(seed: int, count: int) -> list[str | None]:
    rng = _RandomDataGenerator(seed)
    bodies = [
        body(*(rng.sent_block() for _ in range(rng.randrange(4)))) for _ in range(count)
    ]
    for edge_case_body in (
        None,
        "",
        "",
        "{}",
        bodies[0][:-1],
        *rng.choices(bodies[:3], k=5),
    ):
        bodies.insert(rng.randrange(len(bodies)), edge_case_body)
    return bodies


def write_fuzzed_dataset(folder: Path, seed: int = 2) -> str:
    rng = _RandomDataGenerator(seed)
    state = build_state(
        {
            source: rng.rows(source, count)
            for source, count in _STORED_ROW_COUNTS.items()
        }
    )
    for row in (row for rows in state.values() for row in rows):
        row["created_at"] -= timedelta(
            days=rng.choice([0, 30, 250]), microseconds=rng.randrange(2)
        )
    for good, weight in zip(state["ref_goods"][3:], (math.nan, math.inf)):
        good["weight"] = weight
    for country in state["ref_countries"]:
        country["name"] = {uid("0 country"): "КИТАЙ", uid("1 country"): "Китай"}.get(
            country["id"], country["name"]
        )
    one_by_one.write_state(folder, state)

    log = [
        dict(zip(PACKAGES.columns, row))
        for row in make_log_rows(generate_fuzzed_bodies(seed, 60))
    ]
    orders = [
        {"o_orderkey": key, "o_totalprice": rng.choice(_PRICES)} for key in range(30)
    ]
    order_lines = [
        dict(
            zip(
                ORDER_LINES.columns,
                (
                    rng.randrange(33),
                    *rng.choices([None, 1, 2], k=2),
                    rng.choice(_PRICES),
                ),
            )
        )
        for _ in range(200)
    ]
    for table, rows in (
        (PACKAGES, rng.sample(log, len(log))),
        (ORDERS, orders),
        (ORDER_LINES, order_lines),
    ):
        one_by_one.write_table(folder, table, rows)
    return str(folder)
