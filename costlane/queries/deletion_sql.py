"""DuckDB SQL reference queries for applying the deletion queue."""

from collections.abc import Sequence

from costlane.catalog.freight import FREIGHT_CATALOG

# Tables included in an export, other than the deletion queue.
_TABLES = (
    "ref_goods",
    "ref_warehouses",
    "ref_departments",
    "ref_countries",
    "doc_transfers",
    "doc_link_goods_transfers",
    "reg_goods_location",
    "reg_direct_expenses",
    "reg_warehouse_expenses",
    "reg_general_expenses",
)

# (tombstone source name, target table, column matched against the tombstone's object ID)
DeleteRule = tuple[str, str, str]

_TRANSFER = "Документ.тп_ПеремещениеТовара"
_RECEIPT = "Документ.тп_ПриемТовара"
_GOOD = "Товары"
_OWN_ROW_RULES = [
    (FREIGHT_CATALOG[table].source_name, table, FREIGHT_CATALOG[table].owner)
    for table in (*_TABLES, "deleted_object")
]
_CHILD_ROW_RULES = [
    (_TRANSFER, "doc_link_goods_transfers", "transfer_id"),
    (_TRANSFER, "reg_goods_location", "registrar_id"),
    (_TRANSFER, "reg_direct_expenses", "goods_doc_id"),
    (_RECEIPT, "ref_goods", "receipt_id"),
    (_RECEIPT, "reg_goods_location", "registrar_id"),
]
_STANDARD_RULES = [*_OWN_ROW_RULES, *_CHILD_ROW_RULES]
_GOODS_CASCADE_RULES = [
    (_GOOD, "doc_link_goods_transfers", "goods_id"),
    (_GOOD, "reg_goods_location", "goods_id"),
]
_BILL_CASCADE_RULES = [
    (
        "Документ.тп_ДополнительныеРасходыНаПеремещение",
        "reg_direct_expenses",
        "registrar_id",
    )
]

_IS_DECLARED_SOURCE = f"name_metadata IN {tuple(FREIGHT_CATALOG.source_names)}"


def _is_deleted_sql(
    table: str, rules: Sequence[DeleteRule], queue: str = "deleted_object"
) -> str:
    rule_predicates = [
        f"{column} IN (SELECT object_id FROM {queue} WHERE name_metadata = '{source_name}')"
        for source_name, target_table, column in rules
        if target_table == table
    ]
    dequeue_predicates = [_IS_DECLARED_SOURCE] if table == "deleted_object" else []
    return f"coalesce({' OR '.join([*rule_predicates, *dequeue_predicates])}, false)"


def _deletion_summary_sql(
    rules: Sequence[DeleteRule], queue: str = "deleted_object"
) -> str:
    flagged_rows_sql = " UNION ALL ".join(
        f"SELECT '{table}', {FREIGHT_CATALOG[table].owner}, {_is_deleted_sql(table, rules, queue)} FROM {table}"
        for table in (*_TABLES, "deleted_object")
    )
    return f"""
    SELECT table_name, scope_id, count(*) FILTER (goes) AS rows_deleted,
           count(*) FILTER (NOT goes) AS rows_left
    FROM ({flagged_rows_sql}) marked(table_name, scope_id, goes) GROUP BY ALL HAVING rows_deleted > 0"""


def _affected_row_count_sql(rules: Sequence[DeleteRule]) -> str:
    return " + ".join(
        f"if(name_metadata = '{source_name}', (SELECT count(*) FROM {table} WHERE {column} = tombstone.object_id), 0)"
        for source_name, table, column in rules
    )


# A WITH clause that shadows each table with the rows remaining after the deletion queue is applied.
POST_DELETE_CTES = "WITH " + ", ".join(
    f"{table} AS (SELECT * FROM {table} WHERE NOT {_is_deleted_sql(table, _STANDARD_RULES)})"
    for table in _TABLES
)

DELETED_ROWS = _deletion_summary_sql(_STANDARD_RULES)

DELETED_ROWS_UNDER_EXTRA_RULES = _deletion_summary_sql(
    [*_STANDARD_RULES, *_GOODS_CASCADE_RULES, *_BILL_CASCADE_RULES]
)

DELETED_ROWS_TRANSITIVE = f"""
    WITH RECURSIVE dependents AS (
        SELECT document_id AS parent_id, '{_TRANSFER}' AS parent_name, id, '{_TRANSFER}' AS name
        FROM doc_transfers
        UNION ALL
        SELECT receipt_id, '{_RECEIPT}', id, '{_GOOD}' FROM ref_goods
    ),
    doomed AS (
        SELECT object_id, name_metadata FROM deleted_object
        UNION
        SELECT id, name FROM doomed JOIN dependents ON parent_id = object_id AND parent_name = name_metadata
    )
    {_deletion_summary_sql([*_STANDARD_RULES, *_GOODS_CASCADE_RULES], queue="doomed")}"""

TOMBSTONE_OUTCOMES = f"""
    SELECT object_id, name_metadata,
           CASE WHEN NOT {_IS_DECLARED_SOURCE} THEN 'stays_queued'
                WHEN own_rows + child_rows = 0 THEN 'no_match' ELSE 'deletes' END AS outcome,
           own_rows, child_rows
    FROM (
        SELECT *, {_affected_row_count_sql(_OWN_ROW_RULES)} AS own_rows, {_affected_row_count_sql(_CHILD_ROW_RULES)} AS child_rows
        FROM deleted_object AS tombstone
    )"""
