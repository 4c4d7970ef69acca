"""DuckDB SQL equivalents of the table layout and data integrity reports."""

_DATED_ROWS = """
    SELECT *, strftime(date, '%Y-%m') AS month
    FROM (
        SELECT 'reg_direct_expenses', registrar_id, date, created_at, amount FROM reg_direct_expenses
        UNION ALL
        SELECT 'reg_warehouse_expenses', registrar_id, date, created_at, amount FROM reg_warehouse_expenses
        UNION ALL
        SELECT 'reg_general_expenses', registrar_id, date, created_at, amount FROM reg_general_expenses
        UNION ALL
        SELECT 'reg_goods_location', registrar_id, date, created_at, NULL FROM reg_goods_location
        UNION ALL
        SELECT 'doc_transfers', id, date, created_at, NULL FROM doc_transfers
    ) dated(table_name, scope_id, date, created_at, amount)"""

# Maps each parent table to the foreign key columns that reference its id.
_FOREIGN_KEYS = {
    "doc_transfers": (
        "doc_link_goods_transfers.transfer_id",
        "reg_direct_expenses.goods_doc_id",
    ),
    "ref_goods": ("doc_link_goods_transfers.goods_id", "reg_goods_location.goods_id"),
    "ref_warehouses": (
        "doc_transfers.out_warehouse_id",
        "doc_transfers.in_warehouse_id",
        "reg_goods_location.warehouse_id",
        "reg_goods_location.sender_warehouse_id",
    ),
    "ref_departments": (
        "ref_warehouses.department_id",
        "reg_direct_expenses.department_id",
        "reg_warehouse_expenses.department_id",
    ),
    "ref_countries": ("ref_warehouses.country_id",),
}


def _missing_ids_sql(foreign_key: str, parent_table: str) -> str:
    table, column = foreign_key.split(".")
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN {parent_table} ON {parent_table}.id = {foreign_key} WHERE {column} IS NOT NULL GROUP BY ALL"""


MONTHLY_SUMMARY = f"""
    SELECT table_name, month, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
           sum(amount)::DECIMAL(28, 4) AS amount
    FROM ({_DATED_ROWS}) WHERE table_name <> 'reg_goods_location' GROUP BY ALL"""

DIRECT_EXPENSES_FOR_PERIOD = """
    SELECT *, strftime(date, '%Y-%m') AS month
    FROM reg_direct_expenses WHERE date >= '2024-11-01' AND date < '2025-03-01'"""

ALL_DIRECT_EXPENSES = "SELECT * FROM reg_direct_expenses"

POSTING_DELAYS = f"""
    SELECT table_name, month,
           (year(loaded) * 12 + month(loaded) - year(date) * 12 - month(date))::INT AS months_late,
           count(*) AS row_count, count(DISTINCT scope_id) AS scope_count,
           sum(amount)::DECIMAL(28, 4) AS amount
    FROM (SELECT *, make_timestamp(epoch_us(created_at)) AS loaded FROM ({_DATED_ROWS})) GROUP BY ALL"""

ORPHANS = " UNION ALL ".join(
    _missing_ids_sql(foreign_key, parent_table)
    for parent_table, foreign_keys in _FOREIGN_KEYS.items()
    for foreign_key in foreign_keys
)

DISPATCH_MISMATCHES = """
    WITH scans AS (
        SELECT registrar_id AS transfer_id, goods_id, count(*) AS scanned
        FROM reg_goods_location WHERE goods_status = 2 GROUP BY ALL
    )
    SELECT transfer_id, goods_id,
           CASE WHEN created_at IS NULL THEN 'not_linked' WHEN scanned IS NULL THEN 'not_dispatched'
                WHEN scanned > 1 THEN 'dispatched_again' END AS issue,
           coalesce(scanned, 0) AS dispatches
    FROM doc_link_goods_transfers FULL JOIN scans USING (transfer_id, goods_id)
    WHERE issue IS NOT NULL AND transfer_id IN (SELECT id FROM doc_transfers)"""

DOUBLE_POSTINGS = """
    SELECT registrar_id, goods_doc_id, date, registrar_type, cost_category_id, amount,
           lag(registrar_id) OVER alike AS earlier_registrar_id, lag(date) OVER alike AS earlier_date
    FROM reg_direct_expenses WHERE amount <> 0
    WINDOW alike AS (
        PARTITION BY goods_doc_id, cost_category_id, amount ORDER BY date, registrar_id, registrar_type
    )
    QUALIFY date <= earlier_date + INTERVAL 168 HOUR"""
