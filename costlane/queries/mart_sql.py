"""DuckDB SQL for the contents of the stored mart after a recalculation."""

from costlane.queries.allocation_sql import (
    DIRECT,
    GENERAL,
    MART_ROWS,
    WAREHOUSE,
    MART_CTES,
)
from costlane.queries.costs_sql import sum_cost_sql
from costlane.queries.deletion_sql import POST_DELETE_CTES

_IN_SLICE = f"type_expense = {GENERAL} AND strftime(date, '%Y-%m') = '2024-12'"

MART_FOR_PERIOD = f"{MART_ROWS} WHERE month BETWEEN '2024-06' AND '2025-06'"

MART_WITH_RECALCULATED_SLICE = f"""
    SELECT * FROM ({MART_ROWS}) WHERE NOT ({_IN_SLICE})
    UNION ALL
    SELECT * FROM ({POST_DELETE_CTES} SELECT * FROM ({MART_ROWS})) WHERE {_IN_SLICE}"""

PERIOD_REPORT = f"""
    {MART_CTES},
    calendar AS (
        SELECT strftime(first_day, '%Y-%m') AS month
        FROM generate_series(DATE '2024-05-01', DATE '2025-08-01', INTERVAL 1 MONTH) series(first_day)
    )
    SELECT month, 'ok' AS status, count(amount) AS mart_rows, {sum_cost_sql(DIRECT)} AS direct_amount,
           {sum_cost_sql(WAREHOUSE)} AS warehouse_amount, {sum_cost_sql(GENERAL)} AS general_amount
    FROM calendar LEFT JOIN mart USING (month) GROUP BY month"""
