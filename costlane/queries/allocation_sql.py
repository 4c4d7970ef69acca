"""Naive DuckDB SQL reference queries for allocations: every expense-goods pair is generated and ranked in a window."""

DIRECT = "'Прямые расходы'"
WAREHOUSE = "'Складские расходы'"
GENERAL = "'Общие расходы'"
MART_KEY = "type_expense, registrar_id, goods_id, department_id, cost_category_id, date"

_SETTLEMENT_KEY = "type_expense, registrar_id, cost_category_id, goods_doc_id, date"
_EXPENSE_KEY = (
    "type_expense, registrar_id, cost_category_id, date, goods_doc_id, registrar_type"
)
_WEIGHT_TOTAL_KEY = f"type_expense, month, registrar_id, goods_doc_id, if(type_expense = {DIRECT}, cost_category_id, NULL)"


def _to_units_sql(money_expr: str) -> str:
    return f"CAST(CAST({money_expr} AS DECIMAL(30, 4)) * 10000 AS HUGEINT)"


def _to_money_sql(units_expr: str, precision: int = 18) -> str:
    return f"CAST(CAST({units_expr} AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL({precision}, 4))"


def _round_sql(double_expr: str, scale: int) -> str:
    return f"round(CAST(CAST({double_expr} AS VARCHAR) AS DECIMAL(38, 24)), {scale})"


# a * w / total, rounded to whole cents with ties away from zero. All three inputs are in units of 0.0001.
_SHARE = "sign(a * w) * sign(total) * ((2 * abs(a * w) + 100 * abs(total)) // (200 * abs(total))) * 100"
_CORRECTION = """
    sign(gap) * ((abs(gap) // 100 // n + if(share_rank <= abs(gap) // 100 % n, 1, 0)) * 100
                 + if(share_rank = 1, abs(gap) % 100, 0))"""

EXPENSES = f"""
    SELECT *, strftime(date, '%Y-%m') AS month
    FROM (
        SELECT {DIRECT} AS type_expense, registrar_id, cost_category_id, date, amount,
               goods_doc_id, registrar_type
        FROM reg_direct_expenses
        UNION ALL BY NAME
        SELECT {WAREHOUSE} AS type_expense, registrar_id, cost_category_id, date, amount,
               department_id AS payer_id
        FROM reg_warehouse_expenses
        UNION ALL BY NAME
        SELECT {GENERAL} AS type_expense, registrar_id, cost_category_id, date, amount
        FROM reg_general_expenses
    )"""

_DISPATCHES = """
    SELECT strftime(scan.date, '%Y-%m') AS month, sender.department_id, scan.goods_id, good.amount AS weight
    FROM reg_goods_location scan, ref_warehouses sender, ref_goods good, doc_transfers header
    WHERE scan.goods_status = 2 AND sender.id = scan.sender_warehouse_id AND header.id = scan.registrar_id
      AND good.id = scan.goods_id AND good.amount IS NOT NULL
      AND sender.department_id IN (SELECT id FROM ref_departments)"""

_LOADINGS = """
    WITH places AS (
        SELECT place.id, place.department_id, country.name = 'КИТАЙ' AS at_origin
        FROM ref_warehouses place JOIN ref_countries country ON country.id = place.country_id
    )
    SELECT strftime(header.date, '%Y-%m') AS month, origin.department_id, link.goods_id, good.amount AS weight
    FROM doc_transfers header, places origin, doc_link_goods_transfers link, ref_goods good
    WHERE header.type_transfer = 'Погрузка в машину' AND origin.id = header.out_warehouse_id
      AND origin.at_origin AND header.in_warehouse_id IN (SELECT id FROM places WHERE NOT at_origin)
      AND link.transfer_id = header.id AND good.id = link.goods_id AND good.amount IS NOT NULL"""


def _build_mart_ctes(
    direct_weight: str = "good.amount", total_over: str = _WEIGHT_TOTAL_KEY
) -> str:
    """Build a WITH clause defining ``expenses``, the ``weighed`` and ``settled`` expense-goods pairs, and ``mart``."""
    return f"""
    WITH expenses AS ({EXPENSES}),
    carried AS (
        SELECT header.id, header.date AS transfer_date, origin.department_id, link.goods_id,
               CAST({direct_weight} AS DECIMAL(18, 4)) AS weight
        FROM doc_transfers header, ref_warehouses origin, doc_link_goods_transfers link, ref_goods good
        WHERE origin.id = header.out_warehouse_id AND link.transfer_id = header.id AND good.id = link.goods_id
    ),
    pairs AS (
        SELECT e.*, b.department_id, b.goods_id, b.weight, b.transfer_date
        FROM expenses e JOIN carried b ON b.id = e.goods_doc_id
        UNION ALL
        SELECT e.*, b.department_id, b.goods_id, b.weight, NULL
        FROM expenses e JOIN ({_DISPATCHES}) b ON b.month = e.month AND b.department_id = e.payer_id
        UNION ALL
        SELECT e.*, b.department_id, b.goods_id, b.weight, NULL
        FROM expenses e JOIN ({_LOADINGS}) b ON b.month = e.month AND e.type_expense = {GENERAL}
    ),
    weighed AS (
        SELECT *, {_to_units_sql("amount")} AS a, {_to_units_sql("weight")} AS w,
               sum({_to_units_sql("weight")}) OVER (PARTITION BY {total_over}) AS total
        FROM pairs WHERE amount IS NOT NULL AND weight IS NOT NULL
    ),
    shares AS (SELECT *, ({_SETTLEMENT_KEY}) AS settlement, {_SHARE} AS share FROM weighed WHERE total <> 0),
    targets AS (
        SELECT ({_SETTLEMENT_KEY}) AS settlement, sum({_to_units_sql("amount")}) AS target FROM expenses GROUP BY ALL
    ),
    gaps AS (
        SELECT settlement, target, count(*) AS n, target - sum(share) AS gap
        FROM shares JOIN targets USING (settlement) GROUP BY settlement, target
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY settlement
            ORDER BY share DESC, goods_id, department_id NULLS LAST, registrar_type, transfer_date
        ) AS share_rank
        FROM shares JOIN gaps USING (settlement)
    ),
    settled AS (SELECT *, {_CORRECTION} AS correction FROM ranked),
    mart AS (
        SELECT {MART_KEY}, {_to_money_sql("sum(share + correction)")} AS amount, month
        FROM settled WHERE department_id IS NOT NULL GROUP BY ALL
    )"""


MART_CTES = _build_mart_ctes()

MART_ROWS = f"{MART_CTES} SELECT {MART_KEY}, amount FROM mart"
DIRECT_ALLOCATION = f"{MART_ROWS} WHERE type_expense = {DIRECT}"
WAREHOUSE_ALLOCATION = f"{MART_ROWS} WHERE type_expense = {WAREHOUSE}"
GENERAL_ALLOCATION = f"{MART_ROWS} WHERE type_expense = {GENERAL}"

PROPORTIONAL_OVERHEAD = f"""
    {_build_mart_ctes(total_over=_SETTLEMENT_KEY)}
    SELECT {MART_KEY}, amount FROM mart WHERE type_expense <> {DIRECT}"""

_KILOGRAMS = _round_sql(
    "if(good.weight >= 0 AND good.weight < 1e12, good.weight, NULL)", 4
)
DIRECT_ALLOCATION_BY_WEIGHT = f"""
    {_build_mart_ctes(direct_weight=_KILOGRAMS)}
    SELECT {MART_KEY}, amount FROM mart WHERE type_expense = {DIRECT}"""

ORDER_TOTALS_BY_LINE = f"""
    WITH weighed AS (
        SELECT l_orderkey, l_partkey, l_suppkey, {_to_units_sql(_round_sql("o_totalprice", 2))} AS a,
               {_to_units_sql(_round_sql("l_extendedprice", 2))} AS w, sum(w) OVER (PARTITION BY l_orderkey) AS total
        FROM orders JOIN lineitem ON l_orderkey = o_orderkey
        WHERE abs(o_totalprice) < 1e12 AND abs(l_extendedprice) < 1e12
    ),
    ranked AS (
        SELECT *, count(*) OVER one_order AS n, a - sum(share) OVER one_order AS gap,
               row_number() OVER (one_order ORDER BY share DESC, l_partkey, l_suppkey) AS share_rank
        FROM (SELECT *, {_SHARE} AS share FROM weighed WHERE total <> 0)
        WINDOW one_order AS (PARTITION BY l_orderkey)
    )
    SELECT l_orderkey, l_partkey, l_suppkey, count(*) AS line_count,
           {_to_money_sql(f"sum(share + {_CORRECTION})")} AS amount
    FROM ranked GROUP BY ALL"""

CONTROL_TOTALS = f"""
    SELECT {_SETTLEMENT_KEY}, month, count(*) AS expense_rows, sum(amount)::DECIMAL(28, 4) AS total
    FROM ({EXPENSES}) GROUP BY ALL"""

DISPATCH_BASIS = f"""
    SELECT month, department_id, goods_id, count(*) AS dispatches, sum(weight)::DECIMAL(28, 4) AS basis,
           (sum(sum(weight)) OVER (PARTITION BY month, department_id))::DECIMAL(28, 4) AS department_basis
    FROM ({_DISPATCHES}) GROUP BY month, department_id, goods_id"""

EXPORT_BASIS = f"""
    SELECT month, department_id, goods_id, count(*) AS loadings, sum(weight)::DECIMAL(28, 4) AS basis,
           (sum(sum(weight)) OVER (PARTITION BY month))::DECIMAL(28, 4) AS month_basis
    FROM ({_LOADINGS}) GROUP BY month, department_id, goods_id"""

DIRECT_SHARES_EXPLAINED = f"""
    {MART_CTES}
    SELECT registrar_id, goods_doc_id, date, registrar_type, cost_category_id, goods_id, transfer_date,
           department_id, weight AS basis, {_to_money_sql("total", 28)} AS basis_total, {_to_money_sql("share")} AS share,
           share_rank, {_to_money_sql("correction")} AS correction, {_to_money_sql("share + correction")} AS amount
    FROM settled WHERE type_expense = {DIRECT}"""

SETTLEMENT_GAPS = f"""
    {MART_CTES}
    SELECT DISTINCT {_SETTLEMENT_KEY}, n AS pairs, {_to_money_sql("target", 28)} AS target,
           {_to_money_sql("target - gap", 28)} AS shares_sum, {_to_money_sql("gap", 28)} AS gap,
           (abs(gap) // 100 // n)::BIGINT AS even_cents, (abs(gap) // 100 % n)::BIGINT AS leftover_cents,
           {_to_money_sql("abs(gap) % 100")} AS sub_cent_rest
    FROM settled"""

RECONCILIATION = f"""
    {MART_CTES},
    posted AS (
        SELECT type_expense, registrar_id, cost_category_id, date, coalesce(sum(amount), 0) AS posted
        FROM expenses GROUP BY ALL
    )
    SELECT type_expense, registrar_id, cost_category_id, date, posted::DECIMAL(28, 4) AS total,
           coalesce(sum(amount), 0)::DECIMAL(28, 4) AS allocated, count(amount) AS mart_rows,
           (total - allocated)::DECIMAL(28, 4) AS gap
    FROM posted LEFT JOIN mart USING (type_expense, registrar_id, cost_category_id, date)
    GROUP BY type_expense, registrar_id, cost_category_id, date, posted.posted"""

_REASON_CTES = f"""
    {MART_CTES},
    judged AS (
        SELECT ({_EXPENSE_KEY}) AS expense, min(total) AS total, bool_or(department_id IS NULL) AS homeless
        FROM weighed GROUP BY ALL
    ),
    reasons AS (
        SELECT {_EXPENSE_KEY}, amount,
               CASE WHEN amount IS NULL THEN 'null_amount' WHEN total IS NULL THEN 'no_goods'
                    WHEN total = 0 THEN 'zero_basis' WHEN homeless THEN 'no_department' END AS reason
        FROM expenses LEFT JOIN judged ON expense = ({_EXPENSE_KEY})
    )"""

UNALLOCATED_EXPENSES = f"{_REASON_CTES} SELECT * FROM reasons WHERE reason IS NOT NULL"

REJECTED_AMOUNTS = f"""
    {_REASON_CTES}
    SELECT {_EXPENSE_KEY}, goods_id, {_to_money_sql("sum(share + correction)")} AS amount, 'no_department' AS reason
    FROM settled WHERE department_id IS NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM reasons WHERE reason <> 'no_department'"""

EXACT_DEPARTMENT_OVERHEAD = f"""
    {MART_CTES}
    SELECT month, department_id, count(*) AS pairs, {_to_money_sql("sum(share + correction)", 28)} AS amount
    FROM settled WHERE type_expense = {GENERAL} AND department_id IS NOT NULL GROUP BY ALL"""
