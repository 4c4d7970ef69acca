"""DuckDB SQL reference queries for the management reports."""

from costlane.queries.allocation_sql import (
    DIRECT,
    DIRECT_ALLOCATION,
    DIRECT_ALLOCATION_BY_WEIGHT,
    EXPENSES,
    GENERAL,
    WAREHOUSE,
    MART_CTES,
)


def sum_cost_sql(kind: str) -> str:
    """Build a SQL expression that sums mart amounts for one expense kind, defaulting to zero."""
    return (
        f"coalesce(sum(mart.amount) FILTER (type_expense = {kind}), 0)::DECIMAL(28, 4)"
    )


LANDED_COSTS = f"""
    {MART_CTES}
    SELECT good.id AS goods_id, good.client_id, good.amount AS charge, {sum_cost_sql(DIRECT)} AS direct_cost,
           {sum_cost_sql(WAREHOUSE)} AS warehouse_cost, {sum_cost_sql(GENERAL)} AS general_cost,
           coalesce(sum(mart.amount), 0)::DECIMAL(28, 4) AS total_cost,
           (good.amount - total_cost)::DECIMAL(28, 4) AS margin
    FROM ref_goods good LEFT JOIN mart ON mart.goods_id = good.id
    GROUP BY good.id, good.client_id, good.amount"""

CLIENT_MARGINS = f"""
    SELECT client_id, count(*) AS goods_count, sum(good.charge)::DECIMAL(28, 4) AS charge,
           sum(good.total_cost)::DECIMAL(28, 4) AS total_cost, sum(good.margin)::DECIMAL(28, 4) AS margin,
           count(*) FILTER (good.total_cost > good.charge) AS loss_goods,
           rank() OVER (ORDER BY sum(good.margin) DESC) AS margin_rank
    FROM ({LANDED_COSTS}) good WHERE good.charge IS NOT NULL GROUP BY client_id"""

SHIFT_FROM_VALUE_TO_WEIGHT = f"""
    WITH by_value AS (SELECT goods_id AS id, sum(amount) AS one FROM ({DIRECT_ALLOCATION}) GROUP BY ALL),
    by_weight AS (SELECT goods_id AS id, sum(amount) AS other FROM ({DIRECT_ALLOCATION_BY_WEIGHT}) GROUP BY ALL)
    SELECT client_id, coalesce(sum(one), 0)::DECIMAL(28, 4) AS cost_by_value,
           coalesce(sum(other), 0)::DECIMAL(28, 4) AS cost_by_weight,
           (cost_by_weight - cost_by_value)::DECIMAL(28, 4) AS shift,
           count(*) FILTER (coalesce(other, 0) > coalesce(one, 0)) AS dearer_goods,
           count(*) FILTER (coalesce(other, 0) < coalesce(one, 0)) AS cheaper_goods
    FROM by_value FULL JOIN by_weight USING (id) JOIN ref_goods USING (id) GROUP BY client_id"""

DEPARTMENT_ROLLUP = f"""
    {MART_CTES},
    levels AS (
        SELECT (4 - bit_count(grouping(month, department_id, type_expense, cost_category_id)))::INT AS depth,
               month, department_id, type_expense, cost_category_id,
               count(DISTINCT goods_id) AS goods_count, sum(amount)::DECIMAL(28, 4) AS amount
        FROM mart GROUP BY ROLLUP (month, department_id, type_expense, cost_category_id) HAVING count(*) > 0
    )
    SELECT depth, month, department_id, type_expense, cost_category_id, name AS department_name,
           goods_count, amount
    FROM levels LEFT JOIN ref_departments ON id = department_id"""

COSTLIEST_GOODS = f"""
    {MART_CTES},
    costs AS (SELECT month, department_id, goods_id, sum(amount) AS cost FROM mart GROUP BY ALL)
    SELECT month, department_id, (row_number() OVER (peers ORDER BY cost DESC, goods_id))::INT AS cost_rank,
           goods_id, barcode, client_id, cost::DECIMAL(28, 4) AS total_cost,
           (sum(cost) OVER peers)::DECIMAL(28, 4) AS department_cost
    FROM costs JOIN ref_goods ON id = goods_id
    WINDOW peers AS (PARTITION BY month, department_id)
    QUALIFY cost_rank <= 10"""

CATEGORY_TREND = f"""
    WITH posted AS (
        SELECT type_expense, cost_category_id, date_trunc('month', date) AS first_day, sum(amount) AS spent
        FROM ({EXPENSES}) WHERE amount IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT type_expense, cost_category_id,
               unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
        FROM posted GROUP BY type_expense, cost_category_id
    ),
    filled AS (SELECT calendar.*, coalesce(spent, 0) AS spent FROM calendar NATURAL LEFT JOIN posted)
    SELECT type_expense, cost_category_id, strftime(first_day, '%Y-%m') AS month,
           spent::DECIMAL(28, 4) AS amount,
           (spent - lag(spent) OVER category)::DECIMAL(28, 4) AS month_change,
           (sum(spent) OVER this_year)::DECIMAL(28, 4) AS year_to_date
    FROM filled
    WINDOW category AS (PARTITION BY type_expense, cost_category_id ORDER BY first_day),
           this_year AS (PARTITION BY type_expense, cost_category_id, year(first_day) ORDER BY first_day)"""
