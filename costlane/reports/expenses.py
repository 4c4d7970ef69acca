"""Reports on the expense registers and their reconciliation with the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    when,
    year,
)

from costlane.catalog.mart import GENERAL
from costlane.functions.money import MONEY_SCALE, coalesce_zero, total, sum_or_zero
from costlane.functions.months import month_label, month_series, month_start
from costlane.operators.allocation import SETTLEMENT_KEY, Allocation, get_expense_rows
from costlane.operators.bases import (
    DEFAULT_POLICY,
    Policy,
    exported_goods,
    with_weights,
)
from costlane.operators.groups import with_totals
from costlane.runtime import materialize
from costlane.sources.tables import TableReader


def target_totals(expenses_df: DataFrame) -> DataFrame:
    """Return the total that allocations must sum to for each settlement group of expenses."""
    return expenses_df.groupBy(*SETTLEMENT_KEY, "month").agg(
        count("*").alias("expense_rows"), total("amount").alias("total")
    )


def weighted_basis(basis_df: DataFrame, pool_keys: list[str]) -> DataFrame:
    """Return a monthly basis with each row's total weight as ``basis`` and its pool's total as ``pool_basis``."""
    total_weight = (col("weight") * col("copies")).cast(MONEY_SCALE).alias("basis")
    weighted_df = materialize(
        basis_df.select("month", "department_id", "goods_id", "copies", total_weight)
    )
    return with_totals(weighted_df, pool_keys, pool_basis=total("basis"))


def rounding_gaps(allocation: Allocation) -> DataFrame:
    """Report each settlement group's rounding difference from its target and how it was distributed."""
    column_renames = {
        "even_steps": "even_cents",
        "leftover_steps": "leftover_cents",
        "rest": "sub_cent_rest",
    }
    return allocation.split.gaps.withColumnsRenamed(column_renames)


def reconcile(expenses_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    """Reconcile the registers with the mart by type, registrar, category and date, reporting unallocated amounts."""
    group_keys = ["type_expense", "registrar_id", "cost_category_id", "date"]
    combined_df = expenses_df.select(
        *group_keys, col("amount").alias("posted")
    ).unionByName(
        mart_df.select(*group_keys, col("amount").alias("placed")),
        allowMissingColumns=True,
    )
    posted_total = sum_or_zero("posted")
    allocated_total = sum_or_zero("placed")
    return combined_df.groupBy(*group_keys).agg(
        posted_total.alias("total"),
        allocated_total.alias("allocated"),
        count("placed").alias("mart_rows"),
        (posted_total - allocated_total).cast(MONEY_SCALE).alias("gap"),
    )


def category_trend(expenses_df: DataFrame) -> DataFrame:
    """Return each category's monthly expenses, zero-filling gaps, with month-over-month change and year to date."""
    category_keys = ["type_expense", "cost_category_id"]
    category_window = Window.partitionBy(*category_keys).orderBy("first_day")
    ytd_window = Window.partitionBy(*category_keys, year("first_day")).orderBy(
        "first_day"
    )
    fill_end_month = coalesce(
        add_months(lead("first_day").over(category_window), -1), "first_day"
    )
    amount = col("amount")
    return (
        expenses_df.filter(amount.isNotNull())
        .groupBy(*category_keys, month_start("date").alias("first_day"))
        .agg(total("amount").alias("amount"))
        .select(
            *category_keys,
            "amount",
            col("first_day").alias("posted_in"),
            fill_end_month.alias("until"),
        )
        .withColumn("first_day", explode(month_series("posted_in", "until")))
        .withColumn(
            "amount", coalesce_zero(when(col("first_day") == col("posted_in"), amount))
        )
        .select(
            *category_keys,
            month_label("first_day").alias("month"),
            "amount",
            (amount - lag(amount).over(category_window))
            .cast(MONEY_SCALE)
            .alias("month_change"),
            F.sum(amount).over(ytd_window).cast(MONEY_SCALE).alias("year_to_date"),
        )
    )


def estimate_overhead(
    tables: TableReader, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each department's monthly general expenses, to within rounding, without joining expenses to goods.

    Each department receives its weight-based shares, plus a part of the remainder proportional to its share of
    the month's loadings.
    """
    department_totals_df = (
        with_weights(exported_goods(tables, policy=policy), tables, policy)
        .groupBy("month", "department_id")
        .agg(
            F.sum("copies").alias("loadings"),
            F.sum(col("weight") * col("copies")).alias("weight"),
        )
    )
    # Each of a registrar's expenses adds the month's weight to a shared denominator, so their shares sum to their mean.
    weight_based_amount = (
        F.sum("amount")
        if policy.strictly_proportional
        else avg(col("amount").cast("double"))
    )
    monthly_expenses_df = (
        get_expense_rows(tables, GENERAL)
        .filter(col("amount").isNotNull())
        .groupBy("month", "registrar_id")
        .agg(
            count("*").alias("expenses"),
            F.sum("amount").alias("posted"),
            weight_based_amount.alias("by_weight"),
        )
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("expenses", "posted", "by_weight")))
    )
    weight_share = col("weight").cast("double") / col("month_weight").cast("double")
    loadings_share = col("loadings") / col("month_loadings")
    estimate = (
        col("by_weight") * weight_share
        + (col("posted") - col("by_weight")) * loadings_share
    )
    return (
        with_totals(
            materialize(department_totals_df),
            ["month"],
            month_loadings=F.sum("loadings"),
            month_weight=F.sum("weight"),
        )
        .filter(col("department_id").isNotNull() & (col("month_weight") != 0))
        .join(monthly_expenses_df, "month")
        .select(
            "month",
            "department_id",
            (col("loadings") * col("expenses")).alias("pairs"),
            estimate.alias("estimate"),
        )
    )
