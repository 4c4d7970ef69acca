"""Forecast each department's warehouse expenses.

Each department has about a year of monthly data, too little to fit a separate model. Departments therefore share a
pooled cost per dispatch, and each has its own intercept, shrunk towards the global mean more strongly if its data is noisy.
Residual variance grows with size, so it is estimated per department and smoothed with a size-based prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    when,
    zeroifnull,
)

from costlane.catalog.freight import (
    DISPATCHED,
    LOCATIONS,
    WAREHOUSE_EXPENSES,
    WAREHOUSES,
)
from costlane.functions.months import month_number
from costlane.runtime import materialize
from costlane.sources.tables import TableReader

RECENT_MONTHS = 3

# Weight of the residual variance prior, in equivalent months of a department's own data.
NOISE_PRIOR_MONTHS = 4

# Z-score for a two-sided 80% prediction interval.
INTERVAL_Z_SCORE = 1.2816


def monthly_activity(tables: TableReader) -> DataFrame:
    """Aggregate ``expenses`` and ``dispatches`` by ``department_id`` and ``month_number``, omitting months with neither."""
    month = month_number("date").alias("month_number")
    senders = tables.read(WAREHOUSES).select(
        col("id").alias("sender_warehouse_id"), "department_id"
    )
    dispatches = (
        tables.read(LOCATIONS)
        .filter(col("goods_status") == DISPATCHED)
        .join(senders, "sender_warehouse_id")
        .select("department_id", month, "goods_status")
    )
    return (
        tables.read(WAREHOUSE_EXPENSES)
        .select("department_id", month, "amount")
        .unionByName(dispatches, allowMissingColumns=True)
        .filter(col("department_id").isNotNull())
        .groupBy("department_id", "month_number")
        .agg(
            F.sum("amount").cast("double").alias("expenses"),
            F.count("goods_status").alias("dispatches"),
        )
    )


def forecast_expenses(activity: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast the months after the last regular month for each department with expense history, with an 80% interval.

    Expected dispatches come from the same month a year earlier, falling back to the recent mean. Forecasts and
    interval bounds are clipped at zero unless the department has had a month with negative expenses.
    """
    activity = materialize(activity)
    regular_months = _find_regular_months(activity)
    last_month = regular_months[-1]
    department_stats = materialize(
        _aggregate_department_history(activity, regular_months)
    )

    pooled_slope = department_stats.agg(
        try_divide(F.sum("covariation"), F.sum("dispatch_variation"))
    ).first()
    cost_per_dispatch = max(pooled_slope[0] or 0.0, 0.0)
    intercept = col("mean_expenses") - cost_per_dispatch * col("mean_dispatches")
    residual_sum_squares = greatest(
        col("expense_variation")
        - 2 * cost_per_dispatch * col("covariation")
        + cost_per_dispatch**2 * col("dispatch_variation"),
        lit(0.0),
    )
    dof = col("months") - 1
    mean_square_expenses = col("square_size")
    relative_variance = try_divide(
        F.sum(residual_sum_squares), F.sum(dof * mean_square_expenses)
    )
    prior_variance = (
        department_stats.agg(relative_variance).first()[0] or 0.0
    ) * mean_square_expenses
    residual_variance = (residual_sum_squares + NOISE_PRIOR_MONTHS * prior_variance) / (
        dof + NOISE_PRIOR_MONTHS
    )

    moments = department_stats.agg(
        avg(intercept), var_samp(intercept) - avg(residual_variance / col("months"))
    ).first()
    mean_intercept = moments[0] or 0.0
    intercept_variance = max(moments[1] or 0.0, 0.0)
    reliability = coalesce(
        try_divide(
            lit(intercept_variance),
            intercept_variance + residual_variance / col("months"),
        ),
        lit(1.0),
    )

    target_month = last_month + col("months_ahead")
    dispatches = coalesce(
        try_element_at("dispatches_by_month", target_month - 12), "recent_dispatches"
    )
    forecast = (
        mean_intercept
        + reliability * (intercept - mean_intercept)
        + cost_per_dispatch * dispatches
    )
    margin = INTERVAL_Z_SCORE * sqrt(
        residual_variance * (1 + reliability / col("months"))
    )
    return department_stats.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(months_ahead)))
    ).select(
        "department_id",
        format_string(
            "%04d-%02d", floor(target_month / 12), target_month % 12 + 1
        ).alias("month"),
        "months_ahead",
        F.round(dispatches, 1).alias("expected_dispatches"),
        *(
            F.round(greatest(value, when(col("least_expenses") >= 0, 0.0)), 2).alias(
                name
            )
            for name, value in {
                "forecast": forecast,
                "low": forecast - margin,
                "high": forecast + margin,
            }.items()
        ),
    )


def _find_regular_months(activity: DataFrame) -> list[int]:
    """Return the months with regular bookkeeping, excluding those that contain only a few misdated expenses.

    A month is regular if both it and an adjacent month have at least a quarter of the peak count of departments with expenses.
    """
    department_counts = dict(
        activity.dropna(subset=["expenses", "month_number"])
        .groupBy("month_number")
        .count()
        .collect()
    )
    max_count = max(department_counts.values(), default=0)
    active_months = {
        month for month, count in department_counts.items() if 4 * count >= max_count
    }
    return sorted(
        {month for month in active_months if active_months & {month - 1, month + 1}}
        or active_months
        or [0]
    )


def _aggregate_department_history(
    activity: DataFrame, regular_months: list[int]
) -> DataFrame:
    """Compute statistics over each department's expense months, zero-filling missing regular months after its first."""
    month = col("month_number")
    expected_months = F.filter(
        lit(regular_months), lambda regular_month: regular_month > array_min("booked")
    )
    calendar = (
        activity.filter(col("expenses").isNotNull())
        .groupBy("department_id")
        .agg(collect_set(month).alias("booked"))
        .select(
            "department_id",
            explode(array_union("booked", expected_months)).alias("month_number"),
        )
    )
    recent_dispatches = when(
        month.isin(regular_months[-RECENT_MONTHS:]), col("dispatches")
    )
    return (
        calendar.join(activity, ["department_id", "month_number"], "left")
        .fillna(0, ["expenses", "dispatches"])
        .groupBy("department_id")
        .agg(
            F.count("*").alias("months"),
            avg("expenses").alias("mean_expenses"),
            F.min("expenses").alias("least_expenses"),
            avg(col("expenses") ** 2).alias("square_size"),
            avg("dispatches").alias("mean_dispatches"),
            regr_syy("expenses", "dispatches").alias("expense_variation"),
            regr_sxx("expenses", "dispatches").alias("dispatch_variation"),
            regr_sxy("expenses", "dispatches").alias("covariation"),
            zeroifnull(avg(recent_dispatches)).alias("recent_dispatches"),
            map_from_entries(collect_list(struct(month, "dispatches"))).alias(
                "dispatches_by_month"
            ),
        )
    )
