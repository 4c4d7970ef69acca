"""Tests that approximate queries meet their error bounds and models beat naive baselines on held-out data."""

import math
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, pmod, when, xxhash64

from costlane.models import anomalies, forecast
from costlane.models.regression import LogLinearModel
from costlane.operators.allocation import allocate
from costlane.queries import allocation, allocation_sql, costs, freight, models
from costlane.sources.tables import TableFolder
from tests.support.builders import create_df
from tests.support.compare import collect_tuples


def _relative_mae(pairs, guess=None):
    """Return the MAE on non-null actuals divided by that of the constant baseline `guess` (default: the median)."""
    assert all(math.isfinite(predicted) for _, predicted in pairs)
    labeled_pairs = [
        (float(actual), predicted) for actual, predicted in pairs if actual is not None
    ]
    guess = median(actual for actual, _ in labeled_pairs) if guess is None else guess
    mae = fmean(abs(actual - predicted) for actual, predicted in labeled_pairs)
    return mae / fmean(abs(actual - guess) for actual, _ in labeled_pairs)


def test_overhead_estimate_is_within_rounding_tolerance(spark, data_dir, duck):
    exact = {
        row[:2]: row[2:]
        for row in duck.sql(allocation_sql.EXACT_DEPARTMENT_OVERHEAD).fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(
            allocation.estimate_department_overhead(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for key, (pair_count, amount) in exact.items():
        assert estimated[key] == (
            pair_count,
            pytest.approx(float(amount), abs=0.02 * pair_count),
        )


def test_cost_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    goods_cost_sql = f"{allocation_sql.MART_CTES} SELECT month, type_expense, goods_id, sum(amount) FROM mart GROUP BY ALL"
    costs_by_group = defaultdict(list)
    for month, expense_type, _, cost in duck.sql(goods_cost_sql).fetchall():
        costs_by_group[month, expense_type].append(cost)
    rows = collect_tuples(costs.approx_cost_quantiles(spark, data_dir))
    assert len(rows) == len(costs_by_group)
    for month, expense_type, count, min_cost, max_cost, *quantiles in rows:
        sorted_costs = sorted(costs_by_group[month, expense_type])
        assert (count, min_cost, max_cost) == (
            len(sorted_costs),
            sorted_costs[0],
            sorted_costs[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                sorted_costs[max(min_rank, 1) - 1]
                <= value
                <= sorted_costs[min(max_rank, count) - 1]
            )


def test_warehouse_reach_is_within_five_percent(spark, data_dir, duck):
    exact = duck.sql(
        """
        SELECT warehouse_id, coalesce(month, 'all'), count(*), count(DISTINCT goods_id), count(DISTINCT client_id)
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM reg_goods_location WHERE warehouse_id IS NOT NULL)
        LEFT JOIN ref_goods ON id = goods_id GROUP BY warehouse_id, ROLLUP (month)"""
    ).fetchall()
    expected = {
        row[:2]: (row[2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(freight.approx_warehouse_reach(spark, data_dir))
    } == expected


def test_finds_all_heavy_hitter_clients(spark, data_dir, duck):
    link_counts = duck.sql("""
        SELECT client_id, count(*), sum(count(*)) OVER () FROM doc_link_goods_transfers JOIN ref_goods
        ON id = goods_id WHERE client_id IS NOT NULL GROUP BY client_id""").fetchall()
    heavy_hitters = {
        (client, count, total)
        for client, count, total in link_counts
        if count >= 0.004 * total
    }
    assert (
        set(collect_tuples(freight.approx_heavy_clients(spark, data_dir)))
        == heavy_hitters
    )


def test_imputed_amounts_halve_median_baseline_error(spark, data_dir, duck):
    rows = collect_tuples(models.impute_goods_amount(spark, data_dir))
    assert (
        sorted(row[:2] for row in rows)
        == duck.sql("SELECT id, amount FROM ref_goods ORDER BY id").fetchall()
    )
    assert _relative_mae([row[1:] for row in rows]) <= 0.5


def test_predicted_transfer_costs_beat_median_baseline(spark, data_dir, duck):
    rows = collect_tuples(models.predict_transfer_cost(spark, data_dir))
    billed_costs = duck.sql("""
        SELECT DISTINCT id, (SELECT sum(amount) FROM reg_direct_expenses WHERE goods_doc_id = id)
        FROM doc_transfers ORDER BY id""").fetchall()
    assert sorted(row[:2] for row in rows) == billed_costs
    assert _relative_mae([row[1:] for row in rows]) <= 0.85


def test_predicted_transit_days_beat_training_median_baseline(spark, data_dir, duck):
    transits = duck.sql(
        """
        SELECT registrar_id, left_at, min(date) FILTER (goods_status = 3 AND date >= left_at) AS arrived_at,
               epoch(arrived_at - left_at) / 86400
        FROM (SELECT *, min(date) FILTER (goods_status = 2) OVER (PARTITION BY registrar_id) AS left_at
              FROM reg_goods_location)
        WHERE left_at IS NOT NULL AND registrar_id IN (SELECT id FROM doc_transfers) GROUP BY 1, 2"""
    ).fetchall()
    train_durations = [
        days
        for _, _, arrived_at, days in transits
        if arrived_at and arrived_at.date() < models.TRANSIT_CUTOFF
    ]
    holdout_durations = {
        (transfer_id, left_at): days
        for transfer_id, left_at, _, days in transits
        if left_at.date() >= models.TRANSIT_CUTOFF
    }
    rows = collect_tuples(models.predict_transit_days(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == pytest.approx(holdout_durations)
    assert (
        _relative_mae([row[2:] for row in rows], guess=median(train_durations)) <= 0.95
    )


def test_held_out_prediction_has_no_target_leakage(spark):
    model = LogLinearModel("cost", ["lane"], ["size"], per="size")

    def predict_first_row(cost):
        regular_rows = [
            (key, f"lane {key % 3}", float(key), key * (2.0 + key % 3))
            for key in range(1, 60)
        ]
        edge_case_rows = [(60, None, math.nan, None), (61, "lane 0", math.inf, -5.0)]
        schema = "key int, lane string, size double, cost double"
        df = create_df(
            spark, schema, [(0, "lane 0", 10.0, cost), *regular_rows, *edge_case_rows]
        )
        predictions = dict(
            collect_tuples(
                model.predict_held_out(df, "key").select("key", "prediction")
            )
        )
        assert len(predictions) == 62 and all(map(math.isfinite, predictions.values()))
        return predictions[0]

    baseline_prediction = predict_first_row(20.0)
    assert baseline_prediction == pytest.approx(20.0, rel=0.1)
    assert predict_first_row(1e9) == pytest.approx(baseline_prediction)


def test_five_client_segments_explain_most_variance(spark, data_dir, duck):
    rows = sorted(collect_tuples(models.segment_clients(spark, data_dir)))
    clients = duck.sql(
        """
        SELECT client_id, count(*), count(DISTINCT receipt_id), coalesce(sum(amount) FILTER (amount > 0), 0)
        FROM ref_goods WHERE client_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    assert [row[:4] for row in rows] == clients
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    clusters = [features[segments == segment_id] for segment_id in range(5)]
    assert set(segments) == set(range(5))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.3 * (features**2).sum()
    )


def test_forecast_beats_naive_and_mean_baselines(spark, data_dir):
    activity_df = forecast.monthly_activity(TableFolder(spark, data_dir))
    actuals = {
        row[:2]: row[2] for row in collect_tuples(activity_df) if row[2] is not None
    }
    cutoff_month = max(month for _, month in actuals) - 3
    forecasts_df = forecast.forecast_expenses(
        activity_df.filter(col("month_number") <= cutoff_month), months_ahead=3
    )
    errors, naive_errors, mean_errors = [], [], []
    for department, horizon, predicted in collect_tuples(
        forecasts_df.select("department_id", "months_ahead", "forecast")
    ):
        actual = actuals.get((department, cutoff_month + horizon), 0)
        errors.append(abs(actual - predicted))
        naive_errors.append(abs(actual - actuals.get((department, cutoff_month), 0)))
        first_month = min(
            month for row_department, month in actuals if row_department == department
        )
        mean_errors.append(
            abs(
                actual
                - fmean(
                    actuals.get((department, n), 0)
                    for n in range(first_month, cutoff_month + 1)
                )
            )
        )
    assert fmean(errors) < min(fmean(naive_errors), fmean(mean_errors))


def test_forecast_month_ignores_misdated_expense_and_intervals_scale_with_expenses(
    spark,
):
    first_month = 2020 * 12
    scales = {"small": 10.0, "large": 1000.0}
    rows = [
        (name, first_month + n, scale * (2 + n % 3), 0)
        for name, scale in scales.items()
        for n in range(36)
    ]
    rows += [("closed long ago", first_month, 5.0, 0), ("small", 2052 * 12, 30.0, 0)]
    activity_df = create_df(
        spark,
        "department_id string, month_number int, expenses double, dispatches bigint",
        rows,
    )
    forecasts = {
        row.department_id: row
        for row in forecast.forecast_expenses(activity_df, months_ahead=1).collect()
    }
    assert {name: row.month for name, row in forecasts.items()} == dict.fromkeys(
        [*scales, "closed long ago"], "2023-01"
    )
    small_width, large_width = (
        forecasts[name].high - forecasts[name].low for name in scales
    )
    assert large_width == pytest.approx(100 * small_width, rel=0.1)
    assert all(row.low >= 0 for row in forecasts.values())


def test_forecasts_three_months_per_department_with_prediction_intervals(
    spark, data_dir
):
    rows = models.forecast_department_expenses(spark, data_dir).collect()
    assert len(rows) == 3 * len({row.department_id for row in rows}) > 0
    assert all(row.low <= row.forecast <= row.high for row in rows)


def test_flags_injected_cost_anomalies_with_few_false_positives(spark, data_dir):
    tables = TableFolder(spark, data_dir)
    is_injected = pmod(xxhash64("goods_id"), 100) == 0
    shares_df = (
        allocate(tables)
        .shares()
        .withColumn("amount", col("amount") * when(is_injected, 100).otherwise(1))
    )
    scored_df = anomalies.score_allocations(shares_df, tables)
    anomaly_rates = dict(
        collect_tuples(
            scored_df.groupBy(is_injected).agg(avg(col("is_anomaly").cast("int")))
        )
    )
    assert anomaly_rates[True] > 0.9
    assert anomaly_rates[False] < 0.05
