"""Skew-tolerant group totals and running aggregates.

A window function processes an entire group in one task. These operators return the same results while keeping
large groups distributed across many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from costlane.runtime import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    estimate_task_count,
    get_task_row_limit,
)


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be combined; null represents an empty input."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, partial_result: Column) -> Column:
        """Aggregate over ``window`` and combine the result with ``partial_result``."""
        return self.combine(self.aggregate(self.value).over(window), partial_result)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    dfs = list(dfs)
    # Each union analyses its whole plan, so build a balanced tree of unions rather than a linear chain.
    middle = len(dfs) // 2
    return (
        union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
        if middle
        else dfs[0]
    )


def groups_fit_in_tasks(rows: DataFrame, row_count: int, keys: Sequence[str]) -> bool:
    """Return whether every group is within the per-task row limit. Small inputs are not scanned."""
    row_limit = get_task_row_limit(rows.sparkSession)
    if row_count <= row_limit or not keys:
        return row_count <= row_limit
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > row_limit)
        .isEmpty()
    )


def max_rows_by_value(
    rows: DataFrame, row_count: int, column: str
) -> Mapping[str, int]:
    """Return an upper bound on the row count per value of a low-cardinality column. Small inputs are not scanned."""
    if row_count <= get_task_row_limit(rows.sparkSession):
        return defaultdict(lambda: row_count)
    return defaultdict(int, rows.groupBy(column).count().collect())


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table that may be skewed on that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Grouping by
    a struct stops the join from reusing the aggregate's partitioning, which would prevent that optimization.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The join keys appear once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The input is scanned twice."""
    return join_null_safe(
        rows, materialize_lookup(aggregate_by_key(rows, keys, **aggregates)), keys
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_record = F.max(struct(*order_by, *value_cols)).alias("_last")
    return rows.groupBy(*keys).agg(latest_record).select(*keys, "_last.*")


def assign_range_buckets(
    rows: DataFrame, order_by: Sequence[Column | str], num_buckets: int
) -> DataFrame:
    """Range-partition rows into buckets of roughly equal size, with the bucket ID in a ``stripe`` column.

    The range boundaries are sampled, so the result is materialized to give every reader the same buckets.
    """
    return materialize(
        rows.repartitionByRange(num_buckets, *order_by).withColumn(
            "stripe", spark_partition_id()
        )
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``order_by`` should be unique within a group. A plain window is used if every group fits in one task.
    """
    rows, metrics = materialize_with_metrics(rows)
    if not groups_fit_in_tasks(rows, metrics.rows, keys):
        bucketed_df = assign_range_buckets(
            rows,
            [*keys, *order_by],
            estimate_task_count(rows.sparkSession, metrics.rows),
        )
        return _with_preceding_aggregates_bucketed(
            bucketed_df, keys, order_by, measures
        )
    row_window = _preceding_rows_window(keys, order_by)
    return rows.withColumns(
        {
            name: measure.over(row_window, lit(None))
            for name, measure in measures.items()
        }
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregates_bucketed(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per bucket and combine them with the aggregate of the group's preceding buckets."""
    bucket_window = _preceding_rows_window(keys, ["stripe"])
    prefix_aggregates_df = (
        bucketed_df.groupBy(*keys, "stripe")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumn("_continues", count("*").over(bucket_window) > 0)
        .withColumns(
            {
                name: measure.aggregate(name).over(bucket_window)
                for name, measure in measures.items()
            }
        )
        .filter("_continues")
        .select(*keys, "stripe", struct(*measures).alias("_carried"))
    )
    row_window = _preceding_rows_window([*keys, "stripe"], order_by)
    running_exprs = {
        name: measure.over(row_window, col("_carried")[name])
        for name, measure in measures.items()
    }
    # Only one group can span each bucket boundary, so at most one row per bucket is broadcast.
    joined_df = join_null_safe(
        bucketed_df, broadcast(prefix_aggregates_df), [*keys, "stripe"], "left"
    )
    return joined_df.withColumns(running_exprs).drop("stripe", "_carried")
