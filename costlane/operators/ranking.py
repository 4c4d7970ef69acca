"""Join charges to basis rows and rank the resulting pairs within each group, by share and then by recipient.

Both classes take the charges and basis prepared by :func:`costlane.operators.split.compute_weight_totals`. Their
``pairs`` include the rounded ``_share``, and ``ranked`` adds the group's share total (``_shares``) and the number
of preceding pairs (``_ahead``).

A pool that fits in one task is ranked with a window function. A pool can also span a whole month of freight, which
is too large for one task. Its basis is then range-partitioned by recipient into buckets (``_stripe``), and pairs are
counted per *cell*: a combination of group, share and bucket. The counts identify the cutoff cell, where the leftover
rounding steps run out, so only the pairs in that cell and in the first cell need sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, struct, when

from costlane.functions import money
from costlane.operators.groups import (
    running_sum,
    assign_range_buckets,
    aggregate_by_key,
    with_preceding_aggregates,
)
from costlane.runtime import (
    broadcast_if_small,
    computed_once,
    materialize,
    estimate_task_count,
)

if TYPE_CHECKING:
    from costlane.operators.split import SplitRule

_RANK_BUCKET_KEYS = ["_group", "_share", "_stripe"]


class SingleTaskPools:
    """Pools that each fit in one task. Both sides are partitioned by pool, so the pairs need no further shuffle."""

    def __init__(
        self, charges: DataFrame, basis: DataFrame, rule: SplitRule, pair_count: int
    ):
        self._rule = rule
        num_partitions = estimate_task_count(basis.sparkSession, pair_count)
        self._charges, self._basis = (
            df.repartition(num_partitions, *rule.pool) for df in (charges, basis)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        # A sort-merge join emits the pairs ordered by pool, which leaves little sorting for the window.
        return _join_charges_to_basis(
            self._charges.hint("merge"), self._basis, self._rule
        )

    def ranked(self, exactly: bool) -> DataFrame:
        """Return the pairs with their exact rank regardless of ``exactly``, as it costs nothing extra here."""
        keys = [*self._rule.pool, "_group"]
        order = [desc("_share"), *_tiebreak_order(self._rule)]
        group_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        share_total = expr("sum(_share * _copies)").over(group_window)
        return self.pairs.withColumns(
            {"_shares": share_total, "_ahead": _count_preceding_copies(keys, order)}
        )


class BucketedPools:
    """Pools too large for one task. The basis is range-bucketed, and the charges are broadcast if small enough."""

    def __init__(
        self,
        charges: DataFrame,
        charge_count: int,
        basis: DataFrame,
        rule: SplitRule,
        pair_count: int,
    ):
        self._rule = rule
        self._charges = charges
        self._charge_count = charge_count
        self._basis = basis
        self._tasks = estimate_task_count(basis.sparkSession, pair_count)

    @cached_property
    def pairs(self) -> DataFrame:
        return self._paired(self._charges)

    def ranked(self, exactly: bool) -> DataFrame:
        """Return the pairs with exact ranks if ``exactly``, otherwise with ranks that yield the same adjustments."""
        ranked = self._rank_all_cells() if exactly else self._ranked_in_deciding_cells
        return ranked.select(*self.pairs.drop("_stripe").columns, "_shares", "_ahead")

    @computed_once
    def _stripes(self) -> DataFrame:
        """The range-bucketed basis. Recomputing it would change the bucket bounds and invalidate the cell counts."""
        order = [
            *self._rule.pool,
            *(asc_nulls_last(name) for name in self._rule.recipient),
        ]
        # One recipient's rows may span several buckets, unless additional tie-breakers define their order.
        order += [] if self._rule.more_ties else ["_member"]
        return assign_range_buckets(self._basis, order, self._tasks).withColumnRenamed(
            "stripe", "_stripe"
        )

    def _paired(self, charges: DataFrame) -> DataFrame:
        return _join_charges_to_basis(
            broadcast_if_small(charges, self._charge_count), self._stripes, self._rule
        )

    def _cells(self) -> DataFrame:
        """Return one row per cell: its pair count, the pair count of preceding cells and its group's share total."""
        cells = materialize(
            self.pairs.groupBy(*_RANK_BUCKET_KEYS, "_target", "_pairs").agg(
                F.sum("_copies").alias("_cell_pairs")
            )
        )
        cell_offsets = with_preceding_aggregates(
            cells,
            ["_group"],
            [desc("_share"), "_stripe"],
            _cell_ahead=running_sum("_cell_pairs"),
        )
        group_totals = aggregate_by_key(
            cells, ["_group"], _shares=expr("sum(_share * _cell_pairs)")
        )
        return cell_offsets.join(
            broadcast_if_small(group_totals, self._charge_count), "_group"
        )

    def _rank_all_cells(self) -> DataFrame:
        preceding_count = col("_cell_ahead") + _count_preceding_copies(
            _RANK_BUCKET_KEYS, _tiebreak_order(self._rule)
        )
        return self.pairs.join(
            self._cells().drop("_target", "_pairs"), _RANK_BUCKET_KEYS
        ).withColumn("_ahead", preceding_count)

    @computed_once
    def _ranked_in_deciding_cells(self) -> DataFrame:
        """Rank the first cell and the *cutoff* cell, where the leftover rounding steps run out.

        All other pairs skip the shuffle and get a placeholder rank on their side of the cutoff.
        """
        sort_key = struct((-col("_share")).alias("lower_share"), "_stripe")
        residual = col("_target") - col("_shares")
        remaining_steps = money.split_residual(
            residual, col("_pairs"), self._rule.step
        ).leftover_steps - col("_cell_ahead")
        is_cutoff = (remaining_steps >= 0) & (remaining_steps < col("_cell_pairs"))
        cutoffs = aggregate_by_key(
            self._cells(),
            ["_group", "_shares"],
            _first=F.min(sort_key),
            _cutoff=F.min(when(is_cutoff, sort_key)),
            _cutoff_ahead=F.min(when(is_cutoff, col("_cell_ahead"))),
        )
        pairs = self._paired(materialize(self._charges.join(cutoffs, "_group")))

        in_first = sort_key == col("_first")
        in_cutoff = sort_key == col("_cutoff")
        cell_offset = when(in_first, 0).otherwise(col("_cutoff_ahead"))
        ranked_pairs = pairs.filter(in_first | in_cutoff).withColumn(
            "_ahead",
            cell_offset
            + _count_preceding_copies(_RANK_BUCKET_KEYS, _tiebreak_order(self._rule)),
        )
        other_pairs = pairs.filter(~in_first & ~in_cutoff).withColumn(
            "_ahead", when(sort_key < col("_cutoff"), 1).otherwise(col("_pairs"))
        )
        return ranked_pairs.unionByName(other_pairs)


def _join_charges_to_basis(
    charges: DataFrame, basis: DataFrame, rule: SplitRule
) -> DataFrame:
    share = money.rounded_share(
        col("_amount"), col("_weight"), col("_weight_total"), rule.step, col("_rate")
    )
    return (
        charges.join(basis, list(rule.pool)).withColumn("_share", share).drop("_rate")
    )


def _tiebreak_order(rule: SplitRule) -> list[Column]:
    return [asc_nulls_last(name) for name in (*rule.recipient, *rule.more_ties)]


def _count_preceding_copies(keys: Sequence[str], order: Sequence[Column]) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_copies").over(running_window) - col("_copies")
