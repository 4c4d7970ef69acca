"""Allocate amounts pro rata to weighted recipients so that the allocations sum exactly to the total.

Each *charge* is joined to the *basis* rows of its *pool*. A pair's share is the charge's amount times the row's
weight divided by the total weight, rounded. Rounding leaves a residual between the shares of a *group* of charges
and the group's total. It is distributed evenly in whole rounding steps, and leftover steps go to the highest shares.

The output pairs far outnumber the charges and basis rows, so they are built last, in the task that computes
their allocations. All totals are derived from the two inputs alone. Ranking within a group depends on the
size of the pool and is implemented in :mod:`costlane.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from costlane.functions import money
from costlane.operators.groups import groups_fit_in_tasks, union_all, with_totals
from costlane.operators.ranking import BucketedPools, SingleTaskPools
from costlane.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    get_max_tasks,
    run_concurrently,
    spool,
    get_task_row_limit,
)

# Approximate maximum number of charges joined to one basis row. Pools with more charges are salted.
MAX_FAN_OUT = 64

# Slightly above the money type's maximum in units, so that floating-point error never rejects a share that fits.
_UNITS_OVERFLOW_THRESHOLD = 1.000000000001e18


@dataclass(frozen=True)
class SplitRule:
    """Column roles and rounding precision for a split.

    Attributes:
        pool: join keys between the charges and the basis.
        group: grouping keys for charges that are allocated together. A group must lie within one pool and one
            denominator.
        recipient: basis columns that identify who gets a share. They break ties, ascending and with
            nulls last.
        denominator: grouping keys for charges whose pairs share one total weight; defaults to ``group``.
        more_ties: additional tie-breaker columns from either side that order the pairs of one recipient.
        amount: the charges' money column. Charges with a null amount are not split.
        weight: the basis weight column, with at most four decimal places. Rows with a null weight are dropped.
        copies: a basis column holding the number of identical rows that each row represents.
        precision: decimal places of a share.
    """

    pool: Sequence[str]
    group: Sequence[str]
    recipient: Sequence[str]
    denominator: Sequence[str] = ()
    more_ties: Sequence[str] = ()
    amount: str = "amount"
    weight: str = "weight"
    copies: str | None = None
    precision: int = 2

    @property
    def step(self) -> int:
        return money.step_units(self.precision)


class Split:
    """Charges with their weight totals, yielding at most ``pair_count`` pairs; see :func:`compute_weight_totals`."""

    def __init__(
        self,
        rule: SplitRule,
        charges: DataFrame,
        pools: Sequence[SingleTaskPools | BucketedPools],
        incomplete_pools: Sequence[SingleTaskPools | BucketedPools],
        pair_count: int,
    ):
        self.rule = rule
        self.pair_count = pair_count
        self._charges = charges
        self._pools = pools
        self._incomplete_pools = incomplete_pools

    @property
    def has_large_pools(self) -> bool:
        return any(isinstance(pools, BucketedPools) for pools in self._pools)

    @cached_property
    def charges(self) -> DataFrame:
        """Every charge, with ``weight_total``, ``pairs`` (null without basis rows), ``incomplete`` and ``oversized``.

        ``incomplete`` is true if a recipient column is null in one of its pairs. ``oversized`` groups are not split:
        their weights nearly cancel out, so a share would overflow the money type.
        """
        extra_columns = {"pairs": col("_pool_copies"), "oversized": col("_oversized")}
        return self._charges.withColumns(extra_columns).select(
            *_result_columns(self._charges), *extra_columns
        )

    @cached_property
    def gaps(self) -> DataFrame:
        """Per group: ``pairs``, ``target``, ``shares_sum``, the rounding residual (``gap``) and its distribution."""
        group_columns = [*self.rule.group, "_pairs", "_target"]
        shares = union_all(
            pools.pairs.select(*group_columns, "_share", "_copies")
            for pools in self._pools
        )
        residual = col("_target") - col("_shares")
        distribution = money.split_residual(residual, col("_pairs"), self.rule.step)
        return (
            shares.groupBy(*group_columns)
            .agg(F.sum(col("_share") * col("_copies")).alias("_shares"))
            .select(
                *self.rule.group,
                col("_pairs").alias("pairs"),
                money.from_units("_target", money.MONEY_SCALE).alias("target"),
                money.from_units("_shares", money.MONEY_SCALE).alias("shares_sum"),
                money.from_units(residual, money.MONEY_SCALE).alias("gap"),
                distribution.even_steps.alias("even_steps"),
                distribution.leftover_steps.alias("leftover_steps"),
                money.from_units(distribution.rest_units).alias("rest"),
            )
        )

    @cached_property
    def settled(self) -> DataFrame:
        """One row per charge and basis row, with the columns of both and the ``allocated`` amount.

        ``share`` is the rounded share of one copy; ``correction`` and ``allocated`` cover all copies.
        ``weight_total`` and ``incomplete`` come from the charge.
        """
        return self._settle(
            [pools.ranked(exactly=False) for pools in self._pools]
        ).drop("share_rank")

    @cached_property
    def incomplete(self) -> DataFrame:
        """The rows of :attr:`settled` whose charge is ``incomplete``, computed without shuffling the other pools."""
        ranked_dfs = [pools.ranked(exactly=False) for pools in self._incomplete_pools]
        return self._settle(ranked_dfs).filter("incomplete").drop("share_rank")

    @cached_property
    def ranked(self) -> DataFrame:
        """Like :attr:`settled`, plus ``share_rank``, which requires shuffling all pairs of large pools."""
        return self._settle([pools.ranked(exactly=True) for pools in self._pools])

    def _settle(self, ranked_dfs: Sequence[DataFrame]) -> DataFrame:
        pairs = union_all(ranked_dfs)
        copies = col("_copies")
        residual = col("_target") - col("_shares")
        adjustment = money.residual_adjustment(
            residual, col("_pairs"), col("_ahead"), copies, self.rule.step
        )
        return pairs.select(
            *_result_columns(pairs),
            money.from_units("_share").alias("share"),
            (col("_ahead") + 1).alias("share_rank"),
            money.from_units(adjustment).alias("correction"),
            money.from_units(col("_share") * copies + adjustment).alias("allocated"),
        )


def compute_weight_totals(
    charges: DataFrame, basis: DataFrame, rule: SplitRule
) -> Split:
    """Compute the total weight for each charge, without building any pairs yet.

    Both inputs are materialized once, as the totals, the shares and the reports all read them. They must share
    no column names other than the pool keys, and no column name may start with an underscore.
    """
    (charges, charge_count, skewed_pools), basis = run_concurrently(
        charges.sparkSession,
        [
            partial(_prepare_charges, charges, rule),
            partial(_prepare_basis, basis, rule),
        ],
    )
    if skewed_pools is not None:
        charges, basis, rule = _salt_skewed_pools(charges, basis, rule, skewed_pools)
    pools, pool_metrics = materialize_with_metrics(
        _pools(charges, basis, rule),
        small_pairs=expr("zeroifnull(sum(if(_large, 0, _size)))"),
        large_pairs=expr("sum(if(_large, _size, 0))"),
        large_pools=count_if("_large"),
        incomplete_pairs=expr(
            "zeroifnull(sum(if(_incomplete and not _large, _size, 0)))"
        ),
        incomplete_pools=count_if("_incomplete"),
    )
    enriched_charges = charges.join(
        broadcast_if_small(pools.drop("_size"), pool_metrics.rows),
        list(rule.pool),
        "left",
    )
    is_splittable = (
        col("_amount").isNotNull() & (col("_weight_total") != 0) & ~col("_oversized")
    )
    enriched_charges, charge_metrics = materialize_with_metrics(
        _with_group_totals(enriched_charges, charge_count, rule),
        large_charges=count_if(is_splittable & col("_large")),
    )

    rate = money.share_rate(col("_amount"), col("_weight_total"), rule.step)
    charges_with_rate = enriched_charges.filter(is_splittable).withColumn("_rate", rate)
    small_pool_charges, large_pool_charges = (
        charges_with_rate.filter(condition) for condition in ("not _large", "_large")
    )
    large_pool_keys = broadcast_if_small(
        pools.filter("_large").select(*rule.pool), pool_metrics.large_pools
    )
    small_basis = (
        basis.join(large_pool_keys, list(rule.pool), "left_anti")
        if pool_metrics.large_pools
        else basis
    )
    small_pools = SingleTaskPools(
        small_pool_charges, small_basis, rule, pool_metrics.small_pairs
    )
    incomplete_pool_keys = broadcast_if_small(
        pools.filter("_incomplete").select(*rule.pool), pool_metrics.incomplete_pools
    )
    incomplete_basis = small_basis.join(
        incomplete_pool_keys, list(rule.pool), "left_semi"
    )
    small_incomplete_pools = SingleTaskPools(
        small_pool_charges.filter("_incomplete"),
        incomplete_basis,
        rule,
        pool_metrics.incomplete_pairs,
    )
    bucketed_pools = []
    if charge_metrics.large_charges:
        large_basis = basis.join(large_pool_keys, list(rule.pool), "left_semi")
        bucketed_pools.append(
            BucketedPools(
                large_pool_charges,
                charge_metrics.large_charges,
                large_basis,
                rule,
                pool_metrics.large_pairs,
            )
        )
    pair_count = int(pool_metrics.small_pairs + (pool_metrics.large_pairs or 0))
    return Split(
        rule,
        enriched_charges,
        [small_pools, *bucketed_pools],
        [small_incomplete_pools, *bucketed_pools],
        pair_count,
    )


def _prepare_charges(
    charges: DataFrame, rule: SplitRule
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the charges with unique IDs, their count, and the skewed pools, if any, with their ``_salts`` count."""
    working_columns = {
        "_amount": money.to_units(col(rule.amount)),
        "_charge": monotonically_increasing_id(),
    }
    charges, charge_metrics = materialize_with_metrics(
        charges.withColumns(working_columns)
    )
    salt_count = ceil(
        count("_amount") / min(MAX_FAN_OUT, get_task_row_limit(charges.sparkSession))
    ).alias("_salts")
    skewed_pools, skew_metrics = materialize_with_metrics(
        charges.groupBy(*rule.pool).agg(salt_count).filter("_salts > 1").dropna()
    )
    return (
        charges,
        charge_metrics.rows,
        (
            broadcast_if_small(skewed_pools, skew_metrics.rows)
            if skew_metrics.rows
            else None
        ),
    )


def _prepare_basis(basis: DataFrame, rule: SplitRule) -> DataFrame:
    working_columns = {
        "_weight": money.to_units(col(rule.weight)),
        "_copies": (col(rule.copies) if rule.copies else lit(1)).cast("bigint"),
        "_has_null": greatest(lit(False), *map(isnull, rule.recipient)),
        "_member": monotonically_increasing_id(),
    }
    return spool(
        basis.dropna(subset=[rule.weight, *rule.pool]).withColumns(working_columns)
    )


def _salt_skewed_pools(
    charges: DataFrame, basis: DataFrame, rule: SplitRule, skewed_pools: DataFrame
) -> tuple[DataFrame, DataFrame, SplitRule]:
    """Salt each skewed pool by hashing its groups across the salts and replicating its basis rows for every salt."""
    join_keys = list(rule.pool)
    salt = zeroifnull(pmod(xxhash64(*rule.group), "_salts"))
    replicated_basis = (
        basis.join(skewed_pools, join_keys)
        .repartition(get_max_tasks(basis.sparkSession), "_member")
        .withColumn("_salt", expr("explode(sequence(0, _salts - 1))"))
    )
    unskewed_basis = basis.join(skewed_pools, join_keys, "left_anti").withColumn(
        "_salt", lit(0)
    )
    return (
        charges.join(skewed_pools, join_keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts"),
        unskewed_basis.unionByName(materialize(replicated_basis.drop("_salts"))),
        replace(rule, pool=[*join_keys, "_salt"]),
    )


def _result_columns(rows: DataFrame) -> list[Column | str]:
    """Return the caller's input columns, plus the charge's ``weight_total`` and ``incomplete`` flag."""
    return [
        *(name for name in rows.columns if not name.startswith("_")),
        money.from_units("_weight_total", money.MONEY_SCALE).alias("weight_total"),
        col("_incomplete").alias("incomplete"),
    ]


def _pools(charges: DataFrame, basis: DataFrame, rule: SplitRule) -> DataFrame:
    """Return one row per pool that has basis rows: its weight, its size and whether it exceeds the task row limit."""
    return (
        basis.select(*rule.pool, "_weight", "_copies", "_has_null")
        .unionByName(charges.select(*rule.pool, "_amount"), allowMissingColumns=True)
        .groupBy(*rule.pool)
        .agg(
            expr("sum(_copies) as _pool_copies"),
            expr(f"sum(cast(_weight as {money.WHOLE}) * _copies) as _pool_weight"),
            expr("max(abs(double(_weight)) * _copies) as _heaviest"),
            expr("bool_or(_has_null) as _incomplete"),
            expr("double(count(_copies)) * greatest(count(_amount), 1) as _size"),
        )
        .filter("_size > 0")
        .withColumn("_large", col("_size") > get_task_row_limit(basis.sparkSession))
    )


def _with_group_totals(
    charges: DataFrame, charge_count: int, rule: SplitRule
) -> DataFrame:
    """Add the denominator's total weight, and the group's total amount, pair count, surrogate ID and overflow flag."""
    denominator = rule.denominator or rule.group
    add_totals = (
        _with_window_totals
        if groups_fit_in_tasks(charges, charge_count, denominator)
        else with_totals
    )
    has_amount = col("_amount").isNotNull()
    enriched_charges = add_totals(
        charges, denominator, _weight_total=F.sum(when(has_amount, col("_pool_weight")))
    )
    return add_totals(
        enriched_charges,
        list(dict.fromkeys([*denominator, *rule.group])),
        _target=F.sum("_amount"),
        _pairs=F.sum(when(has_amount, col("_pool_copies"))),
        _group=F.min("_charge"),
        _oversized=bool_or(
            F.abs("_amount") * col("_heaviest")
            > _UNITS_OVERFLOW_THRESHOLD * F.abs("_weight_total")
        ),
    ).drop("_charge", "_pool_weight", "_heaviest")


def _with_window_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
