"""Delete, overwrite and diff rows by key. All operators are pure transformations and write nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from costlane.operators.groups import aggregate_by_key


def drop_matching_rows(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Anti-join ``df`` against each DataFrame in ``key_dfs``, using all of that DataFrame's columns as join keys."""
    remaining_df = df
    for keys_df in key_dfs:
        remaining_df = remaining_df.join(keys_df, keys_df.columns, "left_anti")
    return remaining_df.selectExpr(*(f"`{name}`" for name in df.columns))


def get_matching_rows(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that :func:`drop_matching_rows` drops, scanning ``df`` once for any number of ``key_dfs``."""
    match_cols = [f"_matches_{i}" for i in range(len(key_dfs))]
    if len(key_dfs) == 1:
        matched_df = df.join(key_dfs[0], key_dfs[0].columns, "left_semi")
    else:
        matched_df = df
        for match_col, keys_df in zip(match_cols, key_dfs):
            matched_df = matched_df.join(
                aggregate_by_key(keys_df, keys_df.columns, **{match_col: count("*")}),
                keys_df.columns,
                "left",
            )
        matched_df = matched_df.filter(coalesce(*match_cols, lit(0)) > 0)
    return matched_df.selectExpr(*(f"`{name}`" for name in df.columns))


def overwrite_by_scope(
    target_df: DataFrame, updates_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Drop all target rows whose scope value occurs in ``updates_df``, then append ``updates_df``.

    With the primary key as the scope, this is a full-row upsert.
    """
    return drop_matching_rows(target_df, [updates_df.select(*scope_cols)]).unionByName(
        updates_df
    )


def keep_latest_block(
    df: DataFrame, scope_cols: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Return each scope value's rows from the latest block that contains it, ordered by ``block_cols``.

    The join key includes both scope and block, so a frequently resent scope value does not cause skew.
    """
    latest_blocks_df = (
        df.groupBy(*scope_cols)
        .agg(F.max(struct(*block_cols)).alias("last"))
        .select(*scope_cols, "last.*")
    )
    return df.join(latest_blocks_df, [*scope_cols, *block_cols], "left_semi").select(
        *df.columns
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compare two snapshots of a table, joined on non-null ``keys``.

    Returns the key columns, ``old`` and ``new`` structs of ``compare_cols``, and ``change``: ``insert``,
    ``delete``, ``update``, or null if the row is unchanged.
    """
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
    )
    return (
        old_df.select(*keys, struct(*compare_cols).alias("old"))
        .join(
            new_df.select(*keys, struct(*compare_cols).alias("new")), list(keys), "full"
        )
        .withColumn("change", change_type)
    )


def diff_amounts(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys of changed rows, with ``change``, ``old_amount`` and ``new_amount``."""
    return (
        diff_snapshots(old_df, new_df, keys, compare_cols)
        .filter(col("change").isNotNull())
        .select(
            *keys,
            "change",
            col("old.amount").alias("old_amount"),
            col("new.amount").alias("new_amount"),
        )
    )
