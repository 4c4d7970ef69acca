"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
    zeroifnull,
)

from costlane.runtime import spool
from costlane.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small for Spark to split across all cores."""
    folder = Folder(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(folder.path_of(f"{name}.parquet"))
    return (
        df.repartition(parallelism)
        if folder.size_of(f"{name}.parquet") < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    The result survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spool(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    text_hash = xxhash64(isnull("doc_id"), "text")
    return struct(
        zeroifnull(col("doc_id").cast("long")).alias("id"), text_hash.alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from an expensive expression, evaluating it once per row."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` and add the columns that ``build_columns`` derives from the matched row.

    The lookup columns are joined as a single struct to avoid name collisions. The struct is null for unmatched rows.
    """
    struct_col = unique_column_name(df, "_fact")
    key_col = unique_column_name(df, "_key")
    packed_df = lookup_df.select(
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(struct_col),
    )
    joined_df = df.join(packed_df, join_key == col(key_col), "left")
    return joined_df.withColumns(dict(build_columns(col(struct_col)))).drop(
        struct_col, key_col
    )


def salt(value: Column | str, num_buckets: Column | str) -> Column:
    """Hash a value to a deterministic, uniformly distributed salt in ``[0, num_buckets)``."""
    return pmod(xxhash64(value), num_buckets)


def all_salts(num_buckets: str) -> Column:
    """Return an array of every value that :func:`salt` can produce."""
    return sequence(lit(0).cast("long"), col(num_buckets) - 1)


def assign_tiles(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Salt and replicate both sides so that each left/right ``node`` pair appears in exactly one ``tile``.

    Both inputs must hold their group's block counts in ``left_blocks`` and ``right_blocks``. Also adds ``is_left``.
    """

    def salt_and_replicate(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        salted_df = df.withColumn(salt_col, salt("node", salt_col)).withColumn(
            explode_col, explode(all_salts(explode_col))
        )
        return salted_df.withColumn("is_left", lit(salt_col == "left_blocks"))

    union_df = salt_and_replicate(left_df, "left_blocks", "right_blocks").unionByName(
        salt_and_replicate(right_df, "right_blocks", "left_blocks")
    )
    tile_id = shiftleft("left_blocks", 32) + col("right_blocks")
    return union_df.withColumn("tile", tile_id).drop("left_blocks", "right_blocks")


def all_finite(vector: Column) -> Column:
    """Return whether an array of doubles is non-null and contains no null, NaN or infinite values."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )
