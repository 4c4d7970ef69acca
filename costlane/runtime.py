"""What every job needs from its session: settings, a shared work folder, size checks and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql.functions import broadcast, expr

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.costlane.taskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_CONCURRENT_ACTIONS = 12
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 24
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# The tables consist mostly of ids in hexadecimal digits, which Spark's usual codec can hardly shorten.
DEFAULT_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()
_owned_spool_paths: ContextVar[list[str]] = ContextVar("own_spools")


def session_builder(app_name: str = "costlane") -> SparkSession.Builder:
    """A builder with the recommended settings. The jobs also run in a session without them."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_task_row_limit(spark: SparkSession) -> int:
    """The most rows of one key that a job hands to a single task, and the most that it broadcasts."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_max_tasks(spark: SparkSession) -> int:
    """Enough tasks to keep every core busy."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """How many tasks should share so many rows, where Spark cannot work that out from their size."""
    to_keep_cores_busy = min(
        get_max_tasks(spark), math.ceil(10 * rows / get_task_row_limit(spark))
    )
    return max(1, to_keep_cores_busy, math.ceil(rows / MAX_ROWS_PER_TASK))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], count: int | None
) -> DataFrame:
    """Shuffle about ``count`` rows by keys into tasks of bounded size, for grouping or joining them where they land.

    Left alone, Spark sizes tasks by compressed bytes, and gathers the groups of each task before the shuffle too.
    Where most groups are single rows, that fills the task's memory and saves nothing.
    """
    spark = rows.sparkSession
    return rows.repartition(
        get_max_tasks(spark) if count is None else estimate_task_count(spark, count),
        *keys,
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark rows for broadcast if their known ``count`` allows it. Otherwise a join shuffles them."""
    return broadcast(rows) if count <= get_task_row_limit(rows.sparkSession) else rows


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors reach and which outlives them.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="costlane-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/costlane/{label}-{uuid.uuid4().hex}"


def compressing_writer(rows: DataFrame) -> DataFrameWriter:
    """A writer for Parquet files in a codec that suits ids, unless the session names one of its own."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, DEFAULT_CODEC)
    )


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """A writer with a folder per value, whose tasks keep a file open for each instead of sorting their rows.

    Spark has this only as a setting of the session. It is made here, unless the session has a value of its own.
    """
    if columns and rows.sparkSession.conf.get(OPEN_FILES_SETTING, None) is None:
        rows.sparkSession.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    return compressing_writer(rows).partitionBy(*columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once into the shared folder, so that losing an executor does not lose them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, for rows whose readers each need only a part of them.

    ``reader`` is the session that the result belongs to, if not that of the rows.
    """
    return (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(_write_spool(rows))
    )


def spool_by(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Spool the rows with a folder for each value of a column. ``values`` are plain names that all occur in it."""
    folder = _write_spool(rows.hint("rebalance", column), column)
    reader = rows.sparkSession.read.schema(rows.schema).option("basePath", folder)
    return {value: reader.parquet(f"{folder}/{column}={value}") for value in values}


def _write_spool(rows: DataFrame, *partition_by: str) -> str:
    folder = new_work_folder(rows.sparkSession, "spool")
    partitioned_writer(rows, *partition_by).parquet(folder)
    _owned_spool_paths.get([]).append(folder)
    return folder


@contextmanager
def temporary_spools(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`spool` makes in this block when it ends, so that a stream leaves none."""
    folders: list[str] = []
    token = _owned_spool_paths.set(folders)
    try:
        yield
    finally:
        _owned_spool_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_metrics(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> tuple[DataFrame, Row]:
    """Materialize or spool the rows, and get their number as ``rows`` and further aggregates from the same pass."""
    observation = Observation()
    named = (aggregate.alias(name) for name, aggregate in aggregates.items())
    kept = keep(rows.observe(observation, expr("count(*) as rows"), *named))
    return kept, Row(**observation.get)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize rows that are usually few, and mark them for broadcast if they are.

    Adaptive execution would find that out too, but only after it has begun to shuffle the other side.
    """
    kept, found = materialize_with_metrics(rows)
    return broadcast_if_small(kept, found.rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit independent Spark actions at the same time and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def computed_once(method: Callable[..., T]) -> property:
    """A cached property for actions that run together: the first computes it, and the others wait for that value."""

    @wraps(method)
    def read(owner: object) -> T:
        lock, values = vars(owner).setdefault(
            f"_once_{method.__name__}", (threading.Lock(), [])
        )
        with lock:
            if not values:
                values.append(method(owner))
        return values[0]

    return property(read)
