"""Shared Spark utilities for scratch storage, partitioning, caching and concurrent actions."""

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's minimum split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 << 20
_TINY_TABLE_BYTES = 1 << 20
_CONCURRENT_ACTIONS = 8
# Target Parquet bytes per task. The data expands roughly 20x when held as rows in memory.
_HELD_BYTES_PER_TASK = 4 << 20


def build_session(
    name: str = "foreglass", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from ``settings`` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, where every executor can reach it."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="foreglass-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing to shared scratch storage and reading back. The data survives executor loss."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(
    rows: DataFrame, *keys: str | Column, size_of: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores if the input is too small to produce one split per core.

    Larger inputs are returned unchanged, so this never adds a shuffle at scale. If ``rows`` is derived
    from a scan, pass that scan as ``size_of`` to use its size estimate.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        _estimated_bytes(rows if size_of is None else size_of)
        < cores * _SMALLEST_SPLIT_BYTES // 2
    ):
        return rows.repartition(cores, *keys)
    return rows


def coalesce_if_tiny(scan_df: DataFrame) -> DataFrame:
    """Coalesce a table much smaller than one split to a single partition, so aggregations need no shuffle.

    Every shuffle costs a thread, a stage and replanning, regardless of row count. Larger tables are returned
    unchanged.
    """
    return (
        scan_df.coalesce(1)
        if _estimated_bytes(scan_df) <= _TINY_TABLE_BYTES
        else scan_df
    )


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition before work that is compute-intensive relative to its input size.

    Adaptive query execution coalesces partitions by size, which would leave most cores idle during
    model fitting. An explicit partition count prevents that.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_by_size = min(
        shuffle_partitions, _estimated_bytes(rows) // _SMALLEST_SPLIT_BYTES
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), *keys
    )


def task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the task count that splits ``amount`` into at most ``per_task`` each, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))


def estimate_partition_count(scan_df: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed to fit a scan in memory when sorts and hash tables hold ``copies`` of each row."""
    return task_count(
        scan_df.sparkSession, copies * _estimated_bytes(scan_df), _HELD_BYTES_PER_TASK
    )


def repartition_by_key_range(
    rows: DataFrame, *keys: str | Column, size_of: DataFrame | None = None
) -> DataFrame:
    """Range-partition into partitions of bounded size before aggregating on high-cardinality keys.

    Otherwise, each task holds nearly every row it scans before the shuffle and a fixed fraction of the input
    after it. If ``rows`` is derived from a scan, pass that scan as ``size_of`` to use its size estimate.
    """
    # Three copies: the partial and final aggregation hash tables, plus the sort for a partitioned write.
    return rows.repartitionByRange(
        estimate_partition_count(rows if size_of is None else size_of, copies=3), *keys
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for a broadcast join, which avoids shuffling the other side."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return the results in input order."""
    return map_in_parallel(spark, lambda action: action(), actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
