"""Helpers for DataFrame persistence, partitioning and broadcasting. These affect execution only, never results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from worthcast.session import shared_folder

BROADCAST_LIMIT_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000

_BYTES_PER_FIELD = 16
# Stride between the starting IDs that ``monotonically_increasing_id`` assigns to consecutive partitions.
_IDS_PER_TASK = 2**33


class RowCounts(NamedTuple):
    """Row counts of a whole DataFrame and of its largest partition."""

    total: int
    fullest_task: int


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a materialized input to use all cores for expensive per-row work. Large inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def row_number_in_partition() -> Column:
    """Return the 1-based row number within each Spark partition."""
    return monotonically_increasing_id() % _IDS_PER_TASK + 1


def split_large_partitions(
    rows: DataFrame, key: Sequence[str], counts: RowCounts | None = None
) -> DataFrame:
    """Repartition to about ``ROWS_PER_TASK`` rows per partition if any partition exceeds that size.

    The ``key`` is salted with the source partition ID to avoid skew from hot keys, so rows with the same key are only
    guaranteed to be co-located if they share a source partition. Pass precomputed ``counts`` to avoid an extra scan.
    """
    partition_id = spark_partition_id()
    if counts is None:
        sizes = [size for _, size in rows.groupBy(partition_id).count().collect()]
        counts = RowCounts(sum(sizes), max(sizes, default=0))
    if counts.fullest_task <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(counts.total / ROWS_PER_TASK)), *key, partition_id
    )


def task_count(spark: SparkSession) -> int:
    """Return a fixed partition count for compute-heavy stages with small inputs, which AQE would over-coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized DataFrame of primitive columns fits within ``BROADCAST_LIMIT_BYTES``."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in stored.dtypes
        if dtype == "string"
    ]
    size_bytes = (
        stored.agg(
            F.sum(sum(string_sizes, lit(_BYTES_PER_FIELD * len(stored.columns))))
        ).first()[0]
        or 0
    )
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes ``fits_broadcast``; otherwise return it unchanged.

    AQE would also choose a broadcast join, but only after shuffling the large side.
    """
    return broadcast(stored) if fits_broadcast(stored) else stored


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold. Triggers no job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]], at_once: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has a known size and can be read without a Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
