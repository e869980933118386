"""Shared Spark helpers for corpus operators: checkpointing, batched text UDFs and joining results to documents."""

import ctypes
import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from worthcast.execution import BROADCAST_LIMIT_BYTES, materialize
from worthcast.llm.arrays import slices_by_size

CHUNK_BYTES = 2**20

_BYTES_PER_ROW = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up the upstream shuffle files immediately.

    This bounds local disk usage by an operator's largest step rather than the sum of its steps.
    """
    conf = rows.sparkSession.conf
    # Spark reads this setting when a DataFrame is created, so it applies only to this plan.
    with _SETTINGS_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows_with_cleanup = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(rows_with_cleanup)


def total(rows: DataFrame, amount: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return rows.agg(F.sum(amount)).first()[0] or 0


def broadcast_if_measured_small(
    stored: DataFrame, row_bytes: Column | int = _BYTES_PER_ROW
) -> DataFrame:
    """Mark a checkpointed DataFrame for broadcast if its total ``row_bytes`` fits the limit, avoiding a shuffle."""
    return (
        broadcast(stored)
        if total(stored, lit(row_bytes)) <= BROADCAST_LIMIT_BYTES
        else stored
    )


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for joining back to rows in which that key may be skewed.

    Spark's skew join optimization splits a hot key across tasks only if both join inputs have their own shuffle.
    Returning the key as an aggregate hides this side's output partitioning, which forces that shuffle.
    """
    return (
        rows.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_key")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash disambiguates rows with duplicate or null ids."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("bigint"), xxhash64(text).alias("text_hash"), text
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results``, which must be unique on ``doc_id`` and ``text_hash``, and add columns derived from it.

    ``build_columns`` receives the matching row as a struct, or null for unmatched documents. Texts are hashed before
    the join, so they are shuffled only if a downstream step reads them.
    """
    result_column = unique_column_name(documents, "found")
    hash_column = unique_column_name(documents, "text_hash")
    result = col(result_column)
    hashed_documents = documents.withColumn(
        hash_column, xxhash64(col("text").cast("string"))
    )
    join_condition = col("doc_id").eqNullSafe(result.doc_id) & (
        col(hash_column) == result.text_hash
    )
    joined = hashed_documents.join(
        results.select(struct("*").alias(result_column)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(result))).drop(
        result_column, hash_column
    )


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the in-memory size in bytes of each string, binary value or list of ids."""
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy() + _BYTES_PER_ROW


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of ``inputs`` (default: ``text``).

    Each call receives about 1 MB of the first input, or a single oversized value. Every task has its own copy of
    ``batch_fn``, which may keep state between calls.
    """
    result_type = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk_slice in slices_by_size(
                estimate_byte_sizes(columns[0]), CHUNK_BYTES
            ):
                yield pa.StructArray.from_arrays(
                    batch_fn(*(column[chunk_slice] for column in columns)),
                    result_type.names,
                )
                release_unused_memory()

    # Mark the UDF nondeterministic, or the optimizer may evaluate it once for a filter and again for the projection.
    batch_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_column = unique_column_name(rows, "result")
    rows_with_result = rows.withColumn(
        result_column, batch_udf(struct(*(inputs or [col("text").cast("string")])))
    )
    return rows_with_result.withColumns(
        {field: col(result_column)[field] for field in result_type.names}
    ).drop(result_column)
