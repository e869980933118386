"""Shuffle one key per word of a corpus using only a few bytes per key.

One row per word would take several times the corpus size on disk. Instead, texts are stored in compressed *blocks*.
Each block deduplicates its keys and emits one *packet* (a row of arrays) per hash partition. Partitions return their
results as arrays in the same order, so positions and document ids do not need to be shuffled with the keys.
``routes`` handles the packet exchange.
"""

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from worthcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    flatten,
    slices_by_size,
)
from worthcast.llm.dataflow import estimate_byte_sizes, release_unused_memory, store
from worthcast.llm.words import Words

# Slightly over half of an 8 MB batch, so a batch splits into two blocks without a small remainder.
BLOCK_BYTES = 4_600_000
KEYS_PER_PARTITION = 2**20


def store_blocks(rows: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Checkpoint rows with a ``text`` column as ``block`` (id), ``rows`` (see ``deserialize_rows``) and ``n_words``."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in slices_by_size(
                estimate_byte_sizes(batch["text"]), block_bytes or BLOCK_BYTES
            ):
                block = batch[block_slice]
                yield pa.record_batch(
                    {
                        "rows": [serialize_rows(block)],
                        "n_words": [len(Words(block["text"]).starts)],
                    }
                )

    blocks = rows.mapInArrow(split_into_blocks, "rows binary, n_words bigint")
    return store(blocks.withColumn("block", monotonically_increasing_id()))


def serialize_rows(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def deserialize_rows(packed: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_rows``."""
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and deserialized rows of each block in a task."""
    for batch in batches:
        for block, packed in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            yield block, deserialize_rows(packed)
        release_unused_memory()


def partition_count(spark: SparkSession, keys: int) -> int:
    """Return the number of hash partitions needed for each to fit in task memory, with at least one per core."""
    return max(ceil(keys / KEYS_PER_PARTITION), spark.sparkContext.defaultParallelism)


def packets(
    block: int, hashes: np.ndarray, partitions: int, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Split ``columns``, which are aligned with the sorted ``hashes``, into one row per hash partition.

    The partition id is derived from the upper 32 bits of each hash.
    """
    partition_ids = ((hashes >> 32) * np.uint64(partitions) >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    list_columns = {
        name: to_list_array(values, np.append(starts, len(hashes)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "partition": partition_ids[starts],
            "block": np.full(len(starts), block),
            **list_columns,
        }
    )


def build_response_rows(
    request_packets: pa.Table, column: str, results: np.ndarray
) -> pa.Table:
    """Split ``results``, one per value in the packets' ``column``, into one response row per packet."""
    offsets = sizes_to_offsets(pc.list_value_length(request_packets[column]).to_numpy())
    return request_packets.select(["partition", "block"]).append_column(
        "answers", to_list_array(results, offsets)
    )


def ordered_responses(block_responses: pa.Table) -> np.ndarray:
    """Return the response values for one block, in the order of its request hashes."""
    return flatten(block_responses.sort_by("partition")["answers"])
