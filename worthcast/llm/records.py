"""Token ids stored as length-delimited binary records, with an offset index for random access.

A record set is a directory. ``records/`` contains shard files of consecutive documents. All numbers are
little-endian and every record is framed as::

    uint64 payload length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload: int64 doc_id | uint8 1, or 0 if the id is null | uint8 bytes per token id (2 or 4) | token ids

Checksums are masked CRC-32 values, rotated and offset to stay reliable on data that itself contains checksums.
``index/`` is a Parquet table of record locations. ``shards/`` is the file manifest and is written last, so a directory
without it is incomplete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from worthcast.errors import InputError, NotPublishedError, SettingsError
from worthcast.execution import create_local_df, task_count
from worthcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    flatten,
    slices_by_size,
)
from worthcast.llm.dataflow import (
    CHUNK_BYTES,
    broadcast_if_measured_small,
    estimate_byte_sizes,
    keyed_texts,
    total,
)
from worthcast.llm.tokenization import Encoder, load_tokenizer, pack_ids, read_tokenizer
from worthcast.storage.files import resolve_arrow_path, exists, qualify_path

SHARD_TEXT_BYTES = 128 * 2**20

_HEADER_FORMAT = "<q?B"
_MASK_OFFSET = 0xA282EAD8
_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, n_bytes bigint, n_tokens bigint, tokens_before bigint"
_SHARD_SCHEMA = "shard int, n_records bigint, shard_tokens bigint, first_token bigint"


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four little-endian bytes."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one record from little-endian 16-bit or 32-bit token ids."""
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record into its document id and token ids. Raise ``InputError`` if it is truncated or corrupt."""
    length = record[:8]
    length_checksum = record[8:12]
    payload = record[12:-4]
    payload_checksum = record[-4:]
    if length_checksum != masked_checksum(length) or length != struct.pack(
        "<Q", len(payload)
    ):
        raise InputError("a record is cut off or its length is damaged")
    if payload_checksum != masked_checksum(payload):
        raise InputError("a record's content is damaged")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )


def write_records(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a record set sorted by ``doc_id`` to a new ``folder``.

    The default shard count is a multiple of the core count, targeting up to 128 MB of text per shard. A null or empty
    text produces a record with only the end id. Duplicate rows each get a record; equal ids are ordered by text hash,
    and null ids sort last. An empty table produces a valid, empty record set. Other columns are not read.

    Tasks write through PyArrow's file systems. A shard is moved to its final path only once it is complete, and a
    retried task writes identical bytes.
    """
    spark = documents.sparkSession
    texts_df = keyed_texts(documents)
    if exists(spark, folder):
        raise SettingsError(f"{folder} exists already")
    tokenizer_spec = read_tokenizer(tokenizer_path)
    base_uri = qualify_path(spark, folder)
    encoder = Encoder(tokenizer_spec)
    max_token_id = max(end_id, *load_tokenizer(tokenizer_spec).get_vocab().values())
    token_dtype = "<u2" if max_token_id < 2**16 else "<u4"
    if shards is None:
        cores = spark.sparkContext.defaultParallelism
        shards = cores * (
            total(texts_df, octet_length("text")) // (cores * SHARD_TEXT_BYTES) + 1
        )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slices_by_size(estimate_byte_sizes(batch["text"]), CHUNK_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_before = 0
        file_system, path = _shard_file(base_uri, shard)
        file_system.create_dir(parent := path.rpartition("/")[0])
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            for chunk in chain([first_chunk], chunks):
                encoded = encoder(chunk["text"])
                token_ids = np.insert(
                    flatten(encoded).astype(token_dtype),
                    encoded.offsets.to_numpy()[1:],
                    end_id,
                )
                token_offsets = encoded.offsets.to_numpy() + np.arange(len(chunk) + 1)
                spans = zip(
                    chunk["doc_id"].to_pylist(), pairwise(token_offsets), strict=True
                )
                frames = [
                    encode_frame(doc_id, token_ids[start:stop])
                    for doc_id, (start, stop) in spans
                ]
                byte_offsets = stream.tell() + sizes_to_offsets(
                    [len(record) for record in frames]
                )
                stream.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(chunk), shard, np.int32),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "tokens_before": tokens_before + token_offsets[:-1],
                    }
                )
                tokens_before += token_offsets[-1]
        file_system.move(temp_path, path)

    # Sort before tokenizing, because range partitioning evaluates its input twice.
    sort_keys = [asc_nulls_last("doc_id"), asc("text_hash")]
    sorted_df = texts_df.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.select("doc_id", "text").mapInArrow(
        write_shard, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    sizes = sorted(
        index_df.groupBy("shard").agg(count("*"), F.sum("n_tokens")).collect()
    )
    starts = accumulate((n_tokens for _, _, n_tokens in sizes), initial=0)
    manifest_df = create_local_df(
        spark,
        [(*row, start) for row, start in zip(sizes, starts, strict=False)],
        _SHARD_SCHEMA,
    )
    manifest_df.coalesce(1).write.parquet(f"{folder}/shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``doc_id``, ``shard``, ``offset``, ``n_bytes``, ``n_tokens``, ``start`` (global token offset)."""
    if not exists(spark, f"{folder}/shards/_SUCCESS"):
        raise NotPublishedError(f"{folder} holds no complete record set")
    manifest_df = broadcast_if_measured_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    )
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .join(manifest_df, "shard")
    )
    return index_df.selectExpr(
        "doc_id",
        "shard",
        "offset",
        "n_bytes",
        "n_tokens",
        "first_token + tokens_before AS start",
    )


def read_records(
    spark: SparkSession, folder: str, seed: int | None = None, *, packed: bool = False
) -> DataFrame:
    """Read all records with the ``fetch_records`` schema, in write order or shuffled deterministically by ``seed``."""
    index_df = read_index(spark, folder)
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    sorted_df = index_df.repartitionByRange(
        task_count(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return fetch_records(sorted_df, folder, packed=packed)


def fetch_records(
    index_df: DataFrame, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read and verify the records for ``read_index`` rows as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    base_uri = qualify_path(index_df.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch["n_bytes"].to_numpy(), CHUNK_BYTES):
                doc_ids, sequences = zip(
                    *map(unframe, _read_frames(base_uri, batch[rows])), strict=True
                )
                token_offsets = sizes_to_offsets(
                    [len(sequence) for sequence in sequences]
                )
                token_ids = to_list_array(
                    np.concatenate(sequences).astype(np.int32), token_offsets
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": batch["start"][rows],
                        "n_tokens": np.diff(token_offsets),
                        "token_ids": pack_ids(token_ids) if packed else token_ids,
                    }
                )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return index_df.select("shard", "offset", "n_bytes", "start").mapInArrow(
        fetch_partition, schema
    )


def _read_frames(base_uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the raw frame for each index entry. Contiguous records in a file are fetched in a single read."""
    shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    bounds = sizes_to_offsets(sizes)
    run_starts = np.flatnonzero(
        run_start_mask(shards) | run_start_mask(offsets - bounds[:-1])
    )
    for first, stop in pairwise([*run_starts, len(entries)]):
        file_system, path = _shard_file(base_uri, shards[first])
        with file_system.open_input_file(path) as file:
            data = file.read_at(bounds[stop] - bounds[first], offsets[first])
        yield from (
            data[start:end]
            for start, end in pairwise(bounds[first : stop + 1] - bounds[first])
        )


def _shard_file(base_uri: str, shard: int) -> tuple[FileSystem, str]:
    return resolve_arrow_path(f"{base_uri}/records/shard-{shard:06d}.rec")
