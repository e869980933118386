"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard derives a permutation of the slots in a prime-sized lookup table from its id alone, and the shards claim
their next free slot in round-robin order. Slot counts differ by at most one, and adding or removing a shard remaps
little more than that shard's slots. Assigning a document takes one hash and one lookup in the broadcast table.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, when, xxhash64

from worthcast.errors import SettingsError
from worthcast.execution import create_local_df
from worthcast.llm.dataflow import unique_column_name

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**20


def build_lookup_table(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. ``slots`` must be prime, ideally at least 100 times the shard count."""
    if not shards or len(set(shards)) < len(shards):
        raise SettingsError("name at least one shard, and each only once")
    if not max(2, len(shards)) <= slots <= MAX_SLOTS or any(
        slots % k == 0 for k in range(2, isqrt(slots) + 1)
    ):
        raise SettingsError(
            f"the slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Any stride visits each slot of a prime-sized table once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + rank * stride) % slots for rank in range(slots))


def assign_shards(
    documents: DataFrame, shards: Sequence[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    The slot depends only on ``doc_id``, so readers can look up a document by id, and neither a dominant source nor
    duplicate texts cause skew. Rows with equal ids are colocated. Rows with a null id are hashed by text, and all rows
    where both are null share one slot.
    """
    lookup_df = create_local_df(
        documents.sparkSession,
        enumerate(build_lookup_table(shards, slots)),
        "slot int, shard int",
    )
    doc_id = col("doc_id").cast("bigint")
    temp_col = unique_column_name(documents, "place")
    key_hash = when(doc_id.isNotNull(), xxhash64(doc_id)).otherwise(xxhash64("text"))
    broadcast_df = broadcast(lookup_df.select(struct("*").alias(temp_col)))
    joined_df = documents.join(
        broadcast_df, pmod(key_hash, lit(slots)) == col(temp_col).slot, "left"
    )
    return joined_df.withColumns(
        {"slot": col(temp_col).slot, "shard": col(temp_col).shard}
    ).drop(temp_col)


def write_shards(
    documents: DataFrame, folder: str, shards: Sequence[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Write the rows to a new ``folder`` as Parquet partitioned by shard, and read them back.

    A large shard is split across multiple tasks and files.
    """
    sharded_df = assign_shards(documents, shards, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(folder)
