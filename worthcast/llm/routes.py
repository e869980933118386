"""Shuffle the keys of stored blocks to their hash partitions and route the responses back.

Each block deduplicates its keys before sending them. That is not enough for a very large corpus: a hot key still
arrives from every block, and packets shrink to single keys as the partition count grows. Blocks are therefore hashed
into groups called *lanes*. Each lane pre-aggregates its keys in its own intermediate hash partitions, the *relays*,
which then send keys and receive responses as blocks do. A hot key thus reaches a relay once per block in the lane, and
its final partition once per lane. With a single lane, keys go directly to their final partitions.
Results do not depend on the number of lanes.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from worthcast.llm.arrays import HashGroups, flatten
from worthcast.llm.blocks import (
    ordered_responses,
    iter_blocks,
    packets,
    partition_count,
    build_response_rows,
)

# About 100 GB of text: tens of thousands of blocks per lane, and a thousand lanes for 100 TB.
WORDS_PER_LANE = 2**34


@dataclass(frozen=True)
class KeySpec:
    """Specification of the keys and values that each block sends.

    ``of_block`` returns arrays with one value per distinct key in a block's rows. These include ``hashes``, sorted in
    ascending order, and optionally ``check``, a secondary hash. ``types`` maps the arrays that partitions need to their
    SQL element types. ``folds`` gives the reduce function for each array whose values can differ between equal keys.
    """

    of_block: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]]
    types: Mapping[str, str]
    folds: Mapping[str, np.ufunc]


class KeyExchange:
    """Key shuffle for ``stored`` blocks with ``n_words`` words in total. ``packets`` holds the partitions' input."""

    def __init__(
        self, stored: DataFrame, n_words: int, key_spec: KeySpec, partitions: int
    ):
        n_lanes = ceil(n_words / WORDS_PER_LANE)
        if n_lanes <= 1:
            self._relayed = None
            self.packets = _partition_keys(stored, key_spec, key_spec.types, partitions)
            return
        relays_per_lane = ceil(partition_count(stored.sparkSession, n_words) / n_lanes)
        packets_df = _partition_keys(
            stored, key_spec, {**key_spec.types, "hashes": "bigint"}, relays_per_lane
        )
        relay_id = pmod(F.hash("block"), lit(n_lanes)) * relays_per_lane + col(
            "partition"
        )
        # Reuse one shuffle for both sending keys and routing responses back.
        self._relayed = packets_df.withColumn("partition", relay_id).repartition(
            "partition"
        )
        self.packets = _merge_and_partition_keys(self._relayed, key_spec, partitions)

    def back(
        self,
        responses: DataFrame,
        adjust: Callable[[pa.Table, np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Route the partitions' responses to ``packets`` back to the source blocks.

        A partition cannot distinguish blocks within a lane. Where that matters, the ``adjust`` callback receives a
        relay's packets and the response for each of their keys, and returns the responses to forward.
        """
        if self._relayed is None:
            return responses

        def forward_responses(
            requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            results = ordered_responses(relay_responses)[_group_keys(requests).of]
            return build_response_rows(
                requests, "hashes", adjust(requests, results) if adjust else results
            )

        by_relay = responses.withColumn("block", col("block").cast("int")).groupBy(
            "block"
        )
        return (
            self._relayed.groupBy("partition")
            .cogroup(by_relay)
            .applyInArrow(forward_responses, responses.schema)
        )


def _partition_keys(
    stored: DataFrame, key_spec: KeySpec, types: Mapping[str, str], partitions: int
) -> DataFrame:
    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in iter_blocks(batches):
            arrays = key_spec.of_block(rows)
            yield packets(
                block,
                arrays["hashes"],
                partitions,
                {name: arrays[name] for name in types},
            )

    return stored.select("block", "rows").mapInArrow(
        build_packets, _packet_schema(types)
    )


def _merge_and_partition_keys(
    relayed_df: DataFrame, key_spec: KeySpec, partitions: int
) -> DataFrame:
    """Aggregate and partition each relay's keys, with the relay id as ``block``. Reduced values are cast to 64 bits."""

    def merge_keys(requests: pa.Table) -> pa.Table:
        groups = _group_keys(requests)

        def aggregate_column(name: str) -> np.ndarray:
            values = flatten(requests[name])
            reducer = key_spec.folds.get(name)
            return (
                groups.reduce(reducer, values.astype(np.int64))
                if reducer
                else values[groups.firsts]
            )

        relay_id = requests["partition"][0].as_py()
        hashes = aggregate_column("hashes").view(np.uint64)
        return pa.table(
            packets(
                relay_id,
                hashes,
                partitions,
                {name: aggregate_column(name) for name in key_spec.types},
            )
        )

    schema = _packet_schema(
        {**key_spec.types, **dict.fromkeys(key_spec.folds, "bigint")}
    )
    return relayed_df.groupBy("partition").applyInArrow(merge_keys, schema)


def _group_keys(requests: pa.Table) -> HashGroups:
    check_hashes = (
        flatten(requests["check"]) if "check" in requests.column_names else None
    )
    return HashGroups(flatten(requests["hashes"]).view(np.uint64), check_hashes)


def _packet_schema(types: Mapping[str, str]) -> str:
    return ", ".join(
        [
            "partition int",
            "block bigint",
            *(f"{name} array<{dtype}>" for name, dtype in types.items()),
        ]
    )
