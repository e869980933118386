"""Test routing of keys to hash partitions through intermediate relays."""

import numpy as np
from pyspark.sql.functions import explode

from tests.llm.support import create_documents_df
from worthcast.llm import routes
from worthcast.llm.blocks import store_blocks
from worthcast.llm.routes import KeySpec, KeyExchange


def test_hot_key_is_aggregated_once_per_lane_without_int32_overflow(spark, monkeypatch):
    monkeypatch.setattr(routes, "WORDS_PER_LANE", 20)
    blocks_df = store_blocks(
        create_documents_df(spark, [(doc_id, "the") for doc_id in range(60)]).select(
            "text"
        ),
        block_bytes=1,
    )
    key_spec = KeySpec(
        lambda rows: {
            "hashes": np.array([2**63 + 5], np.uint64),
            "counts": np.array([2**30], np.int32),
        },
        types={"counts": "int"},
        folds={"counts": np.add},
    )
    partial_counts = (
        KeyExchange(blocks_df, 60, key_spec, partitions=8)
        .packets.select("partition", explode("counts"))
        .collect()
    )
    assert blocks_df.count() == 60
    assert [partition for partition, _ in partial_counts] == [4, 4, 4]
    assert sum(count for _, count in partial_counts) == 60 * 2**30
