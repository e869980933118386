"""Test word tokenization, hashing and grouping within a task, and the supporting Spark operations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    row_multiset,
    create_documents_df,
    ascii_lower,
    sliding_windows,
    split_words,
)
from worthcast.execution import create_local_df
from worthcast.llm.arrays import HashGroups, slices_by_size
from worthcast.llm.components import connected_components
from worthcast.llm.dataflow import broadcast_if_measured_small, map_text_batches, store
from worthcast.llm.words import Words, window_hashes

TEXTS = st.lists(st.none() | st.text("aaaaaaaAé\x00  \n", max_size=60), max_size=6)


@given(TEXTS, st.integers(1, 7))
@settings(max_examples=300)
def test_window_hashes_match_if_and_only_if_words_match(texts, window_size):
    words = Words(pa.array(texts, pa.string()), lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spans(words.starts, words.ends).to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    windows = [
        window
        for doc_words in expected
        for window in sliding_windows(doc_words, window_size)
    ]
    hashes = window_hashes(words.hashes(), window_size)[
        words.window_starts(window_size)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 2**40, 2**64 - 1]), st.integers(0, 2)))
)
@settings(max_examples=100)
def test_hash_groups_distinguish_low_bits_and_check_values(pairs):
    hashes, check_values = np.array(pairs, np.uint64).reshape(-1, 2).T
    groups = HashGroups(hashes, check_values)
    distinct_pairs = sorted(set(pairs))
    assert [distinct_pairs[group_id] for group_id in groups.of] == pairs
    assert groups.firsts.tolist() == [pairs.index(pair) for pair in distinct_pairs]
    assert groups.sizes.tolist() == [pairs.count(pair) for pair in distinct_pairs]


def test_oversized_item_gets_its_own_slice():
    assert list(slices_by_size([3, 3, 20, 1, 5, 1], 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_map_text_batches_overwrites_output_columns_and_preserves_others(spark):
    documents_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    word_counts_df = map_text_batches(
        documents_df, lambda texts: [Words(texts).counts], "n_words bigint"
    )
    assert word_counts_df.columns == documents_df.columns
    assert row_multiset(word_counts_df, "doc_id", "n_words") == Counter(
        [(1, 2), (2, 0)]
    )
    assert {
        row[name]
        for row in word_counts_df.collect()
        for name in CONFLICTING_COLUMNS
        if name != "n_words"
    } == {"mine"}


def test_checkpoint_survives_shuffle_cleanup_and_preserves_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpointed_df = store(spark.range(100).groupBy(col("id") % 7).count())
    assert len(checkpointed_df.collect()) == checkpointed_df.count() == 7
    assert (
        "ReliableCheckpointRDD"
        in checkpointed_df._jdf.queryExecution().toRdd().toDebugString()
    )
    assert spark.conf.get(config_key) == "false"


def test_broadcasts_only_when_measured_size_is_small(spark):
    df = spark.range(1000)
    assert broadcast_if_measured_small(df) is not df
    assert broadcast_if_measured_small(df, col("id") * 1000) is df


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 300)),
        (7000, 7000),
        *[(51, 50)] * 2,
    ]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 300), 999], 100),
        51: 50,
    }
    assert row_multiset(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    ) == Counter(expected.items())
