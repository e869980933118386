"""Test shard assignment and the balance and stability of the consistent hashing lookup table."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    read_table_rows,
)
from worthcast.errors import SettingsError
from worthcast.llm import queries, sharding
from worthcast.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_slots_are_assigned_round_robin_by_shard_preference(monkeypatch):
    preferences = {0: [2, 3, 4, 0, 1], 1: [2, 4, 1, 3, 0], 2: [4, 2, 0, 3, 1]}
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert build_lookup_table([2, 0, 1], 5) == [2, 1, 0, 0, 1]


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(range(100))).values()) == {655, 656}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ([1, 1], 7), ([1], 9), (range(8), 7), ([1], 2**31 - 1)],
)
def test_invalid_lookup_table_settings_are_rejected(shards, slots):
    with pytest.raises(SettingsError):
        build_lookup_table(shards, slots)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000).selectExpr("id AS doc_id", "'same' AS text"), range(8)
    )
    assert all(
        4700 < size < 5300 for _, size in sharded_df.groupBy("shard").count().collect()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_rows_are_written_unchanged_to_assigned_shards(spark, tmp_path):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    shard_by_slot = build_lookup_table(range(4), 101)
    written_df = write_shards(
        documents_df.withColumn("shard", documents_df["text"]),
        f"{tmp_path}/out",
        range(4),
        101,
    )
    assert row_multiset(written_df.drop("slot", "shard")) == row_multiset(documents_df)
    assignments = row_multiset(written_df, "doc_id", "slot", "shard")
    assert all(
        shard_by_slot[slot] == shard and (tmp_path / f"out/shard={shard}").is_dir()
        for _, slot, shard in assignments
    )
    assert [count for (doc_id, *_), count in assignments.items() if doc_id == 9008] == [
        4
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []), f"{tmp_path}/out", range(4), 101
        ).collect()
        == []
    )


def test_each_sample_corpus_document_is_assigned_exactly_once(spark, medium_dir):
    sharded_df = queries.document_shards(spark, medium_dir)
    assert row_multiset(sharded_df, "doc_id") == Counter(
        read_table_rows(medium_dir, columns=["doc_id"])
    )
