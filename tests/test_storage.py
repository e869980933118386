"""Tests for releases and stored tables: atomic commits, write conflicts and write amplification."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, stopped_before_commit
from worthcast.errors import ConcurrentWriteError, NotPublishedError
from worthcast.execution import create_local_df
from worthcast.storage import files, merges
from worthcast.storage.releases import (
    LATEST_FILE,
    find_release,
    publish,
    list_superseded_folders,
)
from worthcast.storage.sinks import publish_table, read_published
from worthcast.storage.store import Partitioning, Store, Table, partition_by_hash

EVENTS = Table(
    "events",
    "id int, kind string",
    ("id",),
    Partitioning("kind_of", lambda: col("kind")),
)
TOTALS = Table("totals", "id int, amount bigint, revision bigint", ("id",))


def _insert_events(store: Store, rows, batch_name: str | None = None) -> None:
    events_df = create_local_df(store.spark, rows, EVENTS.schema)
    merges.run_batch(
        store, lambda changes: merges.insert_new(changes, EVENTS, events_df), batch_name
    )


def _accumulate_totals(store: Store, rows) -> None:
    amounts_df = create_local_df(store.spark, rows, "id int, amount bigint")
    merges.run_batch(
        store,
        lambda changes: merges.upsert_aggregates(
            changes, TOTALS, amounts_df, {"amount": F.sum}
        ),
    )


def test_published_table_is_replaced_only_on_commit(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(NotPublishedError):
        read_published(spark, root)
    publish_table(spark.range(1), root)
    with stopped_before_commit():
        publish_table(spark.range(2), root)
    assert read_published(spark, root).count() == 1
    assert publish_table(spark.range(3), root).count() == 3
    assert list_superseded_folders(spark, root) == [
        f"{root}/v000001",
        f"{root}/v000002",
    ]


def test_publish_fails_when_concurrent_run_commits_first(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError), publish(spark, str(tmp_path)):
        publish_table(spark.range(1), str(tmp_path))


def test_write_from_stale_snapshot_is_rejected(spark, store):
    _insert_events(Store(spark, store.root), [(1, "a")])
    with pytest.raises(ConcurrentWriteError):
        _insert_events(store, [(1, "a")])
    assert Store(spark, store.root).read(EVENTS).count() == 1


def test_insert_skips_existing_keys_and_committed_batches(store):
    _insert_events(store, [(1, "a"), (1, "a"), (2, None)], "first")
    _insert_events(store, [(9, "a")], "first")
    _insert_events(store, [(2, None), (3, "b")])
    assert_same_rows(store.read(EVENTS), [(1, "a"), (2, None), (3, "b")])
    assert_same_rows(store.read(EVENTS, ["b", "unused"]), [(3, "b")])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_insert_handles_null_keys_duplicates_and_empty_batches_with_either_join(
    spark, tmp_path, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    store = Store(session, str(tmp_path))
    _insert_events(store, [(1, "a"), (3, "a"), (None, "a"), (7, None)])
    _insert_events(store, [])
    _insert_events(
        store,
        [(1, "a"), (5, "a"), (5, "a"), (None, "a"), (None, "a"), (7, None), (8, None)],
    )
    _insert_events(store, [(None, "b")])
    # Null keys never match stored rows, so they are only deduplicated within a batch.
    null_key_rows = [(None, "a"), (None, "a"), (None, "b")]
    assert_same_rows(
        store.read(EVENTS),
        [(1, "a"), (3, "a"), (5, "a"), (7, None), (8, None), *null_key_rows],
    )


def test_compaction_keeps_latest_rows_without_rewriting_large_base_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_FOLDERS_PER_PARTITION", 3)
    _accumulate_totals(store, [(key, key) for key in range(5000)])
    for _ in range(4):
        _accumulate_totals(store, [(0, 10), (0, 1)])
    assert store.folders(TOTALS) == [
        "v000001/totals",
        "v000005/totals",
        "v000006/totals",
    ]
    assert_same_rows(
        merges.read_current_rows(store, TOTALS),
        [(key, key or 44) for key in range(5000)],
    )
    assert [
        Path(folder).name for folder in list_superseded_folders(spark, store.root)
    ] == ["v000002", "v000003", "v000004"]


def test_compaction_rewrites_only_partitions_over_folder_limit(store, monkeypatch):
    monkeypatch.setattr(merges, "MAX_FOLDERS_PER_PARTITION", 2)
    rows = [(0, "quiet"), (1, "busy"), (2, "busy"), (3, "busy")]
    for row in rows:
        _insert_events(store, [row])
    assert store.folders(EVENTS) == [
        "v000001/events/kind_of=quiet",
        "v000005/events/kind_of=busy",
    ]
    assert_same_rows(store.read(EVENTS), rows)


def test_commit_file_operations_do_not_grow_with_release_count(spark, store):
    def count_file_operations(num_releases: int) -> int:
        for version in range(1, num_releases + 1):
            Path(store.root, f"v{version:06d}").mkdir(parents=True, exist_ok=True)
        merges.run_batch(store, lambda changes: None)
        with (
            mock.patch.object(
                files,
                "list_names",
                side_effect=AssertionError("the releases were listed"),
            ),
            mock.patch.object(files, "_locate", wraps=files._locate) as mock_locate,
        ):
            merges.run_batch(store, lambda changes: None)
        return mock_locate.call_count

    assert count_file_operations(10) == count_file_operations(5000)


@pytest.mark.parametrize("content", ["", '{"number": 1}', '{"number": 9}'])
def test_find_release_tolerates_invalid_latest_pointer(spark, tmp_path, content):
    for _ in range(3):
        with publish(spark, str(tmp_path)):
            pass
    (tmp_path / LATEST_FILE).write_text(content)
    assert find_release(spark, str(tmp_path)).number == 3


def test_lookup_prunes_partitions_and_pushes_down_key_range(spark, store, capsys):
    table = Table(
        "amounts", "id bigint, revision bigint", ("id",), partition_by_hash("id")
    )
    merges.run_batch(
        store, lambda changes: merges.upsert(changes, table, spark.range(2000))
    )
    matched_df = merges.lookup_by_keys(store, table, spark.range(77, 78))
    (path,) = matched_df.inputFiles()
    ids = [row.id for row in spark.read.parquet(path).collect()]
    assert ids == sorted(ids) and len(ids) < 400
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,77), LessThanOrEqual(id,77)" in capsys.readouterr().out
    )
    assert matched_df.collect() == [(77, 1)]


def test_batch_writes_one_file_per_partition_regardless_of_task_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = Store(session, str(tmp_path))
    _insert_events(store, [(key, "abc"[key % 3]) for key in range(3000)])
    _accumulate_totals(store, [(key, 1) for key in range(3000)])
    assert [
        store.read(table).select("_metadata.file_path").distinct().count()
        for table in (EVENTS, TOTALS)
    ] == [3, 1]


def test_publish_table_preserves_column_names_with_dots_and_backticks(spark, tmp_path):
    df = spark.sql("SELECT 1 AS part, 2 AS `a.b`, 3 AS `c``d`")
    published_df = publish_table(df, str(tmp_path / "table"), partition_by=["part"])
    assert (published_df.columns, published_df.collect()) == (
        ["part", "a.b", "c`d"],
        [(1, 2, 3)],
    )
