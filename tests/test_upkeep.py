"""Tests that incremental table updates are idempotent, restartable and independent of batch order."""

import os

import pytest

from tests.awkward_shop import CORRECTIONS_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_datetime,
    with_read_counter,
    make_line,
    create_lines_df,
    stopped_before_commit,
    write_part,
)
from worthcast.errors import InputError
from worthcast.execution import create_local_df
from worthcast.incremental import history
from worthcast.incremental.customers import (
    seed_customers,
    read_customer_features,
    update_customers,
)
from worthcast.incremental.tier_history import record_run, read_tier_intervals
from worthcast.operators.cleaning import clean_lines
from worthcast.plans import upkeep
from worthcast.plans.inputs import clean_history, read_raw_history
from worthcast.sources.feed import FEED_SCHEMA, Batch, read_feed
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.sources.tables import read_table
from worthcast.storage.store import Store

SENT_AT = parse_datetime("2023-06-01")


@pytest.mark.parametrize(
    "job", [upkeep.merge_feed_into_history, upkeep.upsert_customer_features]
)
def test_restart_resumes_from_uncommitted_batch(spark, small_dir, settings, job):
    with stopped_before_commit(after=2):
        job(spark, small_dir, settings)
    assert_matches_sql(job(spark, small_dir, settings), job.__name__, small_dir)


def test_overlapping_out_of_order_batches_produce_same_features(
    spark, awkward_dir, settings, store
):
    seed_customers(store, clean_history(spark, awkward_dir, settings))
    for predicate in ("line_id % 3 > 0", "line_id % 3 < 2"):
        update_customers(
            store, Batch(predicate, read_feed(spark, awkward_dir).filter(predicate))
        )
    assert_matches_sql(
        read_customer_features(store), "upsert_customer_features", awkward_dir
    )


@pytest.mark.parametrize("feed_lines", [0, 1])
def test_seed_customers_scans_input_once_with_or_without_existing_customers(
    spark, store, feed_lines
):
    if feed_lines:
        update_customers(
            store,
            Batch(
                "early",
                create_local_df(spark, [(1, SENT_AT, *make_line())], FEED_SCHEMA),
            ),
        )
    clean_df, read_count = with_read_counter(
        clean_lines(
            create_lines_df(spark, [make_line(), make_line(), make_line(invoice="101")])
        )
    )
    seed_customers(store, clean_df)
    assert read_count.value == 1
    assert read_customer_features(store).select(
        "frequency", "monetary_value"
    ).collect() == [(2, 3 + feed_lines)]


@pytest.mark.parametrize("history_size", [0, 5, 10])
def test_null_shared_and_duplicate_invoices_count_consistently_in_history_and_feed(
    spark, store, history_size
):
    rows = [
        make_line(1, "2023-01-10", invoice="100"),
        make_line(1, "2023-01-10", invoice="100"),
        make_line(1, "2023-01-01", invoice=None),
        make_line(2, "2023-01-11", invoice=None),
        make_line(None, "2023-09-01", invoice="101"),
        make_line(1, "2023-03-10", invoice="100"),
        make_line(2, "2023-01-12", invoice=None),
        make_line(3, "2023-01-10", invoice="100"),
        make_line(3, "2023-01-13", invoice=""),
        make_line(4, None, invoice="102"),
    ]
    feed_rows = [
        (line_id, SENT_AT, *row) for line_id, row in enumerate(rows[history_size:])
    ]
    seed_customers(store, clean_lines(create_lines_df(spark, rows[:history_size])))
    for batch_name, batch_rows in {
        "empty": [],
        "doubled": feed_rows * 2,
        "resent": feed_rows,
    }.items():
        update_customers(
            store, Batch(batch_name, create_local_df(spark, batch_rows, FEED_SCHEMA))
        )
    assert sorted(
        read_customer_features(store).drop("recency", "tenure_days").collect()
    ) == [
        (1, 1, 4.0, 1.0, parse_datetime("2023-01-01"), parse_datetime("2023-03-10")),
        (2, 0, 2.0, 1.0, parse_datetime("2023-01-11"), parse_datetime("2023-01-12")),
        (3, 2, 2.0, 1.0, parse_datetime("2023-01-10"), parse_datetime("2023-01-13")),
    ]


def test_month_is_merged_again_when_new_feed_lines_arrive(spark, settings, tmp_path):
    write_part(tmp_path, "invoice_lines", [make_line()], LINE_SCHEMA)
    for part in range(2):
        write_part(
            tmp_path,
            "invoice_feed",
            [(0, SENT_AT, *make_line()), (part, SENT_AT, *make_line())],
            FEED_SCHEMA,
            part,
        )
        monthly_df = upkeep.merge_feed_into_history(spark, str(tmp_path), settings)
    assert monthly_df.collect() == [("2023-01", 1, 2, 3, 3.0)]


def test_batch_writes_only_to_affected_month_partitions(spark, store):
    history.seed_history(
        store,
        create_lines_df(
            spark, [make_line(when="2023-01-10"), make_line(when="2023-02-10")]
        ),
    )
    folders_before = store.folders(history.HISTORY)
    history.merge_batch(
        store,
        Batch(
            "late",
            create_local_df(
                spark, [(1, SENT_AT, *make_line(when="2023-01-20"))], FEED_SCHEMA
            ),
        ),
    )
    assert store.folders(history.HISTORY) == [
        *folders_before,
        "v000002/lines/invoice_month=2023-01-01",
    ]


def test_corrections_tolerate_reordering_replay_and_interruption(
    spark, awkward_dir, settings, store
):
    lines_df = read_raw_history(spark, awkward_dir, settings)
    corrections_df = read_table(spark, awkward_dir, "invoice_corrections")
    history.seed_history(store, lines_df)
    with stopped_before_commit():
        history.apply_corrections(store, corrections_df)
    assert_same_rows(history.stored_lines(store).drop("correction_id"), lines_df)

    for predicate in (
        "correction_id % 3 = 0",
        "correction_id % 3 > 0",
        "correction_id % 2 = 0",
    ):
        history.apply_corrections(store, corrections_df.filter(predicate))
    assert_matches_sql(
        history.stored_lines(store), "apply_invoice_corrections", awkward_dir
    )


def test_correction_applies_to_entire_invoice_without_rewriting_files(spark, store):
    unaffected_line = make_line(invoice="2")
    history.seed_history(
        store, create_lines_df(spark, [make_line(invoice="1"), unaffected_line])
    )
    files_before = store.read(history.HISTORY).inputFiles()
    history.apply_corrections(
        store,
        create_local_df(
            spark, [(5, "1", SENT_AT, True, *[None] * 4)], CORRECTIONS_SCHEMA
        ),
    )
    assert store.read(history.HISTORY).inputFiles() == files_before
    history.merge_batch(
        store,
        Batch(
            "late",
            create_local_df(
                spark, [(1, SENT_AT, *make_line(invoice="1"))], FEED_SCHEMA
            ),
        ),
    )
    assert history.stored_lines(store).collect() == [(*unaffected_line, None)]
    assert history.summarize_history(store).select(
        "history_lines", "feed_lines"
    ).collect() == [(2, 1)]


@pytest.mark.parametrize("shop", ["awkward_dir", "large_dir"])
def test_all_feed_lines_are_stored_after_corrections(spark, request, settings, shop):
    data_dir = request.getfixturevalue(shop)
    upkeep.apply_invoice_corrections(spark, data_dir, settings)
    monthly_df = upkeep.merge_feed_into_history(spark, data_dir, settings)
    assert_matches_sql(monthly_df, "merge_feed_into_history", data_dir)
    expected_count = (
        read_table(spark, data_dir, "invoice_feed").select("line_id").distinct().count()
    )
    assert sum(row["feed_lines"] for row in monthly_df.collect()) == expected_count


def test_rerun_skips_already_merged_feed_files(spark, settings, tmp_path):
    write_part(tmp_path, "invoice_lines", [make_line()], LINE_SCHEMA)
    write_part(tmp_path, "invoice_feed", [(0, SENT_AT, *make_line())], FEED_SCHEMA)
    os.utime(
        merged_file := tmp_path / "invoice_feed.parquet/part-0.parquet", (0, 86_400)
    )
    upkeep.merge_feed_into_history(spark, str(tmp_path), settings)
    # Overwrite the merged file with zeros so that any attempt to read it fails.
    merged_file.write_bytes(bytes(merged_file.stat().st_size))
    os.utime(merged_file, (0, 86_400))
    write_part(
        tmp_path, "invoice_feed", [(1, SENT_AT, *make_line())], FEED_SCHEMA, part=1
    )
    for _ in range(2):
        assert (
            upkeep.merge_feed_into_history(spark, str(tmp_path), settings).first()[
                "feed_lines"
            ]
            == 2
        )


def test_tier_history_adds_scd2_row_per_change_and_ignores_replayed_runs(spark, store):
    def record_tiers(run_at, tiers: dict) -> None:
        record_run(
            store,
            run_at,
            create_local_df(spark, tiers.items(), "customer_id bigint, segment string"),
        )

    first_run = parse_datetime("2023-01-01")
    second_run = parse_datetime("2023-04-01")
    third_run = parse_datetime("2023-07-01")
    record_tiers(first_run, {1: "Low", 2: "VIP"})
    record_tiers(second_run, {1: "Mid", 3: "Low"})
    record_tiers(third_run, {1: "Low", 2: "VIP"})
    record_tiers(second_run, {1: "Mid", 3: "Low"})
    with pytest.raises(InputError, match="older"):
        record_tiers(parse_datetime("2023-02-01"), {1: "VIP"})
    assert sorted(read_tier_intervals(store).collect()) == [
        (1, first_run, second_run, "Low", False),
        (1, second_run, third_run, "Mid", False),
        (1, third_run, None, "Low", True),
        (2, first_run, None, "VIP", True),
        (3, second_run, None, "Low", True),
    ]


def _max_file_rows_for_skewed_month(spark, data_dir, settings, job) -> int:
    """Run ``job`` with small partitions on one 4,000-line, single-month file; return the max rows per output file."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    write_part(
        data_dir,
        "invoice_lines",
        [make_line(invoice=str(number)) for number in range(4000)],
        LINE_SCHEMA,
    )
    assert_matches_sql(job(session, str(data_dir), settings), job.__name__, data_dir)
    history_df = Store(session, f"{settings.output_dir}/history").read(history.HISTORY)
    return max(
        row_count
        for _, row_count in history_df.groupBy("_metadata.file_path").count().collect()
    )


def test_skewed_month_is_split_across_tasks_before_corrections(
    spark, settings, tmp_path
):
    write_part(
        tmp_path,
        "invoice_corrections",
        [(1, "7", SENT_AT, True, None, None, None, None)],
        CORRECTIONS_SCHEMA,
    )
    assert (
        _max_file_rows_for_skewed_month(
            spark, tmp_path, settings, upkeep.apply_invoice_corrections
        )
        < 1000
    )


def test_skewed_month_is_split_across_tasks_before_feed_merge(
    spark, settings, tmp_path
):
    write_part(tmp_path, "invoice_feed", [(1, SENT_AT, *make_line())] * 2, FEED_SCHEMA)
    assert (
        _max_file_rows_for_skewed_month(
            spark, tmp_path, settings, upkeep.merge_feed_into_history
        )
        < 1000
    )
