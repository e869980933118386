"""Tests for exactly-once stream processing across interruptions, restarts and files with old timestamps."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.ledgers import HEADER, build_workbook
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_datetime,
    make_line,
    stopped_before_commit,
    write_part,
)
from worthcast import Settings
from worthcast.incremental.landing import read_workbook_quarantine
from worthcast.operators.cleaning import clean_lines
from worthcast.plans import live
from worthcast.plans.common import open_store
from worthcast.plans.ingestion import ingest_workbooks
from worthcast.sources.feed import FEED_SCHEMA, stream_feed
from worthcast.streaming.lines import CLEAN_FEED_LINES, store_clean_feed
from worthcast.streaming.sales import LATE_LINES

FEED_JOBS = [
    live.stream_clean_lines,
    live.stream_daily_revenue,
    live.stream_quick_cancellations,
    live.stream_customer_scores,
    live.stream_returning_customers,
]


@pytest.mark.parametrize("job", FEED_JOBS)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, settings, tmp_path, job
):
    data_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("part-[12].parquet"),
    )
    job(spark, str(data_dir), settings)
    for path in Path(awkward_dir, "invoice_feed.parquet").glob("part-[12].parquet"):
        shutil.copy(path, data_dir / "invoice_feed.parquet")
    with stopped_before_commit():
        job(spark, str(data_dir), settings)
    assert_matches_sql(job(spark, str(data_dir), settings), job.__name__, awkward_dir)


def test_lines_over_a_week_late_are_routed_to_late_lines_table(
    spark, settings, tmp_path
):
    sent_times = {1: "2023-01-17 00:00:00", 2: "2023-01-17 00:00:01", 3: "2022-01-01"}
    write_part(
        tmp_path,
        "invoice_feed",
        [
            (line_id, parse_datetime(sent_at), *make_line())
            for line_id, sent_at in sent_times.items()
        ]
        * 2,
        FEED_SCHEMA,
    )
    assert (
        live.stream_daily_revenue(spark, str(tmp_path), settings).first()["line_count"]
        == 2
    )
    late_df = open_store(spark, settings, "live_daily_revenue").read(LATE_LINES)
    assert late_df.select("line_id").collect() == [(2,)]


def test_running_stream_ingests_files_as_they_arrive(spark, store, tmp_path):
    write_part(tmp_path, "invoice_feed", [], FEED_SCHEMA)
    query = store_clean_feed(
        stream_feed(spark, str(tmp_path)), store, Settings(poll_seconds=1)
    )
    try:
        query.processAllAvailable()
        for part in (1, 2):
            write_part(
                tmp_path,
                "outbox",
                [(part, parse_datetime("2023-01-10"), *make_line())],
                FEED_SCHEMA,
                part,
            )
            shutil.move(
                tmp_path / f"outbox.parquet/part-{part}.parquet",
                tmp_path / "invoice_feed.parquet",
            )
            query.processAllAvailable()
            assert (
                store.read(CLEAN_FEED_LINES).count()
                == len(list(Path(store.root).glob("v*")))
                == part
            )
    finally:
        query.stop()


def test_each_workbook_is_ingested_once_regardless_of_modification_time(
    spark, settings, tmp_path
):
    drop_dir = tmp_path / "drop"
    workbook = build_workbook(
        [HEADER, make_line(price=2.0), make_line(2, None), make_line(invoice="C1")]
    )
    drop_dir.mkdir()
    (drop_dir / "first.xlsx").write_bytes(workbook)
    # Simulate a corrupt workbook.
    (drop_dir / "broken.xlsx").write_bytes(b"PK")
    live.stream_workbook_ingest(spark, str(drop_dir), settings)
    (drop_dir / "sent again.xlsx").write_bytes(workbook)
    os.utime(drop_dir / "sent again.xlsx", (0, 86_400))
    with stopped_before_commit():
        live.stream_workbook_ingest(spark, str(drop_dir), settings)

    totals_df = live.stream_workbook_ingest(spark, str(drop_dir), settings).drop(
        "workbook_id"
    )
    assert (
        totals_df.collect()
        == [(2, 2, 3.0, parse_datetime("2023-01-10"), parse_datetime("2023-01-10"))] * 2
    )
    assert (
        read_workbook_quarantine(open_store(spark, settings, "live_workbooks")).count()
        == 1
    )


def test_streamed_workbooks_match_batch_ingestion_and_cleaning(spark, small_dir):
    clean_df = clean_lines(ingest_workbooks(spark, small_dir))
    expected_df = clean_df.groupBy("workbook_id").agg(count("*"), F.sum("revenue"))
    streamed_df = live.stream_workbook_ingest(spark, small_dir)
    assert_same_rows(
        streamed_df.select("workbook_id", "clean_lines", "revenue"), expected_df
    )
