"""Incremental jobs that merge the feed and back-office corrections into stored tables. Reruns skip completed work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.money import money_as_double
from worthcast.incremental import history
from worthcast.incremental.customers import (
    seed_customers,
    read_customer_features,
    update_customers,
)
from worthcast.incremental.intake import ingest_feed
from worthcast.incremental.landing import land_workbooks, mark_resent, workbook_lines
from worthcast.operators.ledger import build_ledger
from worthcast.plans.common import open_store, output_folder
from worthcast.plans.ingestion import ingest_csv_exports
from worthcast.plans.inputs import clean_history, read_raw_history
from worthcast.sources.feed import deduplicate_lines, read_feed
from worthcast.sources.tables import read_table
from worthcast.sources.workbooks import discover_workbooks
from worthcast.storage.releases import publish
from worthcast.storage.sinks import add_table, read_release_table, write_report
from worthcast.storage.store import Store


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge feed lines into the stored history idempotently and return a monthly summary.

    The history is seeded on the first run. The feed is batched by the month it was sent in and deduplicated on
    ``line_id`` alone. Late-arriving lines are stored under their invoice month.
    """
    store = _stored_history(spark, data_dir, settings)
    ingest_feed(store, data_dir, lambda batch: history.merge_batch(store, batch))
    return money_as_double(
        history.summarize_history(store, settings.cancellation_prefix)
    )


def apply_invoice_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply invoice reissues and voids to the stored history, and return all its lines without cleaning.

    The most recently issued correction replaces all lines of an invoice, regardless of arrival order. Reissued lines
    are tagged with its ``correction_id``.
    """
    store = _stored_history(spark, data_dir, settings)
    history.apply_corrections(store, read_table(spark, data_dir, "invoice_corrections"))
    return history.stored_lines(store)


def upsert_customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally upsert customer features from the feed, reading the history only on the first run.

    The result matches a full recompute of the current features from history and feed, plus each customer's first and
    last purchase.
    """
    store = open_store(spark, settings, "customer_features")
    seed_customers(store, clean_history(spark, data_dir, settings))
    ingest_feed(
        store,
        data_dir,
        lambda batch: update_customers(store, batch, settings.cancellation_prefix),
    )
    return read_customer_features(store, settings.aov_basis)


def consolidate_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish history, feed, corrections, workbooks and CSV exports as one ledger, tagging each line with its origin.

    Lines are not cleaned or dropped. Instead, ``status`` marks those ``superseded`` by a correction or from a
    ``resent`` workbook. When ``lines_dir`` points to this output, other jobs read only the ``current`` lines. Counts by
    origin and status are published with the ledger. Invalid files and rows are quarantined by each ingestion step.
    """
    workbook_store = open_store(spark, settings, "landed_workbooks")
    land_workbooks(
        workbook_store,
        discover_workbooks(spark, data_dir, settings.output_dir),
        settings.date_format,
    )
    ledger = build_ledger(
        history=read_raw_history(spark, data_dir, settings),
        feed=deduplicate_lines(read_feed(spark, data_dir)),
        corrections=read_table(spark, data_dir, "invoice_corrections"),
        workbooks=mark_resent(workbook_store, workbook_lines(workbook_store)),
        exports=ingest_csv_exports(spark, data_dir, settings),
    )
    with publish(spark, output_folder(spark, settings, "ledger")) as release:
        add_table(release, ledger)
        counts = (
            read_release_table(spark, release)
            .groupBy("origin", "status")
            .agg(count("*").alias("lines"))
        )
        write_report(
            counts,
            release.path("line_counts"),
            counts.columns,
            struct("origin", "status"),
        )
    return read_release_table(spark, release)


def _stored_history(spark: SparkSession, data_dir: str, settings: Settings) -> Store:
    store = open_store(spark, settings, "history")
    history.seed_history(store, read_raw_history(spark, data_dir, settings))
    return store
