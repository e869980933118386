"""Streaming jobs. Each processes the data that arrived since its last run and returns the persisted result.

If ``poll_seconds`` is set, a job keeps polling its source until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.money import money_as_double
from worthcast.models.saved import load_baseline, save_baseline
from worthcast.plans.common import baseline_edges, open_store, train_baseline
from worthcast.plans.inputs import clean_history
from worthcast.sources.feed import stream_feed
from worthcast.storage.merges import read_current_rows
from worthcast.storage.releases import find_release
from worthcast.streaming.customers import (
    CUSTOMER_SCORES,
    read_returned_customers,
    track_returns,
    track_scores,
)
from worthcast.streaming.lines import (
    CLEAN_FEED_LINES,
    read_clean_workbook_lines,
    store_clean_feed,
    store_clean_workbooks,
)
from worthcast.streaming.sales import (
    DAILY_REVENUE,
    QUICK_CANCELLATIONS,
    track_daily_revenue,
    track_quick_cancellations,
)


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest and clean each new workbook once, quarantining invalid data, and return totals per workbook."""
    store = open_store(spark, settings, "live_workbooks")
    store_clean_workbooks(data_dir, store, settings).awaitTermination()
    return (
        read_clean_workbook_lines(store)
        .groupBy("workbook_id")
        .agg(
            count("*").alias("clean_lines"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each clean feed line exactly once, regardless of late arrival or redelivery."""
    store = open_store(spark, settings, "live_clean_lines")
    store_clean_feed(
        stream_feed(spark, data_dir, settings.files_per_batch), store, settings
    ).awaitTermination()
    return money_as_double(store.read(CLEAN_FEED_LINES))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain line counts, units and revenue per day and country, separating out lines sent over a week late.

    Lateness is based on each line's ``sent_at`` rather than processing time, so totals do not depend on micro-batch
    boundaries.
    """
    store = open_store(spark, settings, "live_daily_revenue")
    track_daily_revenue(
        stream_feed(spark, data_dir, settings.files_per_batch), store, settings
    ).awaitTermination()
    return money_as_double(read_current_rows(store, DAILY_REVENUE))


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag sales cancelled within a day, typically data entry errors, before they inflate a customer's value.

    Returns one row per sale and cancellation pair, matched on customer and product. Lines sent more than a week from
    their invoice date are ignored.
    """
    store = open_store(spark, settings, "live_quick_cancellations")
    feed = stream_feed(spark, data_dir, settings.files_per_batch)
    track_quick_cancellations(feed, store, settings).awaitTermination()
    return store.read(QUICK_CANCELLATIONS)


def stream_customer_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each customer's score and tier whenever they make a purchase.

    The first run fits the linear model and its tier boundaries on historical data and saves them. Every run loads the
    saved model, so scores stay comparable across restarts.
    """
    store = open_store(spark, settings, "live_customer_scores")
    model_dir = f"{store.root}/model"
    if find_release(spark, model_dir) is None:
        model, customers = train_baseline(spark, data_dir, settings)
        save_baseline(
            spark,
            model_dir,
            model,
            baseline_edges(customers.labelled, settings),
            settings,
        )
    baseline = load_baseline(spark, model_dir, settings)
    feed = stream_feed(spark, data_dir, settings.files_per_batch)
    track_scores(
        feed, clean_history(spark, data_dir, baseline.settings), baseline, store
    ).awaitTermination()
    return read_current_rows(store, CUSTOMER_SCORES)


def stream_returning_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect returning customers so that they can be removed from win-back lists immediately.

    Returns one row per historical customer with a later sale in the feed: their return date, days inactive and spend
    since returning.
    """
    store = open_store(spark, settings, "live_returning_customers")
    feed = stream_feed(spark, data_dir, settings.files_per_batch)
    track_returns(
        feed, clean_history(spark, data_dir, settings), store, settings
    ).awaitTermination()
    return money_as_double(read_returned_customers(store))
