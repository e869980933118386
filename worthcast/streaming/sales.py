"""Streaming jobs that aggregate daily revenue and detect sales cancelled within a day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.dates import week_start
from worthcast.functions.money import MONEY_TYPE, line_value
from worthcast.functions.text import normalize_country
from worthcast.incremental.intake import BY_SENT_WEEK, PROCESSED_LINES
from worthcast.operators.cancellations import pair_within_a_day
from worthcast.operators.cleaning import (
    clean_lines,
    filter_dated_lines,
    is_cancellation,
    is_clean,
)
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.storage.merges import upsert_aggregates, insert_new
from worthcast.storage.store import Changes, Partitioning, Store, Table
from worthcast.streaming.runner import start_stream

LATENESS_LIMIT = timedelta(hours=168)

_BY_INVOICE_WEEK = Partitioning("invoice_week", lambda: week_start(col("invoice_date")))

DAILY_REVENUE = Table(
    "daily_revenue",
    f"sales_day date, country string, line_count bigint, units bigint, revenue {MONEY_TYPE}, revision bigint",
    key=("sales_day", "country"),
)
LATE_LINES = Table(
    "late_lines", f"{FEED_SCHEMA}, revenue {MONEY_TYPE}", ("line_id",), BY_SENT_WEEK
)
PRODUCT_EVENTS = Table(
    "product_events",
    "line_id bigint, customer_id bigint, stock_code string, invoice_date timestamp_ntz, is_sale boolean, "
    f"revenue {MONEY_TYPE}",
    key=("line_id",),
    partitioning=_BY_INVOICE_WEEK,
)
QUICK_CANCELLATIONS = Table(
    "quick_cancellations",
    "sale_line_id bigint, cancel_line_id bigint, customer_id bigint, stock_code string, minutes_after bigint, "
    "sale_revenue double",
)


def track_daily_revenue(
    feed_df: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Update ``DAILY_REVENUE``, routing lines sent more than ``LATENESS_LIMIT`` after the sale to ``LATE_LINES``."""

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        is_late = _send_delay() > lit(LATENESS_LIMIT)
        insert_new(changes, LATE_LINES, batch_df.filter(is_late))
        increments_df = insert_new(
            changes, PROCESSED_LINES, batch_df.filter(~is_late)
        ).select(
            col("invoice_date").cast("date").alias("sales_day"),
            normalize_country(col("country")).alias("country"),
            lit(1).alias("line_count"),
            col("quantity").alias("units"),
            "revenue",
        )
        upsert_aggregates(
            changes,
            DAILY_REVENUE,
            increments_df,
            {"line_count": F.sum, "units": F.sum, "revenue": F.sum},
        )

    sales_df = filter_dated_lines(clean_lines(feed_df, settings.cancellation_prefix))
    return start_stream(sales_df, store, process_batch, settings.poll_seconds)


def track_quick_cancellations(
    feed_df: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append sales cancelled within a day to ``QUICK_CANCELLATIONS``, regardless of arrival order.

    Each pair is emitted exactly once, by the batch in which its second line arrives. Lines sent more than
    ``LATENESS_LIMIT`` before or after their invoice date are ignored.
    """

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        new_df = insert_new(changes, PRODUCT_EVENTS, batch_df)
        weeks = [
            date.fromisoformat(week) for week in _BY_INVOICE_WEEK.summarize(new_df)
        ]
        stored_df = store.read(
            PRODUCT_EVENTS,
            [
                str(week + timedelta(weeks=offset))
                for week in weeks
                for offset in (-1, 0, 1)
            ],
        )
        is_sale = col("is_sale")
        new_sale_pairs_df = pair_within_a_day(
            new_df.filter(is_sale), new_df.union(stored_df).filter(~is_sale)
        )
        stored_sale_pairs_df = pair_within_a_day(
            stored_df.filter(is_sale), new_df.filter(~is_sale)
        )
        changes.append(
            QUICK_CANCELLATIONS, new_sale_pairs_df.union(stored_sale_pairs_df)
        )

    is_clean_sale = is_clean(settings.cancellation_prefix)
    events_df = (
        feed_df.dropna(subset=["customer_id", "stock_code"])
        .filter(
            (is_clean_sale | is_cancellation(settings.cancellation_prefix))
            & (F.abs(_send_delay()) <= lit(LATENESS_LIMIT))
        )
        .select(
            *("line_id", "customer_id", "stock_code", "invoice_date"),
            is_clean_sale.alias("is_sale"),
            when(is_clean_sale, line_value(col("quantity"), col("unit_price"))).alias(
                "revenue"
            ),
        )
    )
    return start_stream(events_df, store, process_batch, settings.poll_seconds)


def _send_delay() -> Column:
    return col("sent_at") - col("invoice_date")
