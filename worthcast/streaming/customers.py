"""Streaming jobs that rescore customers as they buy and track those who return after the historical period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import materialize
from worthcast.functions.dates import whole_days_between
from worthcast.functions.money import MONEY_TYPE
from worthcast.incremental.customers import (
    BY_CUSTOMER,
    merge_feed_lines,
    seed_customers,
)
from worthcast.incremental.intake import PROCESSED_LINES, SEED_BATCH
from worthcast.models.saved import SavedBaseline
from worthcast.operators.cleaning import clean_lines, filter_dated_lines
from worthcast.operators.features import with_features
from worthcast.operators.tiers import assign_tiers
from worthcast.storage.merges import (
    upsert_aggregates,
    read_current_rows,
    insert_new,
    lookup_by_keys,
    run_batch,
    upsert,
)
from worthcast.storage.store import Changes, Store, Table
from worthcast.streaming.runner import start_stream

CUSTOMER_SCORES = Table(
    "customer_scores",
    "customer_id bigint, last_purchase timestamp_ntz, tenure_days bigint, frequency bigint, monetary_value double, "
    "aov double, predicted_clv double, segment string, revision bigint",
    key=("customer_id",),
    partitioning=BY_CUSTOMER,
)
LAST_SEEN = Table(
    "last_seen",
    "customer_id bigint, last_seen timestamp_ntz",
    ("customer_id",),
    BY_CUSTOMER,
)
RETURNS = Table(
    "returns",
    f"customer_id bigint, last_seen timestamp_ntz, returned_at timestamp_ntz, revenue_since {MONEY_TYPE}, "
    "revision bigint",
    key=("customer_id",),
    partitioning=BY_CUSTOMER,
)


def track_scores(
    feed_df: DataFrame,
    clean_history_df: DataFrame,
    baseline: SavedBaseline,
    store: Store,
) -> StreamingQuery:
    """Upsert each purchasing customer's score and tier, as of their latest purchase, into ``CUSTOMER_SCORES``."""
    settings = baseline.settings

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        features_df = with_features(
            merge_feed_lines(changes, batch_df),
            col("last_purchase"),
            settings.aov_basis,
        )
        upsert(
            changes,
            CUSTOMER_SCORES,
            assign_tiers(baseline.model.score(features_df), baseline.edges),
        )

    seed_customers(store, clean_history_df)
    return start_stream(
        _prepare_sales(feed_df, settings), store, process_batch, settings.poll_seconds
    )


def track_returns(
    feed_df: DataFrame,
    clean_history_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert customers who buy again after their last purchase in ``clean_history_df`` into ``RETURNS``."""

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        new_lines_df = insert_new(changes, PROCESSED_LINES, batch_df)
        purchases_df = materialize(
            new_lines_df.groupBy(
                "customer_id", col("invoice_date").alias("returned_at")
            )
            .agg(F.sum("revenue").alias("revenue_since"))
            .join(lookup_by_keys(store, LAST_SEEN, new_lines_df), "customer_id")
            .filter(col("returned_at") > col("last_seen"))
        )
        upsert_aggregates(
            changes,
            RETURNS,
            purchases_df,
            {"last_seen": F.max, "returned_at": F.min, "revenue_since": F.sum},
        )

    last_seen_df = (
        filter_dated_lines(clean_history_df)
        .groupBy("customer_id")
        .agg(F.max("invoice_date").alias("last_seen"))
    )
    run_batch(
        store, lambda changes: changes.append(LAST_SEEN, last_seen_df), SEED_BATCH
    )
    return start_stream(
        _prepare_sales(feed_df, settings), store, process_batch, settings.poll_seconds
    )


def read_returned_customers(store: Store) -> DataFrame:
    """Read the returning customers recorded by ``track_returns``, with the number of whole days they were inactive."""
    days_away = whole_days_between(col("last_seen"), col("returned_at")).alias(
        "days_away"
    )
    return read_current_rows(store, RETURNS).select(
        "customer_id", "last_seen", "returned_at", days_away, "revenue_since"
    )


def _prepare_sales(feed_df: DataFrame, settings: Settings) -> DataFrame:
    return filter_dated_lines(clean_lines(feed_df, settings.cancellation_prefix)).drop(
        "stock_code", "description"
    )
