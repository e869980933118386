"""Incremental per-customer aggregates, used to derive features without rescanning the history.

Min/max dates, line counts and revenue can be merged across batches. Distinct counts cannot, so invoices that were
already counted are tracked in a separate table; a per-customer set would grow without bound for a reseller.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from worthcast.config import CANCELLATION_PREFIX
from worthcast.execution import held, materialize
from worthcast.functions.dates import timestamp_ntz_literal
from worthcast.functions.money import MONEY_TYPE
from worthcast.incremental.intake import PROCESSED_LINES, SEED_BATCH
from worthcast.operators.cleaning import clean_lines, filter_dated_lines
from worthcast.operators.features import FEATURE_TABLE_COLUMNS, with_features
from worthcast.sources.feed import Batch
from worthcast.storage.merges import (
    upsert_aggregates,
    read_current_rows,
    insert_new,
    run_batch,
)
from worthcast.storage.store import Changes, Store, Table, partition_by_hash

_MERGE_AGGREGATES = {
    "first_purchase": F.min,
    "last_purchase": F.max,
    "frequency": F.sum,
    "line_count": F.sum,
    "revenue": F.sum,
}

BY_CUSTOMER = partition_by_hash("customer_id")

CUSTOMER_TOTALS = Table(
    "customer_totals",
    "customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency bigint, "
    f"line_count bigint, revenue {MONEY_TYPE}, revision bigint",
    key=("customer_id",),
    partitioning=BY_CUSTOMER,
)
# invoice_no is the leading key column because it increases over time, which lets new batches skip older files.
COUNTED_INVOICES = Table(
    "counted_invoices",
    "customer_id bigint, invoice_no string",
    key=("invoice_no", "customer_id"),
    partitioning=partition_by_hash("invoice_no", "customer_id"),
)


def seed_customers(store: Store, clean_df: DataFrame) -> None:
    """Initialize the customer totals from the cleaned history. No-op if already seeded."""
    run_batch(
        store,
        lambda changes: _merge_lines(changes, filter_dated_lines(clean_df)),
        SEED_BATCH,
    )


def update_customers(
    store: Store, batch: Batch, cancellation_prefix: str = CANCELLATION_PREFIX
) -> None:
    """Merge a feed batch into the customer totals. No-op if the batch was already processed."""
    with held(
        clean_lines(batch.rows, cancellation_prefix).drop("stock_code", "description")
    ) as clean_df:
        run_batch(
            store, lambda changes: merge_feed_lines(changes, clean_df), batch.name
        )


def merge_feed_lines(changes: Changes, clean_feed_df: DataFrame) -> DataFrame:
    """Merge cleaned feed lines not yet processed and return the updated totals of the affected customers."""
    return _merge_lines(
        changes, insert_new(changes, PROCESSED_LINES, filter_dated_lines(clean_feed_df))
    )


def _merge_lines(changes: Changes, lines_df: DataFrame) -> DataFrame:
    invoices_df = materialize(_aggregate_invoices(lines_df))
    has_invoice_key = col("invoice_no").isNotNull() & col("customer_id").isNotNull()
    invoice_keys_df = invoices_df.filter(has_invoice_key).select(*COUNTED_INVOICES.key)
    new_invoices_df = insert_new(
        changes, COUNTED_INVOICES, invoice_keys_df, has_copies=False
    )
    if changes.store.holds(COUNTED_INVOICES):
        frequency_df = new_invoices_df.select("customer_id", lit(1).alias("frequency"))
        increments_df = invoices_df.withColumn("frequency", lit(0)).unionByName(
            frequency_df, allowMissingColumns=True
        )
    else:
        # The first batch is usually the full history. All its invoices are new, so they need not be read back.
        increments_df = invoices_df.withColumn("frequency", has_invoice_key.cast("int"))
    return upsert_aggregates(
        changes, CUSTOMER_TOTALS, increments_df, _MERGE_AGGREGATES, among=invoices_df
    )


def _aggregate_invoices(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines by invoice and customer. Lines with a null invoice number form one row per customer."""
    return lines_df.groupBy(*COUNTED_INVOICES.key).agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count("*").alias("line_count"),
        F.sum("revenue").alias("revenue"),
    )


def read_customer_features(store: Store, aov_basis: str = "line") -> DataFrame:
    """Return each customer's features as of the latest stored purchase, with their first and last purchase dates.

    Recency is computed at read time, so stored rows do not need updating as time passes.
    """
    latest_purchase = store.read(CUSTOMER_TOTALS).agg(F.max("last_purchase")).first()[0]
    features_df = with_features(
        read_current_rows(store, CUSTOMER_TOTALS),
        timestamp_ntz_literal(latest_purchase),
        aov_basis,
    )
    return features_df.select(*FEATURE_TABLE_COLUMNS, "first_purchase", "last_purchase")
