"""Raw sales history, partitioned by invoice month and updated from the feed and from invoice corrections.

The lines table is append-only. Corrections are stored in a separate table and merged on read, so neither feed batches
nor corrections rewrite existing files, and they can arrive in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from worthcast.config import CANCELLATION_PREFIX
from worthcast.execution import broadcast_if_small, held, materialize
from worthcast.functions.dates import month_label, month_start
from worthcast.functions.money import line_value, total
from worthcast.incremental.intake import SEED_BATCH
from worthcast.operators.cleaning import is_clean
from worthcast.operators.ledger import (
    correction_precedence,
    reissued_lines,
    get_latest_corrections,
)
from worthcast.sources.feed import Batch
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.storage.merges import read_current_rows, insert_new, run_batch, upsert
from worthcast.storage.store import Partitioning, Store, Table, partition_by_hash

_BY_MONTH = Partitioning("invoice_month", lambda: month_start(col("invoice_date")))

HISTORY = Table("lines", f"{LINE_SCHEMA}, line_id bigint", ("line_id",), _BY_MONTH)
CORRECTIONS = Table(
    "corrections",
    "invoice_no string, correction_id bigint, issued_at timestamp_ntz, is_void boolean, invoice_date timestamp_ntz, "
    "customer_id bigint, country string, "
    "new_lines array<struct<stock_code: string, description: string, quantity: int, unit_price: double>>, "
    "revision bigint",
    key=("invoice_no",),
    partitioning=partition_by_hash("invoice_no"),
)


def seed_history(store: Store, lines: DataFrame) -> None:
    """Backfill the lines that predate the feed. Does nothing if the store is already seeded."""
    seed_rows = lines.withColumn("line_id", lit(None))
    run_batch(
        store,
        lambda changes: changes.append(HISTORY, seed_rows, slice_by="invoice_no"),
        SEED_BATCH,
    )


def merge_batch(store: Store, batch: Batch) -> None:
    """Insert the batch's rows with a new ``line_id`` into their invoice month partitions."""
    with held(batch.rows.drop("sent_at")) as rows:
        run_batch(store, lambda changes: insert_new(changes, HISTORY, rows), batch.name)


def apply_corrections(store: Store, corrections: DataFrame) -> None:
    """Upsert corrections that replace, insert or void whole invoices.

    The latest ``issued_at`` takes precedence, with ties broken by the highest ``correction_id``. Late-arriving
    corrections that are older than the stored one are dropped.
    """
    precedence = correction_precedence()
    existing = read_current_rows(store, CORRECTIONS, among=corrections).select(
        "invoice_no", precedence.alias("standing")
    )
    updates = (
        get_latest_corrections(corrections)
        .join(existing, "invoice_no", "left")
        .filter(col("standing").isNull() | (precedence > col("standing")))
    )
    run_batch(store, lambda changes: upsert(changes, CORRECTIONS, updates))


def corrected_invoices(store: Store) -> DataFrame:
    """Return the distinct ``invoice_no`` values that have a correction, with a broadcast hint if small enough."""
    invoice_numbers = store.read(CORRECTIONS).select("invoice_no").distinct()
    return (
        broadcast_if_small(materialize(invoice_numbers))
        if store.holds(CORRECTIONS)
        else invoice_numbers
    )


def stored_lines(store: Store) -> DataFrame:
    """Return all raw lines with corrections applied. Each replaces its whole invoice, including late feed lines."""
    uncorrected = (
        store.read(HISTORY)
        .drop("line_id")
        .join(corrected_invoices(store), "invoice_no", "left_anti")
    )
    return uncorrected.unionByName(
        reissued_lines(read_current_rows(store, CORRECTIONS)), allowMissingColumns=True
    )


def summarize_history(
    store: Store, cancellation_prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Aggregate line counts by source, clean line count and clean revenue per invoice month, before corrections."""
    is_feed_line = col("line_id").isNotNull()
    is_clean_line = is_clean(cancellation_prefix)
    monthly_summary = (
        store.read(HISTORY)
        .groupBy(month_start(col("invoice_date")).alias("invoice_month"))
        .agg(
            count_if(~is_feed_line).alias("history_lines"),
            count_if(is_feed_line).alias("feed_lines"),
            count_if(is_clean_line).alias("clean_lines"),
            total(
                when(is_clean_line, line_value(col("quantity"), col("unit_price")))
            ).alias("revenue"),
        )
    )
    return monthly_summary.withColumn(
        "invoice_month", month_label(col("invoice_month"))
    )
