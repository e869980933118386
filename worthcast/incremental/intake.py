"""Track which feed files and lines a job has processed.

Lines can be redelivered at any time, so every ``line_id`` must be retained indefinitely. Duplicates keep the original
``sent_at``, so deduplication only needs to scan the ``sent_week`` partitions that a batch covers.
"""

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from worthcast.execution import materialize
from worthcast.functions.dates import week_start
from worthcast.functions.money import MONEY_TYPE
from worthcast.sources.feed import Batch, list_feed_files, monthly_batches, read_feed
from worthcast.storage.merges import run_batch
from worthcast.storage.store import Partitioning, Store, Table

# Name of the initial batch that backfills the history before any feed data is ingested.
SEED_BATCH = "history"

BY_SENT_WEEK = Partitioning("sent_week", lambda: week_start(col("sent_at")))

PROCESSED_LINES = Table(
    "counted_lines",
    "line_id bigint, sent_at timestamp_ntz, customer_id bigint, invoice_no string, invoice_date timestamp_ntz, "
    f"country string, quantity int, revenue {MONEY_TYPE}",
    key=("line_id",),
    partitioning=BY_SENT_WEEK,
)
MERGED_FILES = Table("merged_files", "path string, length bigint, changed_at bigint")


def ingest_feed(store: Store, data_dir: str, merge_fn: Callable[[Batch], None]) -> None:
    """Call ``merge_fn`` on each monthly feed batch, skipping files older than the oldest unmerged file."""
    listing = list_feed_files(store.spark, data_dir)
    new_files = materialize(
        listing.join(store.read(MERGED_FILES), listing.columns, "left_anti")
    )
    if (min_changed_at := new_files.agg(F.min("changed_at")).first()[0]) is None:
        return
    for batch in monthly_batches(
        read_feed(store.spark, data_dir, changed_from=min_changed_at)
    ):
        merge_fn(batch)
    run_batch(store, lambda changes: changes.append(MERGED_FILES, new_files))
