"""Readers for the invoice line feed. Delivery is at-least-once: rows with the same ``line_id`` are duplicates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from worthcast.functions.dates import month_start
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.sources.tables import stream_table, table_path

FEED_SCHEMA = f"line_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}"


class Batch(NamedTuple):
    """Feed rows merged as a unit, identified by a name that changes when the rows change."""

    name: str
    rows: DataFrame


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed file's ``path``, ``length`` and ``changed_at`` (epoch microseconds) without opening it."""
    listing = spark.read.load(table_path(data_dir, "invoice_feed"), "binaryFile")
    return listing.select(
        "path", "length", unix_micros("modificationTime").alias("changed_at")
    )


def read_feed(
    spark: SparkSession, data_dir: str, changed_from: int | None = None
) -> DataFrame:
    """Read the feed, including duplicates, optionally limited to files modified at or after ``changed_from``."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "invoice_feed"))
    if changed_from is None:
        return feed
    return feed.filter(
        col("_metadata.file_modification_time") >= timestamp_micros(lit(changed_from))
    )


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate feed rows on ``line_id``."""
    return feed.dropDuplicates(["line_id"])


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a streaming file source."""
    return stream_table(spark, data_dir, "invoice_feed", FEED_SCHEMA, files_per_batch)


def monthly_batches(feed: DataFrame) -> list[Batch]:
    """Split the feed into batches by ``sent_at`` month, oldest first.

    Batch names include a checksum of the line IDs, so a month that has gained rows since it was merged is not skipped.
    """
    sent_at = col("sent_at")
    line_id = col("line_id")
    monthly_stats = feed.groupBy(month_start(sent_at)).agg(
        count("*"),
        F.sum(xxhash64(line_id).cast("decimal(20,0)")),
        F.min(line_id),
        F.max(line_id),
    )
    batches = []
    for month, row_count, checksum, min_id, max_id in sorted(monthly_stats.collect()):
        # Spark cannot prune Parquet row groups on timestamp_ntz, so also filter on the ID range for predicate pushdown.
        batch_df = feed.filter(
            line_id.between(min_id, max_id) & (month_start(sent_at) == month)
        )
        batches.append(Batch(f"{month:%Y-%m}:{row_count}:{checksum}", batch_df))
    return batches
