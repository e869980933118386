"""Customer tier history as a Type 2 slowly changing dimension (SCD), with one row per validity interval."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from worthcast.errors import InputError
from worthcast.functions.dates import timestamp_ntz_literal
from worthcast.storage.store import Partitioning, Store, Table

_OPEN = "open"
_BY_CLOSING_DAY = Partitioning(
    "closed_on", lambda: coalesce(to_date("valid_to").cast("string"), lit(_OPEN))
)

TIER_INTERVALS = Table(
    "tier_stretches",
    "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, segment string",
    partitioning=_BY_CLOSING_DAY,
)


def get_last_run_time(store: Store) -> datetime | None:
    """Return the timestamp of the latest recorded run, or ``None`` if there are no runs."""
    return datetime.fromisoformat(store.batches[-1]) if store.batches else None


def record_run(store: Store, run_at: datetime, customer_tiers: DataFrame) -> None:
    """Merge a scoring run, closing the current interval and opening a new one for each customer whose tier changed.

    Closed intervals are never rewritten, customers absent from the run keep their tier, and a run that is already
    recorded is ignored.
    """
    if run_at.isoformat() in store.batches:
        return
    if (last_run_at := get_last_run_time(store)) and run_at < last_run_at:
        raise InputError(
            f"the run of {run_at} is older than the last recorded one, of {last_run_at}"
        )

    def build_interval(
        valid_from: Column, valid_to: datetime | None, segment_column: str
    ) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            timestamp_ntz_literal(valid_to).alias("valid_to"),
            col(segment_column).alias("segment"),
        )

    new_interval = build_interval(timestamp_ntz_literal(run_at), None, "new_segment")
    closed_interval = build_interval(col("valid_from"), run_at, "segment")
    intervals = (
        when(col("segment").isNull(), array(new_interval))
        .when(
            col("segment") != col("new_segment"), array(closed_interval, new_interval)
        )
        .otherwise(array(build_interval(col("valid_from"), None, "segment")))
    )
    new_tiers = customer_tiers.select(
        "customer_id", col("segment").alias("new_segment")
    ).dropna()
    open_folders = store.folders(TIER_INTERVALS, [_OPEN])
    joined = store.read_folders(TIER_INTERVALS, open_folders).join(
        new_tiers, "customer_id", "full"
    )
    with store.batch(run_at.isoformat()) as changes:
        rows = joined.select("customer_id", inline(intervals))
        changes.replace(TIER_INTERVALS, open_folders, rows, slice_by="customer_id")


def read_tier_intervals(store: Store) -> DataFrame:
    """Return all tier intervals, with ``is_current`` flagging each customer's open interval."""
    return store.read(TIER_INTERVALS).withColumn("is_current", col("valid_to").isNull())
