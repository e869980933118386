"""Cutoffs that split clean lines into a past window for features and a future window for the label."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from worthcast.functions.dates import shift_months, timestamp_ntz_literal


def months_before_latest(months: int) -> Column:
    """Build the cutoff aggregate: the latest invoice date minus ``months`` calendar months; null if none is dated."""
    return shift_months(F.max("invoice_date"), -months)


def cutoff_dates(
    clean_df: DataFrame, months_back: Iterable[int]
) -> list[datetime | None]:
    """Compute the cutoff for each offset in ``months_back`` in a single pass."""
    return list(clean_df.agg(*map(months_before_latest, months_back)).first())


def cutoff_date(clean_df: DataFrame, months_back: int) -> datetime | None:
    """Compute the cutoff for a single month offset. See ``cutoff_dates``."""
    return cutoff_dates(clean_df, [months_back])[0]


def is_past(cutoff: datetime | None) -> Column:
    """Check whether a line is before the cutoff. Lines exactly at the cutoff are future; undated lines yield null."""
    return col("invoice_date") < timestamp_ntz_literal(cutoff)


def snapshot_after(last_purchase: Column) -> Column:
    """Return the reference timestamp for recency: one day after the latest line in the feature window."""
    return last_purchase + expr("INTERVAL 1 DAY")


def label_windows(clean_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the dated lines with a ``time_window`` of ``past`` or ``future``."""
    time_window = when(is_past(cutoff), "past").otherwise("future")
    return clean_df.filter(col("invoice_date").isNotNull()).withColumn(
        "time_window", time_window
    )


def describe_windows(clean_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return one row with a run's latest, cutoff and snapshot dates and the line count of each window."""
    invoice_date = col("invoice_date")
    is_before_cutoff = is_past(cutoff)
    return clean_df.agg(
        F.max(invoice_date).alias("latest_date"),
        timestamp_ntz_literal(cutoff).alias("cutoff_date"),
        snapshot_after(F.max(when(is_before_cutoff, invoice_date))).alias(
            "snapshot_date"
        ),
        count("*").alias("clean_lines"),
        count_if(is_before_cutoff).alias("past_lines"),
        count_if(~is_before_cutoff).alias("future_lines"),
        count_if(invoice_date.isNull()).alias("undated_lines"),
    )
