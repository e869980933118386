"""The five customer features and the label that they predict."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from worthcast.execution import materialize
from worthcast.functions.dates import timestamp_ntz_literal, whole_days_between
from worthcast.functions.money import ratio
from worthcast.operators.cleaning import filter_dated_lines
from worthcast.operators.periods import is_past, snapshot_after

# Model inputs, in feature vector order.
FEATURES = ("recency", "frequency", "monetary_value", "aov", "tenure_days")
LABEL = "future_clv_log"
FEATURE_TABLE_COLUMNS = (
    "customer_id",
    "recency",
    "tenure_days",
    "frequency",
    "monetary_value",
    "aov",
)
TRAINING_TABLE_COLUMNS = (*FEATURE_TABLE_COLUMNS, "future_clv", LABEL)

_AGGREGATE_COLUMNS = ("last_purchase", "frequency", "line_count", "revenue")


class CustomerTables(NamedTuple):
    """A labelled table for each cutoff, and the unlabelled features of the full history up to ``latest``."""

    training: list[DataFrame]
    current: DataFrame
    latest: datetime | None


def customer_tables(
    clean_df: DataFrame,
    cutoffs: Sequence[datetime | None] = (),
    aov_basis: str = "line",
) -> CustomerTables:
    """Build the customer tables for any number of ascending cutoffs in a single pass over the lines.

    Each training table contains the customers with a line before its cutoff. Its features use only those lines, and
    ``future_clv`` is the revenue from that cutoff to the next, or to the end of the data for the last cutoff.
    """
    periods = range(len(cutoffs) + 1)
    aggregates = materialize(_aggregate_before_cutoffs(clean_df, cutoffs))
    latest_dates = aggregates.agg(
        *[F.max(f"last_purchase_{period}") for period in periods]
    ).first()

    def build_features(period: int) -> DataFrame:
        period_df = aggregates.withColumnsRenamed(
            {f"{name}_{period}": name for name in _AGGREGATE_COLUMNS}
        )
        return with_features(
            period_df.filter(col("line_count") > 0),
            timestamp_ntz_literal(latest_dates[period]),
            aov_basis,
        )

    training = [
        build_features(period)
        .withColumn(
            "future_clv", (col(f"revenue_{period + 1}") - col("revenue")).cast("double")
        )
        .transform(with_log_label)
        .select(*TRAINING_TABLE_COLUMNS)
        for period in periods[:-1]
    ]
    return CustomerTables(
        training,
        build_features(periods[-1]).select(*FEATURE_TABLE_COLUMNS),
        latest_dates[-1],
    )


def _aggregate_before_cutoffs(
    clean_df: DataFrame, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Compute ``_AGGREGATE_COLUMNS`` per customer, suffixed by index, for each cutoff and then the full history.

    Pre-aggregating by invoice spreads a skewed customer across all tasks and replaces a distinct count with a count.
    """
    invoice_aggs = [F.min("invoice_date").alias("first_purchase")]
    customer_aggs = [F.min("first_purchase").alias("first_purchase")]
    for period, in_period in enumerate([*map(is_past, cutoffs), lit(True)]):
        last_purchase, frequency, line_count, revenue = (
            f"{name}_{period}" for name in _AGGREGATE_COLUMNS
        )
        invoice_aggs += [
            F.max(when(in_period, col("invoice_date"))).alias(last_purchase),
            count_if(in_period).alias(line_count),
            F.sum(when(in_period, col("revenue"))).alias(revenue),
        ]
        customer_aggs += [
            F.max(last_purchase).alias(last_purchase),
            count(when(col(line_count) > 0, col("invoice_no"))).alias(frequency),
            F.sum(line_count).alias(line_count),
            F.sum(revenue).alias(revenue),
        ]
    invoices = (
        filter_dated_lines(clean_df)
        .groupBy("customer_id", "invoice_no")
        .agg(*invoice_aggs)
    )
    return invoices.groupBy("customer_id").agg(*customer_aggs)


def with_features(
    aggregates: DataFrame, latest_date: Column, aov_basis: str = "line"
) -> DataFrame:
    """Derive the features from ``first_purchase``, ``last_purchase``, ``frequency``, ``line_count`` and ``revenue``.

    Recency is measured at the snapshot following the purchase time ``latest_date``. On the ``order`` basis, a customer
    whose invoice numbers are all null counts as having one order, so that every customer can be scored.
    """
    last_purchase = col("last_purchase")
    revenue = col("revenue")
    purchase_count = (
        col("line_count") if aov_basis == "line" else greatest("frequency", lit(1))
    )
    return aggregates.withColumns(
        {
            "recency": whole_days_between(last_purchase, snapshot_after(latest_date)),
            "tenure_days": whole_days_between(col("first_purchase"), last_purchase),
            "monetary_value": revenue.cast("double"),
            "aov": ratio(revenue, purchase_count),
        }
    )


def with_log_label(customers: DataFrame) -> DataFrame:
    """Add the label ``ln(1 + future_clv)``. The log transform keeps very large accounts from dominating the fit."""
    return customers.withColumn(LABEL, log1p("future_clv"))


def future_value(clean_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return revenue at or after the cutoff for each customer who has any, and whether they purchased before it."""
    is_before_cutoff = is_past(cutoff)
    return (
        filter_dated_lines(clean_df)
        .groupBy("customer_id")
        .agg(
            F.sum(when(~is_before_cutoff, col("revenue"))).alias("future_clv"),
            bool_or(is_before_cutoff).alias("has_past"),
        )
        .filter(col("future_clv").isNotNull())
    )


def attach_target(features: DataFrame, future_lines: DataFrame) -> DataFrame:
    """Label customers with their revenue in ``future_lines``, defaulting to 0. New customers are excluded."""
    future_revenue = future_lines.groupBy("customer_id").agg(
        F.sum("revenue").cast("double").alias("future_clv")
    )
    return with_log_label(
        features.join(future_revenue, "customer_id", "left").fillna({"future_clv": 0.0})
    )
