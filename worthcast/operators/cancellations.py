"""Reconcile cancellations, which cleaning drops, with the sales they reverse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from worthcast.config import CANCELLATION_PREFIX
from worthcast.execution import broadcast_if_small, materialize, task_count
from worthcast.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    time_bucket,
    whole_days_between,
)
from worthcast.functions.money import is_positive_price, line_value, percent, total
from worthcast.operators.cleaning import filter_dated_lines, is_cancellation, is_clean

_PRODUCT_KEY = ["customer_id", "stock_code"]
_SLOTS_PER_DAY = 6
_SALT_BUCKETS = 64


def net_value(lines: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Compute gross revenue, cancelled value and net revenue per customer. Cancellations count by absolute value."""
    quantity = col("quantity")
    price = col("unit_price")
    is_cancelled = is_cancellation(prefix)
    is_valid = (
        col("customer_id").isNotNull() & (quantity != 0) & is_positive_price(price)
    )
    abs_value = F.abs(line_value(quantity, price))
    gross = col("gross_revenue")
    cancelled_value = col("cancelled_value")
    return (
        lines.filter(is_valid & (is_cancelled | (quantity > 0)))
        .groupBy("customer_id")
        .agg(
            total(when(~is_cancelled, abs_value)).alias("gross_revenue"),
            total(when(is_cancelled, abs_value)).alias("cancelled_value"),
        )
        .withColumns(
            {
                "net_revenue": gross - cancelled_value,
                "cancelled_pct": percent(cancelled_value, gross),
            }
        )
    )


def match_cancellations_to_sales(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Match each cancellation line to the customer's latest sale of that product at or before it, if any."""
    cancellations = materialize(
        lines.filter(is_cancellation(prefix)).select(
            col("invoice_no").alias("cancel_no"),
            *_PRODUCT_KEY,
            "quantity",
            "invoice_date",
        )
    )
    join_key = [*_PRODUCT_KEY, "invoice_date"]
    cancel_events = cancellations.select(join_key).dropna()
    cancelled_keys = broadcast_if_small(
        materialize(cancel_events.select(_PRODUCT_KEY).distinct())
    )
    sales = filter_dated_lines(lines.filter(is_clean(prefix))).join(
        cancelled_keys, _PRODUCT_KEY, "left_semi"
    )
    # Materializing gives the matches their own shuffle before the join, which lets Spark split a skewed key.
    matches = materialize(_asof_join_sales(cancel_events, sales))
    return cancellations.join(matches, join_key, "left").select(
        "cancel_no",
        *_PRODUCT_KEY,
        "quantity",
        col("invoice_date").alias("cancelled_at"),
        col("sale.invoice_no").alias("sale_no"),
        col("sale.invoice_date").alias("sold_at"),
        whole_days_between(col("sale.invoice_date"), col("invoice_date")).alias(
            "days_after"
        ),
    )


def _asof_join_sales(events: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join events to sales by unioning them and forward-filling the latest sale, avoiding a pairwise join.

    Each customer and product timeline is partitioned by day, so a hot key does not end up in a single task. An event
    with no earlier sale that day falls back to the latest sale of the preceding days, taken from a daily aggregate.
    """
    day_key = [*_PRODUCT_KEY, "day"]
    timeline = materialize(
        sales.select(
            *events.columns, struct("invoice_date", "invoice_no").alias("sale")
        )
        .unionByName(events, allowMissingColumns=True)
        .groupBy(*events.columns)
        .agg(
            F.max("sale").alias("sale"), bool_or(col("sale").isNull()).alias("is_asked")
        )
        .withColumn("day", col("invoice_date").cast("date"))
    )
    prior_days_window = (
        Window.partitionBy(_PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_prior_sales = (
        timeline.groupBy(day_key)
        .agg(F.max("sale").alias("close"))
        .select(*day_key, F.max("close").over(prior_days_window).alias("opening"))
    )
    return (
        timeline.withColumn(
            "sale",
            F.max("sale").over(Window.partitionBy(day_key).orderBy("invoice_date")),
        )
        .filter("is_asked")
        .join(latest_prior_sales, day_key)
        .select(*events.columns, coalesce("sale", "opening").alias("sale"))
    )


def pair_within_a_day(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Pair feed sales with the cancellations of the same customer and product 0 to 24 hours later.

    The join key includes a time bucket of a few hours, and each cancellation is exploded over the buckets covering
    the preceding 24 hours. This avoids a per-customer cross join, and nearly every candidate pair matches. Sales are
    also salted, and cancellations are replicated only to the salts in use, which spreads a hot key across many tasks.
    """
    slot = time_bucket(col("invoice_date"), SECONDS_PER_DAY // _SLOTS_PER_DAY)
    salted_sales = sales.select(
        *_PRODUCT_KEY,
        slot.alias("slot"),
        pmod(xxhash64("line_id"), _SALT_BUCKETS).alias("salt"),
        col("line_id").alias("sale_line_id"),
        col("invoice_date").alias("sold_at"),
        col("revenue").alias("sale_revenue"),
    )
    bucketed_cancellations = cancellations.select(
        *_PRODUCT_KEY,
        explode(sequence(slot - _SLOTS_PER_DAY, slot)).alias("slot"),
        col("line_id").alias("cancel_line_id"),
        col("invoice_date").alias("cancelled_at"),
    )
    sold_at = col("sold_at")
    cancelled_at = col("cancelled_at")
    join_key = [*_PRODUCT_KEY, "slot", "salt"]
    num_partitions = task_count(sales.sparkSession)
    salted_cancellations = bucketed_cancellations.join(
        salted_sales.select(join_key).distinct(), join_key[:-1]
    )
    return (
        salted_sales.repartition(num_partitions, *join_key)
        .join(salted_cancellations.repartition(num_partitions, *join_key), join_key)
        .filter(cancelled_at.between(sold_at, sold_at + expr("INTERVAL 24 HOURS")))
        .withColumn("minutes_after", floor(seconds_between(sold_at, cancelled_at) / 60))
        .select(
            "sale_line_id",
            "cancel_line_id",
            *_PRODUCT_KEY,
            "minutes_after",
            "sale_revenue",
        )
    )
