"""Customer retention metrics: overall and by horizon, market, cohort and month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from worthcast.execution import materialize, create_local_df
from worthcast.functions.dates import month_from_number, month_number
from worthcast.functions.money import percent, ratio, total
from worthcast.functions.text import normalize_country
from worthcast.operators.cleaning import filter_dated_lines
from worthcast.operators.ordering import top_per_group
from worthcast.operators.periods import cutoff_dates, is_past


def overall_retention(clean_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return one row with the number of pre-cutoff customers and the share who purchased on or after the cutoff."""
    before_cutoff = is_past(cutoff)
    return (
        filter_dated_lines(clean_df)
        .groupBy("customer_id")
        .agg(
            bool_or(before_cutoff).alias("has_past"),
            bool_or(~before_cutoff).alias("has_future"),
        )
        .filter("has_past")
        .agg(count("*").alias("customers"), count_if("has_future").alias("retained"))
        .transform(_with_retention_pct)
        .withColumn("lapsed_pct", 100 - col("retention_pct"))
    )


def retention_per_horizon(
    clean_df: DataFrame, horizons: Sequence[int] = range(1, 13)
) -> DataFrame:
    """Compute retention and mean future value per horizon. ``horizons`` are in months and must be ascending.

    Lines are pre-aggregated to avoid exploding them per horizon. A line's ``age`` is the number of cutoffs it precedes.
    Customers with the same minimum and maximum age have the same retention status at every horizon, so only a few
    aggregated rows need to be exploded.
    """
    cutoffs = cutoff_dates(clean_df, horizons)
    age = col("age")
    step = col("step")
    window = Window.partitionBy("customer_id")
    age_buckets = (
        filter_dated_lines(clean_df)
        .groupBy(
            "customer_id",
            sum(is_past(cutoff).cast("int") for cutoff in cutoffs).alias("age"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "oldest": F.max(age).over(window),
                "is_newest": age == F.min(age).over(window),
            }
        )
        .groupBy("oldest", "age")
        .agg(
            count_if("is_newest").alias("last_seen"), F.sum("revenue").alias("revenue")
        )
    )
    totals = (
        age_buckets.withColumn("step", explode(sequence(lit(0), "oldest")))
        .groupBy("step")
        .agg(
            F.sum("last_seen").alias("customers"),
            total(when(age < step, col("last_seen"))).alias("retained"),
            total(when(age < step, col("revenue"))).alias("future_revenue"),
        )
    )
    horizon_lookup = create_local_df(
        clean_df.sparkSession,
        [
            (index, *horizon)
            for index, horizon in enumerate(
                zip(horizons, cutoffs, strict=True), start=1
            )
        ],
        "step int, horizon_months int, cutoff_date timestamp_ntz",
    )
    return (
        horizon_lookup.join(totals, "step", "left")
        .fillna({"customers": 0, "retained": 0})
        .transform(_with_retention_pct)
        .withColumn("mean_future_clv", ratio(col("future_revenue"), col("customers")))
        .drop("step", "future_revenue")
    )


def retention_per_market(clean_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Compute retention and mean values per country, assigning customers to their top country by pre-cutoff spend."""
    before_cutoff = is_past(cutoff)
    revenue = col("revenue")
    window = Window.partitionBy("customer_id")
    spend_by_country = (
        filter_dated_lines(clean_df)
        .groupBy("customer_id", normalize_country(col("country")).alias("country"))
        .agg(
            total(when(before_cutoff, revenue)).alias("past"),
            total(when(~before_cutoff, revenue)).alias("future"),
        )
        .withColumns(
            {
                "monetary_value": F.sum("past").over(window),
                "future_clv": F.sum("future").over(window),
            }
        )
        .filter(col("past") > 0)
    )
    customer_count = count("*")
    retained_count = count_if(col("future_clv") > 0)
    return (
        top_per_group(
            spend_by_country, "customer_id", [desc("past"), "country"], 1, "preference"
        )
        .groupBy("country")
        .agg(
            customer_count.alias("customers"),
            retained_count.alias("retained"),
            percent(retained_count, customer_count).alias("retention_pct"),
            ratio(F.sum("monetary_value"), customer_count).alias("mean_monetary_value"),
            ratio(F.sum("future_clv"), customer_count).alias("mean_future_clv"),
        )
    )


def active_months(clean_df: DataFrame) -> DataFrame:
    """Aggregate revenue per customer and active ``month`` number, adding first-month, lag and lead columns.

    ``pause`` is the number of months since the previous active month and ``previous_revenue`` is that month's revenue;
    both are null in the first month. Each customer has at most one row per month, regardless of their line count.
    """
    window = Window.partitionBy("customer_id").orderBy("month")
    return (
        filter_dated_lines(clean_df)
        .groupBy("customer_id", month_number(col("invoice_date")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "first_month": first("month").over(window),
                "pause": col("month") - lag("month").over(window),
                "previous_revenue": lag("revenue").over(window),
                "next_month": lead("month").over(window),
            }
        )
    )


def compute_cohort_retention(clean_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-purchase cohort and month offset."""
    activity = materialize(
        active_months(clean_df)
        .groupBy("first_month", "month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    month = col("month")
    first_month = col("first_month")
    size = col("cohort_size")
    last_month = lit(activity.agg(F.max(month)).first()[0]).cast("int")
    cohort_spine = activity.filter(month == first_month).select(
        first_month,
        col("active_customers").alias("cohort_size"),
        explode(sequence(first_month, last_month)).alias("month"),
    )
    active_count = coalesce("active_customers", lit(0))
    revenue = coalesce("revenue", lit(0))
    return cohort_spine.join(activity, ["first_month", "month"], "left").select(
        month_from_number(first_month).alias("cohort_month"),
        (month - first_month).alias("month_offset"),
        size,
        active_count.alias("active_customers"),
        percent(active_count, size).alias("retention_pct"),
        revenue.alias("revenue"),
        ratio(
            F.sum(revenue).over(Window.partitionBy(first_month).orderBy(month)), size
        ).alias("value_per_customer"),
    )


def customer_flow(clean_df: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per calendar month, including months with no sales."""
    month_gap = col("pause")
    counts = (
        active_months(clean_df)
        .groupBy("month")
        .agg(
            count("*").alias("active_customers"),
            count_if(month_gap.isNull()).alias("new_customers"),
            count_if(month_gap == 1).alias("retained_customers"),
            count_if(month_gap > 1).alias("returned_customers"),
        )
    )
    lapsed = col("month_before") - col("retained_customers")
    return (
        _fill_missing_months(counts, "active_customers")
        .withColumn("lapsed_customers", lapsed)
        .drop("month_before")
    )


def revenue_bridge(clean_df: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change into five components.

    New and reactivated customers add their revenue. Customers active in both months add ``expansion`` or subtract
    ``contraction``. Lapsed customers subtract their previous month's revenue.
    """
    month_gap = col("pause")
    revenue = col("revenue")
    prev_revenue = col("previous_revenue")
    components = (
        active_months(clean_df)
        .groupBy("month")
        .agg(
            total(when(month_gap.isNull(), revenue)).alias("new_revenue"),
            total(when(month_gap > 1, revenue)).alias("returned_revenue"),
            total(
                when(
                    (month_gap == 1) & (revenue > prev_revenue), revenue - prev_revenue
                )
            ).alias("expansion"),
            total(
                when(
                    (month_gap == 1) & (revenue < prev_revenue), prev_revenue - revenue
                )
            ).alias("contraction"),
            total(when(month_gap == 1, prev_revenue)).alias("continued"),
            total(revenue).alias("revenue"),
        )
    )
    return _fill_missing_months(components, "revenue").select(
        "month_start",
        col("month_before").alias("previous_revenue"),
        *("new_revenue", "returned_revenue", "expansion", "contraction"),
        (col("month_before") - col("continued")).alias("lapsed_revenue"),
        "revenue",
    )


def _fill_missing_months(totals: DataFrame, lag_col: str) -> DataFrame:
    """Return zero-filled totals by ``month_start``, with the previous month's ``lag_col`` as ``month_before``."""
    totals, month = materialize(totals), col("month")
    month_spine = totals.select(
        explode(sequence(F.min(month), F.max(month))).alias("month")
    )
    lagged_df = totals.select(
        (month + 1).alias("month"), col(lag_col).alias("month_before")
    )
    measures = [
        coalesce(name, lit(0)).alias(name)
        for name in (*totals.drop("month").columns, "month_before")
    ]
    return (
        month_spine.join(totals, "month", "left")
        .join(lagged_df, "month", "left")
        .select(month_from_number(month).alias("month_start"), *measures)
    )


def _with_retention_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "retention_pct", percent(col("retained"), col("customers"))
    )
