"""Purchase interval metrics and overdue customer detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    product,
    row_number,
    stddev_pop,
    when,
)

from worthcast.execution import materialize
from worthcast.functions.money import ratio, total
from worthcast.operators.cleaning import filter_dated_lines
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import (
    unpivot_to_series,
    count_edges_below,
    quantiles,
)


def purchase_days(clean_df: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase dates, limiting them to one row per calendar day."""
    return (
        filter_dated_lines(clean_df)
        .select("customer_id", col("invoice_date").cast("date").alias("day"))
        .distinct()
    )


def purchase_gaps(clean_df: DataFrame) -> DataFrame:
    """Summarize the days between consecutive purchase dates per customer; gap statistics are null for a single date."""
    window = Window.partitionBy("customer_id")
    # The first date has a null gap, which sorts first, so the median for n dates is centered on row n / 2 + 1.
    is_median_row = (
        F.abs(
            2 * row_number().over(window.orderBy("gap")) - F.count("*").over(window) - 2
        )
        <= 1
    )
    return (
        purchase_days(clean_df)
        .withColumn("gap", datediff("day", lag("day").over(window.orderBy("day"))))
        .withColumn("middle_gap", when(is_median_row, col("gap")))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            avg("middle_gap").alias("median_gap"),
            stddev_pop("gap").alias("stddev_gap"),
            F.max("gap").alias("max_gap"),
            max_by("gap", "day").alias("last_gap"),
        )
    )


def compute_repurchase_curve(clean_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the time to a second purchase date.

    Customers with no repeat purchase are right-censored at the end of the data rather than treated as churned.
    """
    day = col("day")
    first_day = col("first_day")
    second_day = col("second_day")
    durations = materialize(
        purchase_days(clean_df)
        .withColumn("first_day", F.min(day).over(Window.partitionBy("customer_id")))
        .groupBy("customer_id", first_day)
        .agg(
            F.min(when(day > first_day, day)).alias("second_day"),
            F.max(day).alias("last_day"),
        )
        .groupBy(
            datediff(second_day, first_day).alias("wait"),
            when(second_day.isNull(), first_day).alias("only_day"),
        )
        .agg(F.count("*").alias("size"), F.max("last_day").alias("last_day"))
    )
    last_day = durations.agg(F.max("last_day")).first()[0]
    count = col("size")
    repurchased = col("wait").isNotNull()
    # Both unpartitioned windows see one row per elapsed_days value, so their size is bounded by the date range.
    asc_window = Window.orderBy("elapsed_days")
    desc_window = Window.orderBy(desc("elapsed_days"))
    return (
        durations.groupBy(
            coalesce("wait", datediff(lit(last_day), "only_day")).alias("elapsed_days")
        )
        .agg(
            total(when(repurchased, count)).alias("returned"),
            total(when(~repurchased, count)).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(col("returned") + col("censored")).over(desc_window)
        )
        .withColumn(
            "still_away", product(1 - col("returned") / col("at_risk")).over(asc_window)
        )
        .select("elapsed_days", "at_risk", "returned", "censored", "still_away")
    )


def overdue_top_spenders(features: DataFrame, gap_multiplier: int = 2) -> DataFrame:
    """Rank top-quartile spenders inactive for over ``gap_multiplier`` times their mean gap, highest spend first."""
    spend = col("monetary_value")
    recency = col("recency")
    tenure = col("tenure_days")
    gap_count = col("frequency") - 1
    upper_quartile = quantiles(unpivot_to_series(features, ["monetary_value"]), [0.75])[
        "monetary_value"
    ]
    overdue_df = features.filter(
        (count_edges_below(spend, upper_quartile) == 1)
        & (gap_count >= 1)
        & (tenure >= 1)
        & (recency * gap_count > gap_multiplier * tenure)
    )
    return add_row_numbers(overdue_df, [spend.desc(), "customer_id"]).select(
        "customer_id",
        recency,
        spend,
        ratio(tenure, gap_count).alias("usual_gap"),
        ratio(recency * gap_count, tenure).alias("overdue_ratio"),
        col("position").alias("priority"),
    )
