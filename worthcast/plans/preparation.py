"""Jobs that profile and clean the raw invoice lines and split them into time windows."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.money import money_as_double
from worthcast.operators.cleaning import count_by_rule, removed_lines
from worthcast.operators.periods import cutoff_date, describe_windows, label_windows
from worthcast.operators.quality import profile_columns, measure_duplicate_impact
from worthcast.operators.suspects import find_outlier_lines
from worthcast.plans.common import output_folder
from worthcast.plans.inputs import clean_history, read_raw_history
from worthcast.storage.sinks import publish_table


def input_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the missing, blank and distinct values in each raw column to catch bad input before a run.

    Returns one row per column. NaN counts as missing, space-only strings count as blank, and distinct counts are exact.
    """
    return profile_columns(read_raw_history(spark, data_dir, settings))


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write valid sales with their revenue, dropping guest purchases, cancellations and non-positive amounts.

    Prices are rounded to four decimals first. Undated lines, duplicates and sales that were later cancelled are kept.
    Downstream jobs read the output table when ``lines_dir`` points to it.
    """
    clean_df = money_as_double(clean_history(spark, data_dir, settings))
    return publish_table(clean_df, output_folder(spark, settings, "clean_lines"))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the lines dropped by each cleaning rule and write those lines for inspection.

    Returns one row per rule. A line counts as ``failing`` for every rule it violates but as ``removed`` only for the
    first, so the removed counts and the final remaining count sum to the input count.
    """
    lines = read_raw_history(spark, data_dir, settings)
    publish_table(
        removed_lines(lines, settings.cancellation_prefix),
        output_folder(spark, settings, "removed_lines"),
    )
    return count_by_rule(lines, settings.cancellation_prefix)


def repeated_line_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each customer's revenue from duplicate lines, which cleaning keeps because they may be legitimate.

    Lines are duplicates if all eight columns match, and each occurrence after the first counts as extra. Only customers
    with duplicates are returned.
    """
    return money_as_double(
        measure_duplicate_impact(clean_history(spark, data_dir, settings))
    )


def suspect_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List clean lines that look like data entry errors, before they distort a customer's value.

    Outliers have a quantity or price at least 50 times the product's median, or a price at most 1/50 of the median.
    ``customer_share_pct`` is the line's share of the customer's revenue.
    """
    return money_as_double(find_outlier_lines(clean_history(spark, data_dir, settings)))


def window_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report a run's latest, cutoff and snapshot dates and the counts of past, future and undated clean lines.

    The cutoff is one horizon before the latest clean line. The snapshot date, from which recency is measured, is one
    day after the latest pre-cutoff line.
    """
    clean_df = clean_history(spark, data_dir, settings)
    return describe_windows(clean_df, cutoff_date(clean_df, settings.horizon_months))


def split_by_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the dated clean lines partitioned into past and future windows to prevent target leakage.

    A line exactly on the cutoff belongs to the future window.
    """
    clean_df = clean_history(spark, data_dir, settings)
    lines = label_windows(
        clean_df, cutoff_date(clean_df, settings.horizon_months)
    ).select(
        "time_window",
        "customer_id",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "revenue",
    )
    return publish_table(
        money_as_double(lines),
        output_folder(spark, settings, "time_windows"),
        ["time_window"],
    )
