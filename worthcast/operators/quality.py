"""Data quality metrics for raw lines."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnan, length, lit, trim, when

from worthcast.functions.money import line_value, percent, total
from worthcast.sources.schema import LINE_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's missing, blank and exact distinct counts, and its maximum string length.

    Each column is read and grouped separately. On columnar files this amounts to one scan with single-column
    shuffles, whereas multiple distinct counts in one aggregation would replicate every row.
    """
    return reduce(
        DataFrame.union, [_profile_column(df, name, dtype) for name, dtype in df.dtypes]
    )


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    value = col("value")
    value_count = col("count")
    is_missing = (
        value.isNull() | isnan(value)
        if dtype in ("float", "double")
        else value.isNull()
    )
    text = value if dtype == "string" else lit(None).cast("string")
    counts = df.groupBy(col(name).alias("value")).count()
    return counts.agg(
        lit(name).alias("column_name"),
        total(value_count).alias("row_count"),
        total(when(is_missing, value_count)).alias("missing_count"),
        total(when(trim(text) == "", value_count)).alias("blank_count"),
        count_if(~is_missing).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )


def measure_duplicate_impact(clean_df: DataFrame) -> DataFrame:
    """Return the number of extra lines and the revenue they add for each customer with duplicate lines."""
    occurrences = col("count")
    revenue = line_value(col("quantity"), col("unit_price"))
    return (
        clean_df.groupBy(*LINE_COLUMNS)
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(revenue * occurrences).alias("revenue"),
            F.sum(occurrences - 1).alias("extra_lines"),
            F.sum(revenue * (occurrences - 1)).alias("extra_revenue"),
        )
        .filter(col("extra_lines") > 0)
        .withColumn("extra_pct", percent(col("extra_revenue"), col("revenue")))
    )
