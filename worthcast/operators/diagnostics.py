"""Customer table diagnostics: distributions, correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    log,
    pmod,
    signum,
    skewness,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from worthcast.execution import materialize, create_local_df, task_count
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import (
    unpivot_to_series,
    count_edges_below,
    order_statistics,
    quantiles,
)

# Round to this many decimals before comparing, so floating-point error in a ratio does not make equal values differ.
_DECIMALS = 8
_DRIFT_BINS = 10
_DRIFT_SMOOTHING = 0.5


def describe_columns(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, min, max, exact median, mean, and population standard deviation and skewness."""
    series_df = unpivot_to_series(customers, columns)
    value = col("value")
    medians = quantiles(series_df, [0.5])
    has_variance = F.min(value) < F.max(value)
    stats = series_df.groupBy("series").agg(
        count(value).alias("customers"),
        count_if(value == 0).alias("zeros"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        when(has_variance, stddev_pop(value)).otherwise(0.0).alias("stddev_value"),
        when(has_variance, skewness(value)).alias("skew"),
    )
    median_rows = [(name, next(iter(medians[name]), None)) for name in columns]
    return (
        create_local_df(
            customers.sparkSession, median_rows, "series string, median_value double"
        )
        .join(stats, "series", "left")
        .fillna({"customers": 0, "zeros": 0})
        .select(
            col("series").alias("column_name"),
            *(
                "customers",
                "zeros",
                "min_value",
                "median_value",
                "max_value",
                "mean_value",
                "stddev_value",
                "skew",
            ),
        )
    )


def correlate_columns(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson and Spearman correlations of each column pair; null if either column is constant."""

    def correlation(a: str, b: str) -> Column:
        value = expr(
            f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b})))"
        )
        return when(F.abs(value) > 1, signum(value)).otherwise(value)

    pairs = [
        struct(lit(a), lit(b), correlation(a, b), correlation(f"{a}_rank", f"{b}_rank"))
        for a, b in combinations(columns, 2)
    ]
    ranked = materialize(_with_mean_ranks(customers, columns))
    z_scores = standardize(ranked, {name: col(name) for name in ranked.columns})
    output_columns = ("column_a", "column_b", "pearson", "spearman")
    return z_scores.agg(array(*pairs).alias("pairs")).select(
        inline("pairs").alias(*output_columns)
    )


def standardize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add a z-score column for each named expression, using the population standard deviation; 0 if constant."""
    stat_exprs = [
        struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
        for value in columns.values()
    ]
    z_scores = {}
    for (name, value), (mean, stddev, has_variance) in zip(
        columns.items(), df.agg(*stat_exprs).first(), strict=True
    ):
        z_scores[name] = (value - mean) / stddev if has_variance else lit(0.0)
    return df.withColumns(z_scores)


def _with_mean_ranks(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column and its ``<column>_rank``, averaging tied ranks. Each column's ranks start at an offset.

    Values can be skewed (most customers may have a frequency of 1), so ranks are joined back on a salted key.
    """
    salt = pmod(xxhash64("customer_id"), task_count(customers.sparkSession))
    key = ["series", "level", "salt"]
    tie_window = Window.partitionBy("series", "level")
    series_df = unpivot_to_series(customers, columns, keep=["customer_id"]).withColumns(
        {"level": F.round("value", _DECIMALS), "salt": salt}
    )
    mean_rank = (
        F.max("running_total").over(tie_window)
        - (F.sum("count").over(tie_window) - 1) / 2
    )
    ranks = add_row_numbers(
        series_df.groupBy(key).count(), key, running="count"
    ).select(*key, mean_rank.alias("rank"))
    pivot_exprs = [
        F.max(when(col("series") == name, col(source))).alias(alias)
        for name in columns
        for source, alias in (("value", name), ("rank", f"{name}_rank"))
    ]
    return (
        series_df.join(ranks, key)
        .groupBy("customer_id")
        .agg(*pivot_exprs)
        .drop("customer_id")
    )


def measure_drift(
    training: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count both tables' customers per training decile and compute each column's population stability index (PSI)."""
    training = _rounded(training, columns)
    current = _rounded(current, columns)
    edges = order_statistics(
        unpivot_to_series(training, columns),
        lambda size: [(k * size - 1) // _DRIFT_BINS for k in range(1, _DRIFT_BINS)],
    )
    all_bins = [
        (name, bin_no)
        for name in columns
        if edges[name]
        for bin_no in range(1, _DRIFT_BINS + 1)
    ]
    bin_exprs = [
        (1 + count_edges_below(col(name), edges[name])).alias(name) for name in columns
    ]
    is_current = col("is_current")
    counts = (
        training.select(*bin_exprs, lit(False).alias("is_current"))
        .union(current.select(*bin_exprs, lit(True)))
        .unpivot("is_current", list(columns), "feature", "bin_no")
        .groupBy("feature", "bin_no")
        .agg(
            count_if(~is_current).alias("training_customers"),
            count_if(is_current).alias("current_customers"),
        )
    )
    feature_window = Window.partitionBy("feature")

    def smoothed_share(count_col: str) -> Column:
        smoothed = col(count_col) + _DRIFT_SMOOTHING
        return smoothed / F.sum(smoothed).over(feature_window)

    expected = col("training_share")
    actual = col("current_share")
    return (
        create_local_df(training.sparkSession, all_bins, "feature string, bin_no int")
        .join(counts, ["feature", "bin_no"], "left")
        .fillna(0)
        .withColumns(
            {
                "training_share": smoothed_share("training_customers"),
                "current_share": smoothed_share("current_customers"),
            }
        )
        .withColumn(
            "psi",
            F.sum((actual - expected) * log(actual / expected)).over(feature_window),
        )
        .drop("training_share", "current_share")
    )


def _rounded(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return customers.withColumns({name: F.round(name, _DECIMALS) for name in columns})
