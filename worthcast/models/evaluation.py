"""Model evaluation: error metrics, decile lift and accuracy by tier."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from worthcast.functions.money import MONEY_TYPE, percent, ratio
from worthcast.operators.features import LABEL
from worthcast.operators.ordering import add_row_numbers


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``test_customers``, ``mae``, ``rmse`` and ``r2``.

    ``r2`` is the coefficient of determination and may be negative, unlike Spark's ``regr_r2``. It is null for fewer
    than two customers. If the actual values are constant, it is 1 for a perfect fit and 0 otherwise.
    """
    error = predicted - actual
    n_customers = count("*")
    mse = avg(error * error)
    r2 = (
        when(n_customers < 2, None)
        .when(F.min(actual) == F.max(actual), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(actual)))
    )
    return [
        n_customers.alias("test_customers"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]


def compare_errors(
    predictions: DataFrame,
    name_col: str,
    column_pairs: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Compute ``error_metrics`` in a single pass, with one row per (actual, predicted) pair, named in ``name_col``."""
    metric_structs = [
        struct(lit(name).alias(name_col), *error_metrics(*pair))
        for name, pair in column_pairs.items()
    ]
    return predictions.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def errors_by_units(predictions: DataFrame) -> DataFrame:
    """Compute error metrics in currency, where the largest accounts dominate, and on the log scale used for training."""
    column_pairs = {
        "currency": (col("future_clv"), col("predicted_clv")),
        "log": (col(LABEL), col("predicted_log")),
    }
    return compare_errors(predictions, "units", column_pairs)


def lift_by_decile(predictions: DataFrame) -> DataFrame:
    """Compute actual revenue, cumulative gain and lift per customer decile. Decile 1 has the highest predictions."""
    ranked = add_row_numbers(
        predictions.select("customer_id", "predicted_log", "future_clv"),
        [desc("predicted_log"), "customer_id"],
    )
    deciles = ranked.groupBy(
        expr("int(1 + 10 * (position - 1) div positions)").alias("decile")
    ).agg(*_outcome_aggregates())
    revenue = col("actual_revenue")
    customers = col("customers")
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_revenue = F.sum(revenue).over(full_window)
    return deciles.withColumns(
        {
            "captured_pct": percent(
                F.sum(revenue).over(cumulative_window), total_revenue
            ),
            "lift": ratio(
                ratio(revenue, customers),
                ratio(total_revenue, F.sum(customers).over(full_window)),
            ),
        }
    )


def accuracy_by_tier(tiered_predictions: DataFrame, *subgroup_cols: str) -> DataFrame:
    """Compare predicted and actual revenue of scored, labelled customers by tier and optional ``subgroup_cols``."""
    return (
        tiered_predictions.groupBy("segment", *subgroup_cols)
        .agg(
            *_outcome_aggregates(),
            F.sum("predicted_clv").alias("predicted_revenue"),
            avg(F.abs(col("predicted_log") - col(LABEL))).alias("mae_log"),
        )
        .select(
            "segment",
            *subgroup_cols,
            "customers",
            "buyers",
            "predicted_revenue",
            "actual_revenue",
            "mae_log",
        )
    )


def _outcome_aggregates() -> list[Column]:
    actual = col("future_clv")
    return [
        count("*").alias("customers"),
        count_if(actual > 0).alias("buyers"),
        F.sum(actual.cast(MONEY_TYPE)).alias("actual_revenue"),
    ]
