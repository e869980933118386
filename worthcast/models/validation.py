"""Cross-validation and backtesting for the linear baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from worthcast.execution import create_local_df
from worthcast.models.evaluation import error_metrics
from worthcast.models.linear import (
    QRFactors,
    factorize_groups,
    merge_factors,
    solve_least_squares,
)
from worthcast.operators.features import LABEL


def cross_validate(numbered_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return log-scale error metrics per fold, assigned by ``split_position``, for a model fit on the other folds."""
    customers = numbered_df.withColumn(
        "fold", (col("split_position") % num_folds).cast("int")
    )
    factors = factorize_groups(customers, col("fold"))
    training_factors = {
        fold: [factors[other] for other in sorted(factors) if other != fold]
        for fold in factors
    }
    return _evaluate_groups(
        customers,
        "fold",
        {
            fold: merge_factors(parts)
            for fold, parts in training_factors.items()
            if parts
        },
    ).drop("bias")


def backtest(rolling_df: DataFrame, step_months: int) -> DataFrame:
    """Return log-scale error metrics per ``months_back`` cutoff, for a model fit ``step_months`` earlier."""
    factors = factorize_groups(rolling_df, col("months_back"))
    return _evaluate_groups(
        rolling_df,
        "months_back",
        {
            months - step_months: cutoff_factors
            for months, cutoff_factors in factors.items()
        },
    )


def _evaluate_groups(
    customers: DataFrame, group_col: str, training_factors: Mapping[int, QRFactors]
) -> DataFrame:
    """Evaluate all groups in one pass, each with the model solved from its entry in ``training_factors``."""
    predictions = [
        when(col(group_col) == key, solve_least_squares(factors).prediction())
        for key, factors in training_factors.items()
    ]
    training_sizes = [(key, factors.size) for key, factors in training_factors.items()]
    actual = col(LABEL)
    predicted = col("predicted_log")
    metrics_df = (
        customers.withColumn(
            "predicted_log", coalesce(*predictions, lit(None).cast("double"))
        )
        .groupBy(group_col)
        .agg(*error_metrics(actual, predicted), avg(predicted - actual).alias("bias"))
    )
    return create_local_df(
        customers.sparkSession,
        training_sizes,
        f"{group_col} int, train_customers bigint",
    ).join(metrics_df, group_col)
