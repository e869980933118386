"""Linear baseline jobs: train/test split, training and evaluation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import create_local_df
from worthcast.functions.dates import shift_months, timestamp_ntz_literal
from worthcast.functions.money import money_as_double
from worthcast.models.bootstrap import (
    INTERVAL_SCHEMA,
    error_intervals,
    retention_interval,
    empty_interval,
)
from worthcast.models.evaluation import (
    accuracy_by_tier,
    errors_by_units,
    lift_by_decile,
)
from worthcast.models.holdout import holdout_rows, number_holdout, training_rows
from worthcast.models.linear import fit_least_squares
from worthcast.models.validation import backtest, cross_validate
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.features import FEATURES, LABEL, attach_target
from worthcast.plans.common import baseline_tiers, train_baseline
from worthcast.plans.inputs import (
    clean_history,
    history_customers,
    rolling_cutoffs,
    rolling_tables,
    split_customers,
)
from worthcast.sources.feed import read_feed


def holdout_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model inputs and deterministic train/test assignment for each pre-cutoff customer.

    ``split_position`` is the row number in a seeded random order; the first ``test_share`` of rows are held out.
    ``features`` holds recency, frequency, monetary value, order value and tenure, in that order.
    """
    customers = history_customers(spark, data_dir, settings)
    return number_holdout(customers.labelled, settings).select(
        "customer_id",
        "split_position",
        "is_test",
        array(*FEATURES).alias("features"),
        col(LABEL).alias("label"),
    )


def fit_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a least-squares model of log future value on the training set and return its intercept and coefficients.

    Each coefficient is the change in ``ln(1 + future_clv)`` per additional day, invoice or unit of currency.
    """
    model, _ = train_baseline(spark, data_dir, settings)
    terms = {"intercept": model.intercept, **model.coefficients}
    return create_local_df(spark, terms.items(), "term string, coefficient double")


def predict_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the baseline's unclipped predictions and the actual future values for the holdout set.

    Predictions in currency units can be slightly negative, or very large for outliers.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    return holdout_rows(customers.labelled).select(
        "customer_id", "future_clv", "predicted_log", "predicted_clv"
    )


def linear_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the baseline's MAE, RMSE and R squared on the holdout set, in currency and log units."""
    _, customers = train_baseline(spark, data_dir, settings)
    return errors_by_units(holdout_rows(customers.labelled))


def decile_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative gains and lift in actual revenue by prediction decile on the holdout set.

    Returns one row per decile, highest predictions first. ``captured_pct`` is the cumulative share of revenue, and
    ``lift`` is the decile's mean revenue divided by the overall mean.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    return money_as_double(lift_by_decile(holdout_rows(customers.labelled)))


def cross_validate_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run five-fold cross-validation of the baseline to show how much its errors vary between splits.

    Returns one row per fold, with errors in log units.
    """
    customers = history_customers(spark, data_dir, settings)
    return cross_validate(number_holdout(customers.labelled, settings))


def linear_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a walk-forward backtest of the baseline: train at one cutoff and forecast the period after the next.

    Returns one row per rolling cutoff except the earliest, with errors in log units. A positive ``bias`` means the
    model overpredicted.
    """
    clean_df = clean_history(spark, data_dir, settings)
    tables = rolling_tables(clean_df, rolling_cutoffs(clean_df, settings), settings)
    return backtest(reduce(DataFrame.union, tables.values()), settings.horizon_months)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the forecast made at the end of the history with subsequent sales from the feed, by tier.

    The baseline scores the current features, and actuals come from the feed's clean lines within one horizon.
    Customers who first appear in the feed have no forecast and are excluded.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    invoice_ts = col("invoice_date")
    forecast_ts = timestamp_ntz_literal(customers.latest)
    sales = (
        clean_lines(read_feed(spark, data_dir), settings.cancellation_prefix)
        .filter(
            (invoice_ts > forecast_ts)
            & (invoice_ts <= shift_months(forecast_ts, settings.horizon_months))
        )
        .select("line_id", "customer_id", "revenue")
        .distinct()
    )
    return money_as_double(
        accuracy_by_tier(
            attach_target(baseline_tiers(customers.current, settings), sales)
        )
    )


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for retention and the baseline's log errors.

    The intervals help distinguish real changes from sampling noise. Customers are resampled while the model stays
    fixed. Resampling is seeded, so the bounds are reproducible.
    """
    customers = split_customers(spark, data_dir, settings)
    if customers.isEmpty():
        errors = [empty_interval("mae_log"), empty_interval("rmse_log")]
    else:
        model = fit_least_squares(training_rows(customers))
        errors = error_intervals(model.score(holdout_rows(customers)), settings.seed)
    return create_local_df(
        spark, [retention_interval(customers, settings.seed), *errors], INTERVAL_SCHEMA
    )
