"""Jobs for customer retention, churn and lifetime value analysis."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import run_concurrently
from worthcast.functions.money import money_as_double
from worthcast.models.churn import (
    fit_churn,
    fit_spend,
    predict_churn,
    predict_expected_value,
    with_churn_label,
)
from worthcast.models.holdout import training_rows
from worthcast.models.lifetime import project_lifetime_value
from worthcast.models.purchasing import forecast_purchases
from worthcast.operators import retention
from worthcast.operators.periods import cutoff_date
from worthcast.operators.rhythm import overdue_top_spenders, compute_repurchase_curve
from worthcast.plans.inputs import (
    clean_history,
    current_features,
    history_customers,
    split_customers,
)


def retention_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report retention and churn rates, counting a customer as retained if they purchased on or after the cutoff.

    Customers acquired on or after the cutoff are excluded.
    """
    clean_df = clean_history(spark, data_dir, settings)
    return retention.overall_retention(
        clean_df, cutoff_date(clean_df, settings.horizon_months)
    )


def retention_by_horizon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report retention and mean future value for horizons of 1 to 12 months, to help choose a forecast horizon.

    Each horizon has its own cutoff and thus its own customer population. The mean includes customers with zero spend.
    """
    return retention.retention_per_horizon(clean_history(spark, data_dir, settings))


def retention_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the retention and value of pre-cutoff customers by country.

    Each customer is counted once, with all their revenue attributed to the country with their highest pre-cutoff spend.
    """
    clean_df = clean_history(spark, data_dir, settings)
    return retention.retention_per_market(
        clean_df, cutoff_date(clean_df, settings.horizon_months)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report active customers and cumulative value by month for each monthly acquisition cohort.

    Returns one row per cohort and month since acquisition, through the end of the data, including months with no sales.
    ``value_per_customer`` is cumulative revenue divided by the full cohort size.
    """
    return money_as_double(
        retention.compute_cohort_retention(clean_history(spark, data_dir, settings))
    )


def monthly_customer_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the monthly change in active customers by new, retained, returned and lapsed customers.

    Retained customers also purchased in the previous month, and returned customers last purchased before it. Lapsed
    customers purchased in the previous month but not in the current one.
    """
    return retention.customer_flow(clean_history(spark, data_dir, settings))


def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down month-over-month revenue change into new, returned, expansion, contraction and lapsed revenue.

    All amounts are positive: monthly revenue = previous + new + returned + expansion - contraction - lapsed.
    """
    return money_as_double(
        retention.revenue_bridge(clean_history(spark, data_dir, settings))
    )


def time_to_second_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the share of customers without a second purchase, by days since their first.

    ``still_away`` is a Kaplan-Meier survival estimate, with one-time buyers right-censored at the end of the
    observation period. Multiple purchases on the first date count as one.
    """
    return compute_repurchase_curve(clean_history(spark, data_dir, settings))


def at_risk_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List top spenders inactive for over twice their mean purchase interval, ranked by outreach priority.

    Top spenders are those above the upper quartile. The mean interval is tenure divided by the number of intervals
    between invoices, so it requires two invoices at least a day apart.
    """
    return overdue_top_spenders(current_features(spark, data_dir, settings))


def churn_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pre-cutoff customer's probability of churn (no purchase within the horizon) and actual label.

    A logistic regression is fitted on the training set; evaluate it on the ``is_test`` rows.
    """
    customers = with_churn_label(split_customers(spark, data_dir, settings))
    predictions = predict_churn(fit_churn(training_rows(customers)), customers)
    return predictions.select("customer_id", "is_test", "churned", "churn_probability")


def expected_customer_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast expected revenue per customer over the next horizon, which unlike a score can be summed for budgeting.

    ``expected_clv`` is the purchase probability times the expected spend given a purchase, based on current features.
    ``backtest_clv`` is the same models' forecast as of the cutoff, for comparison with the actual ``future_clv``;
    evaluate it on the ``is_test`` rows. These three backtest columns are null for customers acquired after the cutoff.
    """
    customers = history_customers(spark, data_dir, settings).with_holdout(settings)
    training = with_churn_label(training_rows(customers.labelled))
    churn_model, spend_model = run_concurrently(
        spark, [lambda: fit_churn(training), lambda: fit_spend(training)]
    )
    forecast = predict_expected_value(
        churn_model, spend_model, customers.current
    ).select("customer_id", "churn_probability", "spend_if_active", "expected_clv")
    backtest = predict_expected_value(
        churn_model, spend_model, customers.labelled
    ).selectExpr("customer_id", "is_test", "future_clv", "expected_clv AS backtest_clv")
    return forecast.join(backtest, "customer_id", "left")


def probabilistic_clv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each customer's probability of being active, future purchases and spend from purchase history alone.

    No label window is needed, so this also works for a history shorter than the horizon. ``purchase_params``
    (r, alpha, a, b) and ``spend_params`` (p, q, gamma) are the fitted BG/NBD and gamma-gamma models, with time in days.
    """
    return forecast_purchases(
        clean_history(spark, data_dir, settings), settings.horizon_months
    )


def long_run_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each customer's revenue over 3, 12 and 36 months from the history of customers with the same recency.

    Projections depend only on ``months_idle``, the months since the last purchase, capped at six. No discounting is
    applied.
    """
    return project_lifetime_value(clean_history(spark, data_dir, settings))
