"""BG/NBD and gamma-gamma forecasts from purchase history alone, with no label period (Fader, Hardie and Lee, 2005).

In the BG/NBD model a customer buys at a constant rate, gamma-distributed across customers with shape ``r`` and rate
``alpha``, and churns after each repeat purchase with a probability that is Beta(``a``, ``b``) across customers. In
the gamma-gamma model purchase values are gamma-distributed with shape ``p`` and a rate that is gamma(``q``, ``gamma``).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrow_udf,
    asinh,
    avg,
    col,
    count,
    datediff,
    exp,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from worthcast.execution import materialize
from worthcast.functions.money import ratio
from worthcast.models.likelihood import fit_likelihood
from worthcast.operators.cleaning import filter_dated_lines

_NEGLIGIBLE = 1e-15


def forecast_purchases(clean_df: DataFrame, horizon_months: int) -> DataFrame:
    """Return each customer's history summary, both models' parameters, and their forecast over the horizon.

    All of a customer's revenue on one date counts as a single purchase.
    """
    by_customer_day = filter_dated_lines(clean_df).groupBy(
        "customer_id", col("invoice_date").cast("date").alias("day")
    )
    customers = materialize(
        by_customer_day.agg(F.sum("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            ratio(F.sum("revenue"), count("*")).alias("mean_spend"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    last_day = F.max("last_day")
    log_spend = log("mean_spend")
    latest_date, horizon_days, geometric_mean_spend, log_spend_stddev = customers.agg(
        last_day,
        datediff(add_months(last_day, horizon_months), last_day),
        exp(F.round(avg(log_spend), 2)),
        F.round(stddev_pop(log_spend), 4) + 0.0001,
    ).first()
    histories = customers.select(
        *("customer_id", "purchases", "mean_spend"),
        datediff("last_day", "first_day").alias("span_days"),
        datediff(lit(latest_date), "first_day").alias("age_days"),
    )
    if latest_date is None:
        return with_forecasts(histories, [1.0] * 4, [1.0] * 3, 0)
    return with_forecasts(
        histories,
        _fit_purchases(histories),
        _fit_spend(histories, geometric_mean_spend, log_spend_stddev),
        horizon_days,
    )


def with_forecasts(
    histories: DataFrame,
    purchase_params: list[float],
    spend_params: list[float],
    horizon_days: int,
) -> DataFrame:
    """Add model parameter and forecast columns. ``expected_spend`` is infinite if spend has no finite mean."""
    (r, alpha, a, b), (p, q, gamma) = purchase_params, spend_params
    purchases = col("purchases")
    repeats = col("purchases") - 1
    span, age = col("span_days"), col("age_days")

    @arrow_udf("double")
    def purchases_if_alive_udf(repeats: pa.Array, ages: pa.Array) -> pa.Array:
        return pa.array(
            _purchases_if_alive(
                purchase_params, repeats.to_numpy(), ages.to_numpy(), horizon_days
            )
        )

    churn_odds = (
        a
        / (b + (repeats - 1))
        * exp((r + repeats) * log1p((age - span) / (alpha + span)))
    )
    alive_prob = when(repeats == 0, 1.0).otherwise(1 / (1 + churn_odds))
    shape = p * purchases + q - 1
    expected_spend = when(
        shape > 0, p * (gamma + purchases * col("mean_spend")) / shape
    ).otherwise(math.inf)
    expected_purchases = col("expected_purchases")
    return histories.withColumns(
        {
            "purchase_params": lit(purchase_params),
            "spend_params": lit(spend_params),
            "alive_probability": alive_prob,
            "expected_purchases": alive_prob * purchases_if_alive_udf(repeats, age),
            "expected_spend": expected_spend,
        }
    ).withColumn(
        "predicted_clv",
        when(expected_purchases == 0, 0.0).otherwise(
            expected_purchases * col("expected_spend")
        ),
    )


def _fit_purchases(histories: DataFrame) -> list[float]:
    df = histories.selectExpr(
        "purchases - 1 AS repeats", "span_days", "age_days - span_days AS silent_days"
    )
    return fit_likelihood(
        df, [floor(6 * log1p(name)) for name in df.columns], _purchase_log_likelihood, 4
    )


def _fit_spend(
    histories: DataFrame, geometric_mean_spend: float, log_spend_stddev: float
) -> list[float]:
    """Fit the gamma-gamma model, scaling spend by its geometric mean so the optimization is independent of currency."""
    df = histories.select(
        "purchases", (col("mean_spend") / geometric_mean_spend).alias("spend")
    )
    bins = [
        floor(6 * log("purchases")),
        floor(32 * asinh(log("spend") / log_spend_stddev)),
    ]
    p, q, gamma = fit_likelihood(df, bins, _spend_log_likelihood, 3)
    return [p, q, gamma * geometric_mean_spend]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.array(list(map(math.lgamma, values)))


def _purchase_log_likelihood(
    params, repeats: np.ndarray, span: np.ndarray, silence: np.ndarray
) -> np.ndarray:
    (r, alpha, a, b), (counts, inverse_indices) = params, np.unique(
        repeats, return_inverse=True
    )
    r_term, b_term, ab_term = (
        _log_gamma(start + counts) - math.lgamma(start) for start in (r, b, a + b)
    )
    history_term = (
        (r_term + b_term - ab_term)[inverse_indices]
        - r * np.log1p(span / alpha)
        - repeats * np.log(alpha + span)
    )
    alive_term = -(r + repeats) * np.log1p(silence / (alpha + span))
    churn_term = np.where(repeats > 0, np.log(a / (b + np.abs(repeats - 1))), -np.inf)
    return history_term + np.logaddexp(alive_term, churn_term)


def _spend_log_likelihood(
    params, purchases: np.ndarray, mean_spend: np.ndarray
) -> np.ndarray:
    (p, q, gamma), (counts, inverse_indices) = params, np.unique(
        purchases, return_inverse=True
    )
    log_beta = (_log_gamma(p * counts) + math.lgamma(q) - _log_gamma(p * counts + q))[
        inverse_indices
    ]
    scaled_spend = purchases * mean_spend / gamma
    return (
        -log_beta
        - q * np.log1p(scaled_spend)
        - p * purchases * np.log1p(1 / scaled_spend)
        - np.log(mean_spend)
    )


def _purchases_if_alive(
    params, repeats: np.ndarray, ages: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Return the expected number of purchases within the horizon, given that the customer is still active.

    The number of purchase opportunities is negative binomial, and each converts only if the customer has not churned.
    Summing over that number avoids the hypergeometric closed form and, unlike it, is valid for all parameter values.
    """
    r, alpha, a, b = params
    (repeats, ages), inverse_indices = np.unique(
        [repeats, ages], axis=1, return_inverse=True
    )
    log_pmf = -(r + repeats) * np.log1p(horizon_days / (alpha + ages))
    survival_prob = np.ones(len(ages))
    conditional_mean = 0.0
    mean = 0.0
    opportunities = 0
    while True:
        pmf_ratio = (
            (r + repeats + opportunities)
            / (opportunities + 1)
            * horizon_days
            / (alpha + ages + horizon_days)
        )
        log_pmf = log_pmf + np.log(pmf_ratio)
        conditional_mean = conditional_mean + survival_prob
        survival_prob = (
            survival_prob
            * (b + repeats + opportunities)
            / (a + b + repeats + opportunities)
        )
        term = np.exp(log_pmf) * conditional_mean
        mean = mean + term
        opportunities = opportunities + 1
        if np.all((pmf_ratio < 1) & (term <= _NEGLIGIBLE * mean)):
            return mean[inverse_indices]
