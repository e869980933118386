"""Tests for the BG/NBD and Gamma-Gamma models against simulated customers and published closed forms."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import to_indexed_pandas, make_line, create_lines_df
from worthcast.execution import create_local_df
from worthcast.models.purchasing import forecast_purchases, with_forecasts
from worthcast.operators.cleaning import clean_lines
from worthcast.plans.loyalty import probabilistic_clv

_HISTORY_SCHEMA = "customer_id bigint, purchases bigint, mean_spend double, span_days double, age_days double"
_log_gamma = np.vectorize(math.lgamma)


def _bg_nbd_log_likelihood(found, r, alpha, a, b) -> float:
    x = found["purchases"] - 1
    t_x = found["span_days"]
    age = found["age_days"]
    common_term = _log_gamma(r + x) - _log_gamma(r) + r * np.log(alpha)
    common_term += (
        _log_gamma(a + b) + _log_gamma(b + x) - _log_gamma(b) - _log_gamma(a + b + x)
    )
    dropout_term = np.where(
        x > 0, np.log(a / np.abs(b + x - 1)) - (r + x) * np.log(alpha + t_x), -np.inf
    )
    return np.mean(
        common_term + np.logaddexp(-(r + x) * np.log(alpha + age), dropout_term)
    )


def _gamma_gamma_log_likelihood(found, p, q, gamma) -> float:
    x = found["purchases"]
    mean_spend = found["mean_spend"]
    constant = (
        _log_gamma(p * x + q) - _log_gamma(p * x) - _log_gamma(q) + q * np.log(gamma)
    )
    return np.mean(
        constant
        + (p * x - 1) * np.log(mean_spend)
        + p * x * np.log(x)
        - (p * x + q) * np.log(gamma + x * mean_spend)
    )


@pytest.mark.parametrize("shop", ["medium_dir", "awkward_dir"])
def test_fitted_parameters_maximize_log_likelihood(spark, request, shop):
    result = to_indexed_pandas(probabilistic_clv(spark, request.getfixturevalue(shop)))
    rng = np.random.default_rng(1)
    for log_likelihood, column in (
        (_bg_nbd_log_likelihood, "purchase_params"),
        (_gamma_gamma_log_likelihood, "spend_params"),
    ):
        params = np.array(result[column].iloc[0])
        perturbed_params = [
            params * rng.lognormal(0, sigma, len(params))
            for sigma in (0.01, 0.1, 2)
            for _ in range(40)
        ]
        assert (
            max(log_likelihood(result, *candidate) for candidate in perturbed_params)
            < log_likelihood(result, *params) + 1e-5
        )


def test_fit_recovers_simulation_parameters(spark):
    rng, rows = np.random.default_rng(2), []
    for customer_id in range(4000):
        purchase_rate = rng.gamma(2, 1 / 120)
        dropout_probability = rng.beta(1, 4)
        spend_scale = 1 / rng.gamma(5, 1 / 20)
        day, repeat_purchases = rng.uniform(0, 300), 0
        while day < 700:
            invoice_date = str(date(2022, 1, 1) + timedelta(int(day)))
            rows.append(
                make_line(
                    customer_id, invoice_date, price=float(rng.gamma(3, spend_scale))
                )
            )
            day += (
                math.inf
                if repeat_purchases and rng.random() < dropout_probability
                else rng.exponential(1 / purchase_rate)
            )
            repeat_purchases += 1
    fitted = forecast_purchases(clean_lines(create_lines_df(spark, rows)), 3).first()
    assert [*fitted["purchase_params"], *fitted["spend_params"]] == pytest.approx(
        [2, 120, 1, 4, 3, 5, 20], rel=0.3
    )


def test_forecasts_match_published_worked_example(spark):
    histories_df = create_local_df(
        spark, [(1, 3, 20.0, 30.43, 38.86), (2, 1, 20.0, 0.0, 38.86)], _HISTORY_SCHEMA
    )
    result = to_indexed_pandas(
        with_forecasts(histories_df, [0.243, 4.414, 0.793, 2.426], [6.0, 4.0, 15.0], 39)
    )
    assert result["expected_purchases"][1] == pytest.approx(1.226, abs=0.001)
    assert list(result["alive_probability"]) == pytest.approx([0.7266, 1], abs=0.0001)
    assert list(result["expected_spend"]) == pytest.approx([6 * 75 / 21, 6 * 35 / 9])


@pytest.mark.parametrize("days", [["01"], ["01", "01", "05", "31"]])
def test_forecasts_are_finite_for_single_customer(spark, days):
    lines_df = create_lines_df(
        spark, [make_line(when=f"2023-01-{day} 23:00") for day in days]
    )
    (result,) = forecast_purchases(clean_lines(lines_df), 3).collect()
    assert result[:5] == (
        1,
        len(set(days)),
        len(days) / len(set(days)),
        int(days[-1]) - 1,
        int(days[-1]) - 1,
    )
    assert np.isfinite(np.hstack(result)).all()
