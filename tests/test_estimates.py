"""Tests for approximate and statistical jobs against exact results computed locally."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests import awkward_shop
from tests.support import run_reference_sql, to_indexed_pandas
from worthcast.errors import ConvergenceError
from worthcast.execution import create_local_df
from worthcast.models.bootstrap import block_draws, error_intervals
from worthcast.models.churn import fit_churn, predict_churn
from worthcast.models.clusters import cluster_customers
from worthcast.operators.features import FEATURES, LABEL
from worthcast.operators.tiers import TIERS
from worthcast.plans import baseline, loyalty, sales, segmentation

_Z_SCORE_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]


def _is_near_quantile(
    values, estimate: float, probability: float, rank_error: float
) -> bool:
    target_rank = probability * len(values)
    tolerance = rank_error * len(values) + 1
    return (values < estimate).sum() <= target_rank + tolerance and (
        values <= estimate
    ).sum() >= target_rank - tolerance


def test_approx_tier_boundaries_are_close_to_exact_quartiles(spark, medium_dir):
    segments = to_indexed_pandas(
        segmentation.approx_quantile_segments(spark, medium_dir)
    )
    scores = segments["predicted_clv"]
    assert list(scores) == pytest.approx(
        list(
            to_indexed_pandas(run_reference_sql("quantile_segments", medium_dir))[
                "predicted_clv"
            ]
        )
    )
    (edges,) = segments[["edge_25", "edge_50", "edge_75"]].drop_duplicates().to_numpy()
    assert all(
        _is_near_quantile(scores, edge, k / 4, 0.001)
        for k, edge in enumerate(edges, start=1)
    )
    assert list(segments["segment"]) == [
        TIERS[index] for index in np.searchsorted(edges, scores)
    ]


def test_approx_order_value_quantiles_are_within_rank_error(spark, large_dir):
    orders = (
        run_reference_sql("invoice_totals", large_dir)
        .df()
        .dropna(subset="invoice_date")
    )
    revenue_by_month = orders.groupby(orders["invoice_date"].dt.strftime("%Y-%m-01"))[
        "revenue"
    ]
    result = sales.approx_order_value_quantiles(spark, large_dir).collect()
    assert len(result) == revenue_by_month.ngroups
    for row in result:
        values = revenue_by_month.get_group(str(row["month_start"]))
        assert (row["invoices"], row["mean_value"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert all(
            _is_near_quantile(values, row[f"p{percentile}"], percentile / 100, 0.002)
            for percentile in (50, 90, 99)
        )


def test_approx_distinct_customer_counts_are_within_five_percent(spark, large_dir):
    lines = (
        run_reference_sql("dated_lines", large_dir)
        .select("market, customer_id, invoice_date")
        .df()
    )
    lines["month"] = lines["invoice_date"].dt.year * 12 + lines["invoice_date"].dt.month
    lines_by_market = dict(iter(lines.groupby("market")))
    result = sales.approx_active_customers(spark, large_dir).collect()
    assert len(result) == lines.groupby(["market", "month"]).ngroups
    for row in result:
        market_lines = lines_by_market[row["country"]]
        months_ago = (
            row["month_start"].year * 12
            + row["month_start"].month
            - market_lines["month"]
        )
        assert row["line_count"] == (months_ago == 0).sum()
        for column, lookback in {
            "customers_month": 0,
            "customers_quarter": 2,
            "customers_to_date": np.inf,
        }.items():
            assert row[column] == pytest.approx(
                market_lines["customer_id"][months_ago.between(0, lookback)].nunique(),
                rel=0.05,
                abs=2,
            )


def _assert_bootstrap_interval(row, values: np.ndarray, statistic) -> None:
    _, customer_count, estimate, lower, upper = row
    replicates = statistic(np.random.default_rng(0).choice(values, (5000, len(values))))
    assert (customer_count, estimate) == (len(values), pytest.approx(statistic(values)))
    assert np.quantile(replicates, 0.005) <= lower <= np.quantile(replicates, 0.06)
    assert np.quantile(replicates, 0.94) <= upper <= np.quantile(replicates, 0.995)


def _mean(values: np.ndarray):
    return values.mean(axis=-1)


def _root_mean_square(values: np.ndarray):
    return np.sqrt(_mean(values**2))


def test_confidence_intervals_match_numpy_bootstrap(spark, medium_dir):
    retention, mae, rmse = baseline.metric_confidence_intervals(
        spark, medium_dir
    ).collect()
    customers = to_indexed_pandas(run_reference_sql("baseline_scores", medium_dir))
    errors = (
        (customers["predicted_log"] - customers[LABEL])[customers["is_test"]]
        .abs()
        .to_numpy()
    )
    _assert_bootstrap_interval(
        retention, 100.0 * (customers["future_clv"] > 0).to_numpy(), _mean
    )
    _assert_bootstrap_interval(mae, errors, _mean)
    _assert_bootstrap_interval(rmse, errors, _root_mean_square)


def test_blockwise_resampling_preserves_intervals_and_ignores_row_order(spark):
    errors = np.sort(np.random.default_rng(4).exponential(size=1500))
    rows = [(customer_id, error, 0.0) for customer_id, error in enumerate(errors)]
    predictions_df = create_local_df(
        spark, rows, f"customer_id bigint, predicted_log double, {LABEL} double"
    )
    mae, rmse = error_intervals(predictions_df, seed=1, block_size=200)
    _assert_bootstrap_interval(mae, errors, _mean)
    _assert_bootstrap_interval(rmse, errors, _root_mean_square)
    assert error_intervals(predictions_df.repartition(5), seed=1, block_size=200)[
        0
    ] == pytest.approx(mae)


def test_block_draws_follow_multinomial_distribution():
    block_sizes = np.array([100, 0, 300, 50, 550])
    draws = np.array(
        [
            block_draws(block_sizes, block, seed=1)
            for block in np.flatnonzero(block_sizes)
        ]
    )
    probabilities = block_sizes[block_sizes > 0] / 1000
    assert set(draws.sum(axis=0)) == {1000}
    assert draws.mean(axis=1) == pytest.approx(1000 * probabilities, rel=0.02)
    assert draws.var(axis=1) == pytest.approx(
        1000 * probabilities * (1 - probabilities), rel=0.15
    )


def test_clustering_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr("worthcast.models.clusters._MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        segmentation.rfm_clusters(spark, small_dir)


def test_clusters_converge_with_lower_inertia_than_spend_quartiles(spark, medium_dir):
    result = to_indexed_pandas(segmentation.rfm_clusters(spark, medium_dir))
    log_rfm = np.log1p(
        to_indexed_pandas(run_reference_sql("current_customer_features", medium_dir))[
            ["recency", "frequency", "monetary_value"]
        ]
    )
    z_scores = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    assert result[_Z_SCORE_COLUMNS].to_numpy() == pytest.approx(z_scores.to_numpy())

    centroids = z_scores.groupby(result["cluster_no"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids["monetary_value"].is_monotonic_increasing
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result["distance"]) == pytest.approx(
        distances[np.arange(len(result)), result["cluster_no"] - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result["cluster_no"]) >= 0.99

    quartile_centroids = z_scores.groupby(
        to_indexed_pandas(run_reference_sql("rfm_scores", medium_dir))["m_score"]
    ).transform("mean")
    assert (
        np.square(result["distance"]).sum()
        <= np.square(z_scores - quartile_centroids).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    recencies = [1] * 60 + list(range(1, kinds + 1))
    schema = (
        "customer_id bigint, recency bigint, frequency bigint, monetary_value double"
    )
    features_df = create_local_df(
        spark,
        [(customer_id, days, 1, 5.0) for customer_id, days in enumerate(recencies)],
        schema,
    )
    clusters = to_indexed_pandas(cluster_customers(features_df, seed=1))["cluster_no"]
    assert set(clusters) == set(range(1, min(kinds, 4) + 1))
    assert clusters[:61].nunique() == 1


def _design_matrix(customers: pd.DataFrame) -> np.ndarray:
    return np.log1p(customers[list(FEATURES)]).assign(intercept=1.0).to_numpy()


def test_churn_probabilities_match_maximum_likelihood_fit(spark, medium_dir):
    result = to_indexed_pandas(loyalty.churn_prediction(spark, medium_dir))
    customers = to_indexed_pandas(run_reference_sql("split_customers", medium_dir))
    assert result["churned"].equals(customers["future_clv"] == 0)
    train_set = customers[~customers["is_test"]]
    design = _design_matrix(train_set)
    weights = np.zeros(6)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ ((train_set["future_clv"] == 0) - probabilities)
        weights += np.linalg.solve(
            design.T * (probabilities * (1 - probabilities)) @ design, gradient
        )
    assert list(result["churn_probability"]) == pytest.approx(
        1 / (1 + np.exp(-_design_matrix(customers) @ weights)), abs=1e-5
    )


@pytest.mark.parametrize("rule", ["true", "false", "recency > 20"])
def test_churn_model_handles_single_class_and_separable_classes(spark, rule):
    features = {
        name: col("id") * (index + 1) % 41 for index, name in enumerate(FEATURES)
    }
    customers_df = (
        spark.range(40).withColumns(features).withColumn("churned", expr(rule))
    )
    result = to_indexed_pandas(
        predict_churn(fit_churn(customers_df), customers_df), "id"
    )
    assert list(result["churn_probability"]) == pytest.approx(
        list(result["churned"].astype(float)), abs=1e-3
    )


def test_backtest_clv_sums_to_holdout_revenue(spark, large_dir):
    holdout = to_indexed_pandas(
        loyalty.expected_customer_value(spark, large_dir).where("is_test")
    )
    assert holdout["backtest_clv"].sum() == pytest.approx(
        holdout["future_clv"].sum(), rel=0.15
    )
    quartiles = holdout.groupby(pd.qcut(holdout["backtest_clv"], 4), observed=True)
    assert quartiles["future_clv"].mean().is_monotonic_increasing


def test_spend_matches_smearing_estimate_for_wide_ranging_amounts(spark, tmp_path):
    data_dir = awkward_shop.write_shop_tables(tmp_path, seed=11)
    customers = to_indexed_pandas(run_reference_sql("split_customers", data_dir))
    buyers = customers[~customers["is_test"] & (customers["future_clv"] > 0)]
    weights = np.linalg.lstsq(_design_matrix(buyers), np.log(buyers["future_clv"]))[0]
    smearing_factor = np.mean(
        buyers["future_clv"] / np.exp(_design_matrix(buyers) @ weights)
    )

    result = to_indexed_pandas(loyalty.expected_customer_value(spark, data_dir))
    current_features = to_indexed_pandas(
        run_reference_sql("current_customer_features", data_dir)
    )
    assert list(result.index) == list(current_features.index)
    assert list(result.dropna().index) == list(customers.index)
    assert list(result["spend_if_active"]) == pytest.approx(
        smearing_factor * np.exp(_design_matrix(current_features) @ weights)
    )
    assert list(result["expected_clv"]) == pytest.approx(
        list(result.eval("spend_if_active * (1 - churn_probability)"))
    )
