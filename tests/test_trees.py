"""Tests for random forests and gradient-boosted trees: training, reproducibility and explainability."""

import re
from itertools import permutations, product
from statistics import fmean
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_indexed_pandas,
    quartile_tiers,
    rmse,
)
from worthcast import Settings
from worthcast.errors import InputError, NotPublishedError
from worthcast.execution import materialize, create_local_df
from worthcast.models.explanations import (
    compute_permutation_importance,
    compute_shapley_values,
)
from worthcast.models.holdout import holdout_rows, number_holdout, training_rows
from worthcast.models.layout import default_partition_count, forest_partition_count
from worthcast.models.saved import load_forest, save_forest
from worthcast.models.trees import (
    fit_forest,
    fit_forest_on_samples,
    predict,
    rank_features,
    score_customers,
    tree_samples,
)
from worthcast.models.tuning import best_candidate
from worthcast.operators.features import FEATURES, LABEL
from worthcast.plans import ensembles

SMALL_FOREST = Settings(trees=10, max_depth=4, aov_basis="order", fit_partitions=5)
_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic customers whose label steps up with high spend, then again with low recency. Frequency is constant."""
    rng = np.random.default_rng(3)
    features = rng.uniform(0, 100, (1000, 5))
    features[:, 1] = 1
    labels = (features[:, 2] > 50) * (3 + (features[:, 0] < 40)) + rng.uniform(
        0, 0.2, 1000
    )
    rows = [
        (customer_id, *row)
        for customer_id, row in enumerate(np.column_stack([features, labels]).tolist())
    ]
    return materialize(
        number_holdout(
            create_local_df(
                spark, rows, f"customer_id long, {_FEATURE_SCHEMA}, {LABEL} double"
            )
        )
    )


@pytest.fixture(scope="module")
def forest(planted):
    return fit_forest(training_rows(planted), SMALL_FOREST)


def test_feature_importance_ranks_informative_features_first(spark, forest):
    ranking_pdf = to_indexed_pandas(rank_features(spark, forest), "importance_rank")
    assert list(ranking_pdf["feature"][[1, 2, 5]]) == [
        "monetary_value",
        "recency",
        "frequency",
    ]
    assert (ranking_pdf["importance"][5], ranking_pdf["importance_pct"].sum()) == (
        0,
        pytest.approx(100),
    )


def test_forest_without_splits_ranks_features_by_name(spark, planted):
    ranking_df = rank_features(
        spark, fit_forest(planted.withColumn(LABEL, lit(0.0)), SMALL_FOREST)
    )
    assert ranking_df.collect() == [
        (name, 0.0, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]


@pytest.mark.parametrize("size", [1, 3, 15, 16])
def test_small_training_set_is_bagged_and_predictions_stay_in_label_range(
    planted, size
):
    train_df = planted.where(col("customer_id") < size).withColumn(
        LABEL, 4.2 + col("customer_id") / 100
    )
    forest = fit_forest(train_df)
    scored_pdf = to_indexed_pandas(predict(forest, train_df))
    assert (
        scored_pdf["predicted_log"]
        .between(scored_pdf[LABEL].min(), scored_pdf[LABEL].max())
        .all()
    )
    assert (
        len(
            {
                tree.toDebugString.partition("\n")[2]
                for tree in forest.stages[1].trees[:30]
            }
        )
        > size
    )


def test_training_partition_count_uses_setting_or_scales_with_customer_count(planted):
    assert (
        tree_samples(planted, SMALL_FOREST).rows.rdd.getNumPartitions()
        == SMALL_FOREST.fit_partitions
    )
    assert [
        default_partition_count(size) for size in (1, 12_000, 10**6, 10**9)
    ] == [1, 8, 71, 2237]


def test_large_training_set_colocates_similar_customers_regardless_of_row_order(spark):
    features = {name: pmod(xxhash64("id", lit(name)), 1000) for name in FEATURES}
    label = sum(features.values()) / 500
    train_df = spark.range(48_000).withColumns(
        {"customer_id": col("id"), **features, LABEL: label}
    )
    settings = Settings(trees=1, max_depth=7)
    samples, shuffled_samples = (
        tree_samples(df, settings) for df in (train_df, train_df.repartition(7))
    )
    partitioned_df = samples.rows.withColumn("part", spark_partition_id())
    assert partitioned_df.toArrow().equals(
        shuffled_samples.rows.withColumn("part", spark_partition_id()).toArrow()
    )
    assert_same_rows(
        partitioned_df.groupBy("part").agg(count_distinct("customer_id")),
        [(part, 4000) for part in range(12)],
    )

    assembler, forest_model, _ = fit_forest_on_samples(samples, settings).stages
    leaf_groups = (
        forest_model.setLeafCol("leaf")
        .transform(assembler.transform(partitioned_df))
        .groupBy("leaf")
    )
    assert (
        fmean(
            num_partitions
            for _, num_partitions in leaf_groups.agg(count_distinct("part")).collect()
        )
        < 6
    )
    assert [
        forest_partition_count(size) for size in (1, 12_000, 10**6, 10**7, 10**9)
    ] == [1, 8, 12, 67, 2237]


def test_low_task_memory_does_not_change_predictions(planted, monkeypatch):
    settings = Settings(trees=3, max_depth=3)
    reference_forest = fit_forest(planted, settings)
    monkeypatch.setattr("worthcast.models.trees.task_memory_mb", lambda spark: 0)
    assert_same_rows(
        predict(fit_forest(planted, settings), planted),
        predict(reference_forest, planted),
    )


def test_forest_is_independent_of_row_order_and_partitioning(planted, forest):
    refit_forest = fit_forest(
        training_rows(planted).repartition(7).sortWithinPartitions(desc("aov")),
        SMALL_FOREST,
    )
    assert_same_rows(predict(refit_forest, planted), predict(forest, planted))


def test_training_label_sum_is_order_independent(planted):
    labels = to_indexed_pandas(planted)[LABEL]
    sample_labels = to_indexed_pandas(tree_samples(planted).rows)[LABEL]
    assert list(sample_labels) == pytest.approx(list(labels), abs=1e-5)
    assert sample_labels.between(labels.min(), labels.max()).all()
    interior_labels = np.sort(sample_labels)[1:-1]
    assert (
        len(
            {
                np.cumsum(np.random.default_rng(seed).permutation(interior_labels))[-1]
                for seed in range(20)
            }
        )
        == 1
    )


def test_save_and_load_preserve_forest_predictions_and_settings(
    spark, planted, forest, tmp_path
):
    with pytest.raises(NotPublishedError, match="no complete forest model"):
        load_forest(spark, str(tmp_path))
    save_forest(spark, str(tmp_path), forest, SMALL_FOREST)
    loaded = load_forest(spark, str(tmp_path))
    assert loaded.settings == SMALL_FOREST
    assert sorted(predict(loaded.model, planted).collect()) == sorted(
        predict(forest, planted).collect()
    )


def test_score_customers_orders_similar_rows_together_without_changing_predictions(
    planted, forest
):
    scored_df = score_customers(forest, planted)
    assert sorted(scored_df.collect()) == sorted(predict(forest, planted).collect())
    task_groups = (
        scored_df.select("recency", spark_partition_id().alias("task"))
        .toPandas()
        .groupby("task")
    )
    assert task_groups["recency"].diff().abs().mean() < 15
    with pytest.raises(InputError, match="tenure_days"):
        score_customers(forest, planted.drop("tenure_days"))


def test_predict_reports_missing_feature_column(planted, forest):
    with pytest.raises(InputError, match="tenure_days"):
        predict(forest, planted.drop("tenure_days"))


def test_permutation_importance_approximates_exhaustive_substitution(
    spark, planted, forest
):
    importance_pdf = to_indexed_pandas(
        compute_permutation_importance(forest, holdout_rows(planted), seed=1), "feature"
    )
    scored_pdf = to_indexed_pandas(predict(forest, holdout_rows(planted)))
    assert set(importance_pdf["test_customers"]) == {200}
    assert list(importance_pdf["base_rmse"]) == pytest.approx(
        [rmse(scored_pdf["predicted_log"], scored_pdf[LABEL])] * 5
    )
    assert importance_pdf["rmse_increase"]["frequency"] == 0

    exploded_spend = explode(lit(scored_pdf["monetary_value"].tolist()))
    substituted_pdf = predict(
        forest, holdout_rows(planted).withColumn("monetary_value", exploded_spend)
    ).toPandas()
    expected = rmse(substituted_pdf["predicted_log"], substituted_pdf[LABEL])
    assert importance_pdf["shuffled_rmse"]["monetary_value"] == pytest.approx(
        expected, rel=0.05
    )


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(
    spark, planted, forest
):
    customers_df = planted.where("customer_id < 6")
    shapley_pdf = to_indexed_pandas(
        compute_shapley_values(forest, customers_df, planted),
        ["customer_id", "feature"],
    )
    features_pdf = to_indexed_pandas(customers_df)[list(FEATURES)]
    medians = to_indexed_pandas(planted)[list(FEATURES)].median()
    coalition_rows = {
        values
        for _, row in features_pdf.iterrows()
        for values in product(*zip(row, medians, strict=True))
    }
    scored_rows = predict(
        forest, create_local_df(spark, coalition_rows, _FEATURE_SCHEMA)
    ).collect()
    predictions = {row[: len(FEATURES)]: row["predicted_log"] for row in scored_rows}

    def score_coalition(row, coalition) -> float:
        return predictions[
            tuple((row if name in coalition else medians)[name] for name in FEATURES)
        ]

    for (customer_id, row), name in product(features_pdf.iterrows(), FEATURES):
        coalitions = [order[: order.index(name)] for order in permutations(FEATURES)]
        expected = fmean(
            score_coalition(row, {*names, name}) - score_coalition(row, names)
            for names in coalitions
        )
        assert shapley_pdf["effect_log"][customer_id, name] == pytest.approx(
            expected, abs=1e-9
        )


def test_shapley_scoring_deduplicates_customers_with_identical_split_outcomes(
    planted, forest
):
    def count_scored_rows(customers_df) -> int:
        with mock.patch(
            "worthcast.models.explanations.predict", wraps=predict
        ) as mock_predict:
            assert (
                compute_shapley_values(forest, customers_df, planted).count()
                == len(FEATURES) * customers_df.count()
            )
        return sum(call.args[1].count() for call in mock_predict.call_args_list)

    sample_df = planted.where("customer_id < 20")
    copy_index = col("twin")
    perturbed_cols = {
        "customer_id": col("customer_id") + 20 * copy_index,
        "aov": col("aov") + copy_index * 1e-9,
    }
    assert count_scored_rows(
        sample_df.withColumn("twin", explode(lit([0, 1, 2]))).withColumns(
            perturbed_cols
        )
    ) == count_scored_rows(sample_df)


def test_explanations_match_predictions_at_and_near_split_thresholds(
    spark, planted, forest
):
    thresholds = {
        float(text)
        for text in re.findall(r"feature 2 <= (\S+)\)", forest.stages[1].toDebugString)
    }
    spend_values = [
        float(np.nextafter(threshold, direction))
        for threshold in thresholds
        for direction in (-np.inf, threshold, np.inf)
    ]
    rows = [
        (customer_id, 10.0, 1.0, spend, 10.0, 10.0)
        for customer_id, spend in enumerate(spend_values)
    ]
    customers_df = create_local_df(spark, rows, f"customer_id long, {_FEATURE_SCHEMA}")
    shapley_pdf = to_indexed_pandas(
        compute_shapley_values(forest, customers_df, planted).where(
            "feature = 'monetary_value'"
        )
    )
    assert list(shapley_pdf["feature_value"]) == spend_values
    assert shapley_pdf["predicted_clv"].equals(
        to_indexed_pandas(predict(forest, customers_df))["predicted_clv"]
    )


def test_shapley_values_plus_base_value_sum_to_prediction(spark, small_dir):
    shapley_pdf = to_indexed_pandas(
        ensembles.explain_forest_scores(spark, small_dir, SMALL_FOREST),
        ["customer_id", "effect_rank"],
    )
    scores = to_indexed_pandas(
        ensembles.predict_forest(spark, small_dir, SMALL_FOREST)
    )["predicted_clv"]
    per_customer = shapley_pdf.groupby("customer_id")
    assert list(
        per_customer["effect_clv"].sum() + per_customer["typical_clv"].first()
    ) == pytest.approx(list(scores))
    assert (
        shapley_pdf["effect_clv"]
        .abs()
        .groupby("customer_id")
        .is_monotonic_decreasing.all()
    )
    assert np.sign(shapley_pdf["effect_clv"]).equals(np.sign(shapley_pdf["effect_log"]))


def test_evaluation_jobs_are_consistent_with_forest_predictions(spark, awkward_dir):
    scored_pdf = to_indexed_pandas(
        ensembles.predict_forest(spark, awkward_dir, SMALL_FOREST)
    )
    holdout_pdf = scored_pdf[scored_pdf["is_test"]]

    metrics_pdf = to_indexed_pandas(
        ensembles.compare_models(spark, awkward_dir, SMALL_FOREST), "model"
    )
    assert metrics_pdf["rmse"]["Random Forest"] == pytest.approx(
        rmse(holdout_pdf["predicted_clv"], holdout_pdf["future_clv"])
    )

    importance_row = ensembles.permutation_importance(
        spark, awkward_dir, SMALL_FOREST
    ).first()
    assert importance_row["base_rmse"] == pytest.approx(
        rmse(holdout_pdf["predicted_log"], np.log1p(holdout_pdf["future_clv"]))
    )

    tier_metrics_pdf = to_indexed_pandas(
        ensembles.tier_holdout_check(spark, awkward_dir, SMALL_FOREST),
        ["segment", "is_test"],
    )
    groups = scored_pdf.assign(
        segment=quartile_tiers(scored_pdf["predicted_clv"])
    ).groupby(["segment", "is_test"])
    assert dict(tier_metrics_pdf["actual_revenue"]) == pytest.approx(
        dict(groups["future_clv"].sum())
    )


@pytest.mark.parametrize(
    ("job", "allowance"),
    [(ensembles.predict_forest, 1.05), (ensembles.boosted_clv_model, 1.02)],
)
def test_tree_ensemble_rmse_is_within_tolerance_of_linear_baseline(
    spark, large_dir, job, allowance
):
    trees_pdf = to_indexed_pandas(job(spark, large_dir))
    linear_pdf = to_indexed_pandas(run_reference_sql("baseline_scores", large_dir))
    assert trees_pdf["is_test"].equals(linear_pdf["is_test"])

    def compute_rmse(scored_pdf, mask) -> float:
        return rmse(scored_pdf["predicted_log"][mask], linear_pdf[LABEL][mask])

    assert compute_rmse(trees_pdf, ~trees_pdf["is_test"]) < compute_rmse(
        linear_pdf, ~trees_pdf["is_test"]
    )
    assert compute_rmse(trees_pdf, trees_pdf["is_test"]) <= allowance * compute_rmse(
        linear_pdf, trees_pdf["is_test"]
    )


def test_tuning_tests_and_saves_only_best_hyperparameters(spark, small_dir, tmp_path):
    trials = ensembles.tune_forest(
        spark, small_dir, Settings(trees=5, output_dir=str(tmp_path))
    ).collect()
    assert {(trial["max_depth"], trial["min_leaf"]) for trial in trials} == set(
        product([5, 10], [1, 20])
    )
    (best_trial,) = [
        trial for trial in trials if trial["is_best"] or trial["test_rmse"] is not None
    ]
    assert best_trial["cv_rmse"] == min(trial["cv_rmse"] for trial in trials)

    saved_settings = load_forest(spark, str(tmp_path / "tuned_forest")).settings
    assert (saved_settings.max_depth, saved_settings.min_leaf) == (
        best_trial["max_depth"],
        best_trial["min_leaf"],
    )
    holdout_pdf = to_indexed_pandas(
        ensembles.predict_forest(spark, small_dir, saved_settings).where("is_test")
    )
    assert best_trial["test_rmse"] == pytest.approx(
        rmse(holdout_pdf["predicted_log"], np.log1p(holdout_pdf["future_clv"]))
    )


def test_tuned_forest_rmse_is_at_most_two_percent_above_baseline(spark, large_dir):
    linear_pdf = to_indexed_pandas(
        run_reference_sql("baseline_scores", large_dir)
    ).query("is_test")
    best_trial = ensembles.tune_forest(spark, large_dir).where("is_best").first()
    assert best_trial["test_rmse"] <= 1.02 * rmse(
        linear_pdf["predicted_log"], linear_pdf[LABEL]
    )


def test_tuning_breaks_ties_in_favor_of_simpler_forest():
    cv_errors = {
        Settings(max_depth=depth, min_leaf=leaf): 1.0
        for depth, leaf in product([10, 5], [1, 20])
    }
    assert best_candidate(cv_errors) == Settings(max_depth=5, min_leaf=20)
