"""Jobs that train, compare, tune and explain the random forest and gradient-boosted tree models."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import materialize, create_local_df
from worthcast.functions.money import money_as_double
from worthcast.models.evaluation import accuracy_by_tier
from worthcast.models.explanations import (
    compute_permutation_importance,
    compute_shapley_values,
)
from worthcast.models.holdout import holdout_rows, number_holdout, training_rows
from worthcast.models.saved import save_forest
from worthcast.models.trees import (
    fit_boosted_trees,
    fit_forest,
    rank_features,
    score_customers,
)
from worthcast.models.tuning import best_candidate, cross_validate_forests, log_rmse
from worthcast.operators.tiers import tier_customers
from worthcast.plans.common import load_or_fit_forest, output_folder
from worthcast.plans.inputs import history_customers, read_raw_history, split_customers
from worthcast.plans.reports import write_feature_importance, write_model_results
from worthcast.plans.runs import compare_with_baseline, forecast_lines
from worthcast.storage.releases import publish

_PREDICTION_COLUMNS = (
    "customer_id",
    "is_test",
    "future_clv",
    "predicted_log",
    "predicted_clv",
)


def predict_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the random forest on the training set and score all pre-cutoff customers, flagging holdout rows.

    Tree predictions are averaged on the log scale before being converted to currency.
    """
    forest, customers = load_or_fit_forest(spark, data_dir, settings)
    return score_customers(forest, customers).select(*_PREDICTION_COLUMNS)


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write currency-scale error metrics for the linear baseline and the random forest on the same holdout set."""
    forest, customers = load_or_fit_forest(spark, data_dir, settings)
    holdout_predictions = score_customers(forest, holdout_rows(customers))
    results = materialize(compare_with_baseline(customers, holdout_predictions))
    with publish(spark, output_folder(spark, settings, "model_results")) as release:
        write_model_results(release, results)
    return results


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the random forest's features ranked by impurity-based importance.

    Importances sum to 1. Unlike ``permutation_importance``, they are biased towards high-cardinality features.
    """
    forest, _ = load_or_fit_forest(spark, data_dir, settings)
    ranking = rank_features(spark, forest)
    with publish(
        spark, output_folder(spark, settings, "feature_importance")
    ) as release:
        write_feature_importance(release, ranking)
    return ranking


def tier_holdout_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the random forest's tiers with actual outcomes, separately for the training and holdout sets.

    The full pipeline tiers both sets together. The gap between them shows how much tier separation is overfitting.
    """
    forest, customers = load_or_fit_forest(spark, data_dir, settings)
    tiered = tier_customers(
        materialize(score_customers(forest, customers)),
        strict=bool(settings.strict_tiers),
    )
    return money_as_double(accuracy_by_tier(tiered, "is_test"))


def score_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a random forest, then reload it to forecast each customer's CLV over the next horizon.

    If ``model_dir`` is set, that model is used and training is skipped. Customers are tiered by the quartiles of the
    new scores.
    """
    model_dir = settings.model_dir
    if model_dir is None:
        forest, _ = load_or_fit_forest(spark, data_dir, settings)
        model_dir = output_folder(spark, settings, "forest")
        save_forest(spark, model_dir, forest, settings)
    return forecast_lines(
        read_raw_history(spark, data_dir, settings), model_dir, settings
    )


def tune_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune max depth and min leaf size on the training set, then refit, evaluate and save the best random forest.

    Returns one row per candidate with its mean log RMSE from 3-fold cross-validation. Only the best candidate has a
    ``test_rmse``, because the holdout set must not influence model selection.
    """
    customers = materialize(
        number_holdout(history_customers(spark, data_dir, settings).labelled, settings)
    )
    training = training_rows(customers)
    cv_results = cross_validate_forests(training, settings)
    best = best_candidate(cv_results)
    forest = fit_forest(training, best)
    save_forest(spark, output_folder(spark, settings, "tuned_forest"), forest, best)
    n_train = training.count()
    test_rmse = log_rmse(score_customers(forest, holdout_rows(customers)))
    return create_local_df(
        spark,
        [
            (
                params.max_depth,
                params.min_leaf,
                n_train,
                cv_rmse,
                params == best,
                test_rmse if params == best else None,
            )
            for params, cv_rmse in cv_results.items()
        ],
        "max_depth int, min_leaf int, train_customers bigint, cv_rmse double, is_best boolean, test_rmse double",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute permutation importance: the increase in the random forest's holdout error when a feature is shuffled.

    The metric is log RMSE, averaged over five permutations. A feature with an increase near or below 0 can be dropped.
    """
    forest, customers = load_or_fit_forest(spark, data_dir, settings)
    return compute_permutation_importance(
        forest, holdout_rows(customers), settings.seed
    )


def explain_forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute feature contributions to each pre-cutoff customer's random forest score, relative to a typical customer.

    Contributions are exact Shapley values of the log score, also given in currency. Both sum to the total difference.
    """
    forest, customers = load_or_fit_forest(spark, data_dir, settings)
    return compute_shapley_values(forest, customers, training_rows(customers))


def boosted_clv_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all pre-cutoff customers with gradient-boosted trees, using the random forest's train/test split."""
    customers = split_customers(spark, data_dir, settings)
    model = fit_boosted_trees(training_rows(customers), settings)
    return score_customers(model, customers).select(*_PREDICTION_COLUMNS)
