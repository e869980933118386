"""Shared job helpers for model training, baseline tiering and output paths."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from worthcast.config import Settings
from worthcast.models.holdout import training_rows
from worthcast.models.linear import LinearModel, fit_least_squares
from worthcast.models.saved import load_forest
from worthcast.models.trees import fit_forest
from worthcast.operators.tiers import assign_tiers, tier_edges
from worthcast.plans.inputs import Customers, history_customers, split_customers
from worthcast.session import new_scratch_path
from worthcast.storage.store import Store


def train_baseline(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[LinearModel, Customers]:
    """Train the linear model and return it with both scored customer tables."""
    customers = history_customers(spark, data_dir, settings).with_holdout(settings)
    model = fit_least_squares(training_rows(customers.labelled))
    return model, replace(
        customers,
        labelled=model.score(customers.labelled),
        current=model.score(customers.current),
    )


def load_or_fit_forest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[PipelineModel, DataFrame]:
    """Load the forest from ``settings.model_dir`` if set, or fit one. Return it with its matching train/test split."""
    if settings.model_dir:
        saved = load_forest(spark, settings.model_dir, settings)
        return saved.model, split_customers(spark, data_dir, saved.settings)
    customers = split_customers(spark, data_dir, settings)
    return fit_forest(training_rows(customers), settings), customers


def baseline_is_strict(settings: Settings) -> bool:
    """Return whether the baseline rejects duplicate tier edges.

    Defaults to true: linear scores tie only for customers with identical features, so duplicates indicate bad input.
    """
    return settings.strict_tiers is not False


def baseline_edges(scored_df: DataFrame, settings: Settings) -> list[float]:
    """Compute tier edges from the linear model's scores."""
    return tier_edges(scored_df, strict=baseline_is_strict(settings))


def baseline_tiers(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Assign customers to tiers using the quartiles of their linear model scores."""
    return assign_tiers(scored_df, baseline_edges(scored_df, settings))


def output_folder(spark: SparkSession, settings: Settings, name: str) -> str:
    """Return the output path for ``name``, using a scratch directory if ``settings.output_dir`` is not set."""
    return f"{settings.output_dir or new_scratch_path(spark)}/{name}"


def open_store(spark: SparkSession, settings: Settings, name: str) -> Store:
    """Open the store ``name`` in the output directory, preserving any state from the previous run."""
    return Store(spark, output_folder(spark, settings, name))
