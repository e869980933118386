"""MLlib tree ensembles that predict log future value, trained on the full training set."""

import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, log1p, rint

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import create_local_df, ensure_parallelism
from worthcast.models.holdout import require_min_customers
from worthcast.models.layout import (
    default_partition_count,
    repartition_deterministically,
    repartition_for_forest,
)
from worthcast.models.linear import with_predicted_clv
from worthcast.operators.features import FEATURES, LABEL
from worthcast.session import task_memory_mb
from worthcast.sources.schema import require_columns

FEATURE_VECTOR_COLUMN = "feature_vector"

# Fraction of task memory available for split statistics. Less memory means more passes but gives the same trees.
_SPLIT_MEMORY_SHARE = 1 / 8
_MAX_SPLIT_MEMORY_MB = 256

_LABEL_STEP = 2**-16
_STEPS_PER_LOG_UNIT = 3


class TreeSamples(NamedTuple):
    """Materialized training rows and their minimum and maximum label."""

    rows: DataFrame
    lowest: float
    highest: float


def build_assembler() -> VectorAssembler:
    """Build the pipeline stage that assembles the five features into an MLlib vector."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=FEATURE_VECTOR_COLUMN)


def tree_samples(
    training: DataFrame, settings: Settings = DEFAULTS, *, boosted: bool = False
) -> TreeSamples:
    """Prepare tree training data, quantizing labels to a fine binary grid and clipping them to their original range.

    Partial sums are merged in nondeterministic order, so rounding error could otherwise break ties between equally good
    splits. On this grid the sums of squares are exact up to a few hundred thousand customers, so training is
    reproducible. On larger inputs, rounding error can still break an exact tie in nodes near the root.

    ``boosted`` trees are shallow and trained sequentially, so they skip the forest-specific partitioning.
    """
    num_customers, min_label, max_label = training.agg(
        count("*"), F.min(LABEL), F.max(LABEL)
    ).first()
    require_min_customers(num_customers)
    quantized_label = least(
        greatest(rint(col(LABEL) / _LABEL_STEP) * _LABEL_STEP, lit(min_label)),
        lit(max_label),
    )
    samples_df = training.select("customer_id", *FEATURES, quantized_label.alias(LABEL))
    if boosted:
        return TreeSamples(
            repartition_deterministically(
                samples_df,
                settings.fit_partitions or default_partition_count(num_customers),
            ),
            min_label,
            max_label,
        )
    return TreeSamples(
        repartition_for_forest(
            samples_df, num_customers, FEATURES, settings.fit_partitions
        ),
        min_label,
        max_label,
    )


def fit_forest(training: DataFrame, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit a random forest on all of ``training``."""
    return fit_forest_on_samples(tree_samples(training, settings), settings)


def fit_forest_on_samples(samples: TreeSamples, settings: Settings) -> PipelineModel:
    """Fit a bagged forest that considers all features at every split, instead of MLlib's default of one third.

    MLlib samples each row's bootstrap weight independently, so a tree may get no rows and predict 0. The final pipeline
    stage therefore clips the mean prediction to the label range.
    """
    split_memory_mb = math.ceil(
        task_memory_mb(samples.rows.sparkSession) * _SPLIT_MEMORY_SHARE
    )
    forest = RandomForestRegressor(
        featuresCol=FEATURE_VECTOR_COLUMN,
        labelCol=LABEL,
        predictionCol="tree_mean",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="all",
        seed=settings.seed,
        cacheNodeIds=True,
        maxMemoryInMB=min(split_memory_mb, _MAX_SPLIT_MEMORY_MB),
    )
    clip_expr = f"least(greatest(tree_mean, {samples.lowest!r}D), {samples.highest!r}D)"
    clip_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT (tree_mean), {clip_expr} AS predicted_log FROM __THIS__"
    )
    return Pipeline(stages=[build_assembler(), forest, clip_stage]).fit(samples.rows)


def fit_boosted_trees(
    training: DataFrame,
    settings: Settings = DEFAULTS,
    num_trees: int = 20,
    max_depth: int = 3,
    min_leaf: int = 20,
) -> PipelineModel:
    """Fit shallow gradient-boosted trees with squared error loss on all of ``training``."""
    regressor = GBTRegressor(
        featuresCol=FEATURE_VECTOR_COLUMN,
        labelCol=LABEL,
        predictionCol="predicted_log",
        maxIter=num_trees,
        maxDepth=max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=min_leaf,
        stepSize=0.1,
        seed=settings.seed,
    )
    return Pipeline(stages=[build_assembler(), regressor]).fit(
        tree_samples(training, settings, boosted=True).rows
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_log`` and ``predicted_clv`` to any DataFrame that has the model's feature columns."""
    _require_features(model, rows)
    return with_predicted_clv(model.transform(rows).drop(FEATURE_VECTOR_COLUMN))


def score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Run ``predict`` on a materialized customer table, using all cores.

    Each partition is sorted so that similar customers are scored consecutively. They take the same branches, which
    improves CPU cache locality, as the whole forest does not fit in the cache.
    """
    features = _require_features(model, customers)
    log_buckets = [rint(log1p(name) * _STEPS_PER_LOG_UNIT) for name in features]
    return predict(
        model,
        ensure_parallelism(customers).sortWithinPartitions(*log_buckets, *features),
    )


def _require_features(model: PipelineModel, rows: DataFrame) -> list[str]:
    features = model.stages[0].getInputCols()
    require_columns(rows, features, "the features that the model needs")
    return features


def rank_features(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by impurity-based importance, breaking ties by name."""
    assembler, ensemble, *_ = model.stages
    importances = zip(
        assembler.getInputCols(),
        ensemble.featureImportances.toArray().tolist(),
        strict=True,
    )
    ranked = enumerate(
        sorted(importances, key=lambda item: (-item[1], item[0])), start=1
    )
    return create_local_df(
        spark,
        [
            (feature, importance, 100 * importance, rank)
            for rank, (feature, importance) in ranked
        ],
        "feature string, importance double, importance_pct double, importance_rank int",
    )
