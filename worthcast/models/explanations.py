"""Global and per-customer feature attribution: permutation importance and Shapley values."""

import math
import re
from collections import defaultdict
from statistics import mean

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expm1,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from worthcast.execution import materialize, create_local_df, ensure_parallelism
from worthcast.models.trees import predict
from worthcast.operators.features import FEATURES, LABEL
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import unpivot_to_series, quantiles

_UNSHUFFLED = "none"
# Decimal sums do not depend on row order, so a feature with no effect gets an importance of exactly 0.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"

# A coalition is a bitmask with one bit per feature: 1 selects the customer's value, 0 the baseline (median) value.
_COALITIONS = list(range(2 ** len(FEATURES)))
_ALL_TYPICAL = _COALITIONS[0]
_ALL_OWN = _COALITIONS[-1]

_PROFILE_COLUMNS = [f"own_{name}" for name in FEATURES]
_SPLIT_PATTERN = re.compile(r"\(feature (\d+) <= (\S+)\)")


def compute_permutation_importance(
    model: PipelineModel, test_df: DataFrame, seed: int, repeats: int = 5
) -> DataFrame:
    """Compute the increase in log RMSE when each feature is permuted across all test customers.

    Each repeat ranks the customers by a different hash. A customer's feature values are then assigned to the customer
    with the same rank when ordered by ID.
    """
    repeat = col("repeat")
    feature = col("feature")
    indexed_df = add_row_numbers(
        test_df.select("customer_id", LABEL, *FEATURES), ["customer_id"]
    )
    repeated_df = indexed_df.select(
        "customer_id", *FEATURES, explode(lit(list(range(repeats)))).alias("repeat")
    )
    permuted_df = add_row_numbers(
        repeated_df, [repeat, xxhash64(lit(seed), repeat, "customer_id"), "customer_id"]
    ).select(
        repeat,
        (col("position") - repeat * expr(f"positions div {repeats}")).alias("position"),
        struct(*FEATURES).alias("donor"),
    )
    features_to_permute = when(repeat == 0, lit([_UNSHUFFLED, *FEATURES])).otherwise(
        lit(list(FEATURES))
    )
    variants_df = (
        ensure_parallelism(materialize(indexed_df.join(permuted_df, "position")))
        .withColumn("feature", explode(features_to_permute))
        .withColumns(
            {
                name: when(feature == name, col("donor")[name]).otherwise(col(name))
                for name in FEATURES
            }
        )
    )
    squared_error = F.pow(col("predicted_log") - col(LABEL), 2).cast(
        _EXACT_DECIMAL_TYPE
    )
    trials = (
        predict(model, variants_df)
        .groupBy(feature, repeat)
        .agg(count("*"), F.sum(squared_error))
        .collect()
    )
    rmses = defaultdict(list)
    for name, _, row_count, sum_squared_error in trials:
        rmses[name].append(math.sqrt(sum_squared_error / row_count))
    (base_rmse,) = rmses[_UNSHUFFLED]
    return create_local_df(
        test_df.sparkSession,
        [
            (
                name,
                row_count,
                base_rmse,
                mean(rmses[name]),
                mean(rmses[name]) - base_rmse,
            )
            for name in FEATURES
        ],
        "feature string, test_customers bigint, base_rmse double, shuffled_rmse double, rmse_increase double",
    )


def compute_shapley_values(
    model: PipelineModel, customers: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute exact Shapley values for each customer's prediction relative to a baseline customer.

    The baseline is the median of every feature in ``training``. Five features give only 32 coalitions of customer and
    baseline values, so all are scored, and a feature's Shapley value is a weighted sum of those scores.

    Values between the same two split thresholds are equivalent to the trees, so customers in the same bin on every
    feature share a profile. Profiles and their coalition feature vectors are deduplicated before scoring.

    Returns one row per customer and feature. ``effect_log`` is the Shapley value and ``effect_clv`` its proportional
    share of ``predicted_clv - typical_clv``. ``effect_rank`` 1 marks the customer's largest absolute effect.
    """
    medians = {
        name: values[0]
        for name, values in quantiles(
            unpivot_to_series(training, FEATURES), [0.5]
        ).items()
    }
    thresholds = _extract_split_thresholds(model)
    profile_cols = [
        _round_up_to_threshold(col(name), thresholds[name]).alias(alias)
        for name, alias in zip(FEATURES, _PROFILE_COLUMNS, strict=True)
    ]
    profiled_df = materialize(
        ensure_parallelism(customers).select("customer_id", *FEATURES, *profile_cols)
    )
    baseline = {
        name: min(
            threshold for threshold in thresholds[name] if threshold >= medians[name]
        )
        for name in FEATURES
    }
    shapley_df = _profile_shapley_values(
        model, materialize(profiled_df.select(_PROFILE_COLUMNS).distinct()), baseline
    )

    def build_effect_struct(name: str) -> Column:
        shapley_value = col(f"effect_of_{name}")
        return struct(
            (-F.abs(shapley_value)).alias("weakness"),
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            lit(medians[name]).alias("typical_value"),
            shapley_value.alias("effect_log"),
        )

    log_diff = col("gap_log")
    currency_per_log_unit = (1 + col("typical_clv")) * coalesce(
        try_divide(expm1(log_diff), log_diff), lit(1)
    )
    return (
        profiled_df.join(shapley_df, _PROFILE_COLUMNS)
        .select(
            "*",
            posexplode(sort_array(array(*map(build_effect_struct, FEATURES)))).alias(
                "place", "effect"
            ),
        )
        .select(
            "customer_id",
            "effect.*",
            (col("effect.effect_log") * currency_per_log_unit).alias("effect_clv"),
            (col("place") + 1).alias("effect_rank"),
            "typical_clv",
            "predicted_clv",
        )
        .drop("weakness")
    )


def _extract_split_thresholds(model: PipelineModel) -> dict[str, list[float]]:
    """Return each feature's sorted split thresholds, plus infinity. MLlib prints thresholds at full precision."""
    assembler, ensemble, *_ = model.stages
    feature_names = assembler.getInputCols()
    thresholds = {name: {math.inf} for name in feature_names}
    for tree in ensemble.trees:
        for feature_index, threshold in set(_SPLIT_PATTERN.findall(tree.toDebugString)):
            thresholds[feature_names[int(feature_index)]].add(float(threshold))
    return {name: sorted(values) for name, values in thresholds.items()}


def _round_up_to_threshold(value: Column, thresholds: list[float]) -> Column:
    """Return the smallest threshold >= ``value``, which takes the same branch as ``value`` at every split."""
    return array_min(F.filter(lit(thresholds), lambda threshold: threshold >= value))


def _profile_shapley_values(
    model: PipelineModel, profiles: DataFrame, baseline: dict[str, float]
) -> DataFrame:
    """Compute each materialized profile's Shapley values, prediction, baseline prediction and their log difference."""
    coalitions_df = _expand_coalitions(profiles, baseline)
    scores_df = materialize(predict(model, coalitions_df.select(*FEATURES).distinct()))

    def get_coalition_value(coalition: int, name: str) -> Column:
        return F.max(when(col("blend") == coalition, col(name)))

    def build_shapley_expr(bit: int) -> Column:
        # Sum in coalition order so that floating-point rounding, and therefore the ranks, are deterministic.
        return sum(
            _shapley_weight(coalition, bit) * col(f"score_{coalition}")
            for coalition in _COALITIONS
        )

    # Repartition first: the join spreads a profile's coalitions across tasks, so partial aggregation only widens rows.
    return (
        coalitions_df.join(scores_df, list(FEATURES))
        .repartition(*_PROFILE_COLUMNS)
        .groupBy(_PROFILE_COLUMNS)
        .agg(
            *[
                get_coalition_value(coalition, "predicted_log").alias(
                    f"score_{coalition}"
                )
                for coalition in _COALITIONS
            ],
            get_coalition_value(_ALL_TYPICAL, "predicted_clv").alias("typical_clv"),
            get_coalition_value(_ALL_OWN, "predicted_clv").alias("predicted_clv"),
        )
        .select(
            *_PROFILE_COLUMNS,
            *[
                build_shapley_expr(bit).alias(f"effect_of_{name}")
                for bit, name in enumerate(FEATURES)
            ],
            "typical_clv",
            "predicted_clv",
            (col(f"score_{_ALL_OWN}") - col(f"score_{_ALL_TYPICAL}")).alias("gap_log"),
        )
    )


def _expand_coalitions(profiles: DataFrame, baseline: dict[str, float]) -> DataFrame:
    coalition = col("blend")
    feature_values = {
        name: when(
            bit_get(coalition, lit(bit)) == 1, col(_PROFILE_COLUMNS[bit])
        ).otherwise(baseline[name])
        for bit, name in enumerate(FEATURES)
    }
    return (
        ensure_parallelism(profiles)
        .withColumn("blend", explode(lit(_COALITIONS)))
        .withColumns(feature_values)
    )


def _shapley_weight(coalition: int, bit: int) -> float:
    """Return the signed weight of a coalition's score in the Shapley value of the feature at ``bit``."""
    num_other_features = (coalition & ~(1 << bit)).bit_count()
    weight = 1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, num_other_features))
    return weight if coalition >> bit & 1 else -weight
