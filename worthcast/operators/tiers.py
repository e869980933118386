"""Value tiers: quartile binning of scores, tier summaries and campaign actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    elt,
    get,
    isnan,
    lit,
    percentile_approx,
    when,
)

from worthcast.errors import DuplicateBinEdgesError, InputError
from worthcast.execution import create_local_df
from worthcast.functions.money import percent
from worthcast.operators.quantiles import (
    QUARTILES,
    unpivot_to_series,
    count_edges_below,
    quantiles,
)

# Value tiers, ordered from the lowest score quartile to the highest.
TIERS = ("Low", "Mid", "High", "VIP")
EDGE_SHARES = (0.0, *QUARTILES, 1.0)
SCORE = "predicted_clv"
SUMMARY_MEANS = (SCORE, "frequency", "monetary_value", "recency")

_ACTIONS_SCHEMA = "segment string, objective string, campaign_action string"
# Default objective and action for each tier, used when marketing does not supply a campaign plan.
_STANDARD_ACTIONS = (
    ("Low", "Reactivate", "Email campaigns and discounts"),
    ("Mid", "Increase Engagement", "Recommendations and promotions"),
    ("High", "Grow Revenue", "Upsell and loyalty campaigns"),
    ("VIP", "Protect Revenue", "Premium support and exclusive rewards"),
)


def tier_edges(
    scored_df: DataFrame, score: str = SCORE, strict: bool = True
) -> list[float]:
    """Return the minimum, the three exact quartiles and the maximum score, or an empty list if there are no scores."""
    return validate_edges(
        quantiles(unpivot_to_series(scored_df, [score]), EDGE_SHARES)[score], strict
    )


def validate_edges(edges: list[float], strict: bool) -> list[float]:
    """Return ``edges``, raising on duplicates if ``strict``. Otherwise, duplicate edges produce empty tiers."""
    if strict and len(set(edges)) < len(edges):
        raise DuplicateBinEdgesError(
            f"some of the tier edges {edges} are equal; turn strict_tiers off to allow empty tiers"
        )
    return edges


def approximate_tier_edges(
    scored_df: DataFrame, score: str = SCORE, accuracy: int = 10_000
) -> list[float]:
    """Approximate ``tier_edges`` in one pass using a mergeable sketch (rank error at most ``1 / accuracy``)."""
    return (
        scored_df.agg(percentile_approx(score, list(EDGE_SHARES), accuracy)).first()[0]
        or []
    )


def assign_tiers(
    scored_df: DataFrame, edges: Sequence[float], score: str = SCORE
) -> DataFrame:
    """Add ``segment`` and ``segment_rank``. Equal scores share a tier; null or NaN scores get a null tier."""
    value = col(score)
    rank = when(
        value.isNotNull() & ~isnan(value), 1 + count_edges_below(value, edges[1:-1])
    )
    return scored_df.withColumns(
        {"segment": elt(rank, *map(lit, TIERS)), "segment_rank": rank}
    )


def tier_customers(
    scored_df: DataFrame, score: str = SCORE, strict: bool = True
) -> DataFrame:
    """Assign customers to tiers using the quartiles of the input scores."""
    return assign_tiers(scored_df, tier_edges(scored_df, score, strict), score)


def summarize_tiers(tiered_df: DataFrame) -> DataFrame:
    """Compute mean predicted value, frequency, spend and recency per tier. Empty tiers get nulls."""
    return _aggregate_by_tier(
        tiered_df, *[avg(name).alias(name) for name in SUMMARY_MEANS]
    )


def count_tiers(tiered_df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Return each tier's customer count, share of all customers and score bounds."""
    rank = col("segment_rank")
    customer_count = col("customers")
    bounds = lit(list(edges)).cast("array<double>")
    counts = _aggregate_by_tier(tiered_df, count("*").alias("customers")).fillna(
        {"customers": 0}
    )
    return counts.withColumns(
        {
            "share_pct": percent(
                customer_count, tiered_df.agg(count("segment")).scalar()
            ),
            "lower_edge": get(bounds, rank - 1),
            "upper_edge": get(bounds, rank),
        }
    )


def _aggregate_by_tier(tiered_df: DataFrame, *aggregates: Column) -> DataFrame:
    tier_ranks = [(tier, rank) for rank, tier in enumerate(TIERS, start=1)]
    all_tiers = create_local_df(
        tiered_df.sparkSession, tier_ranks, "segment string, segment_rank int"
    )
    return all_tiers.join(
        tiered_df.groupBy("segment").agg(*aggregates), "segment", "left"
    )


def standard_actions(spark: SparkSession) -> DataFrame:
    """Return the default action lookup table for ``attach_actions``."""
    return create_local_df(spark, _STANDARD_ACTIONS, _ACTIONS_SCHEMA)


def attach_actions(tiered_df: DataFrame, actions: DataFrame) -> DataFrame:
    """Left join each tier's ``objective`` and ``campaign_action`` onto its customers. Unmatched tiers get nulls."""
    tier_actions = actions.filter(col("segment").isin(*TIERS)).select(
        "segment", "objective", "campaign_action"
    )
    # Collecting one more row than the number of tiers is enough to detect a duplicate tier.
    rows = tier_actions.take(len(TIERS) + 1)
    if len({row["segment"] for row in rows}) < len(rows):
        raise InputError("the segment actions hold more than one row for a tier")
    return tiered_df.join(
        broadcast(create_local_df(tiered_df.sparkSession, rows, _ACTIONS_SCHEMA)),
        "segment",
        "left",
    )


def count_tier_transitions(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count customers by previous and current tier, using ``New`` for those with no previous tier."""
    previous_tiers = previous_df.select(
        "customer_id", col("segment").alias("from_segment")
    )
    current_tiers = current_df.select("customer_id", col("segment").alias("to_segment"))
    customer_count = col("customers")
    return (
        current_tiers.join(previous_tiers, "customer_id", "left")
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share_pct",
            percent(
                customer_count,
                F.sum(customer_count).over(Window.partitionBy("from_segment")),
            ),
        )
    )


def score_rfm(features: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 4 by quartile, where 4 is best."""
    columns = ("recency", "frequency", "monetary_value")
    edges = quantiles(unpivot_to_series(features, columns), QUARTILES)
    recency, frequency, spend = (
        count_edges_below(col(name), edges[name]) for name in columns
    )
    rfm_scores = features.select(
        "customer_id",
        (4 - recency).alias("r_score"),
        (1 + frequency).alias("f_score"),
        (1 + spend).alias("m_score"),
    )
    return rfm_scores.withColumn("rfm_code", concat("r_score", "f_score", "m_score"))
