"""Customer segmentation jobs: value tiers from the linear baseline's scores, and two unsupervised RFM segmentations."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import materialize
from worthcast.incremental.tier_history import (
    get_last_run_time,
    record_run,
    read_tier_intervals,
)
from worthcast.models.clusters import cluster_customers
from worthcast.models.holdout import mark_holdout, training_rows
from worthcast.models.linear import fit_least_squares
from worthcast.operators import tiers
from worthcast.operators.quantiles import quantiles
from worthcast.plans.common import (
    baseline_edges,
    baseline_is_strict,
    baseline_tiers,
    open_store,
    output_folder,
    train_baseline,
)
from worthcast.plans.inputs import (
    clean_history,
    current_features,
    rolling_cutoffs,
    rolling_tables,
)
from worthcast.plans.reports import write_segment_summary
from worthcast.sources.tables import has_table, read_table
from worthcast.storage.releases import publish
from worthcast.storage.sinks import write_csv

log = logging.getLogger(__name__)


def quantile_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign pre-cutoff customers to Low, Mid, High and VIP tiers using exact quartiles of predicted value.

    A score on a boundary goes to the lower tier, so tied scores share a tier and tier sizes may differ. Duplicate
    quartile edges fail the job unless ``strict_tiers`` is disabled.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    return baseline_tiers(customers.labelled, settings).select(
        "customer_id", tiers.SCORE, "segment", "segment_rank"
    )


def approx_quantile_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign pre-cutoff customers to tiers using single-pass approximate quartiles, and include the edges used.

    Each edge has a rank error of at most 0.01% of customers. Duplicate edges produce empty tiers.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    edges = tiers.approximate_tier_edges(customers.labelled)
    edge_cols = [
        lit(edge).alias(f"edge_{pct}")
        for pct, edge in zip((25, 50, 75), edges[1:-1], strict=True)
    ]
    return tiers.assign_tiers(customers.labelled, edges).select(
        "customer_id", tiers.SCORE, "segment", *edge_cols
    )


def segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the mean predicted value, frequency, spend and recency of each tier.

    The output always has a row for each of the four tiers. Empty tiers have null means.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    summary = materialize(
        tiers.summarize_tiers(baseline_tiers(customers.labelled, settings))
    )
    with publish(spark, output_folder(spark, settings, "segment_summary")) as release:
        write_segment_summary(release, summary)
    return summary


def segment_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer count and score boundaries of each tier."""
    _, customers = train_baseline(spark, data_dir, settings)
    edges = baseline_edges(customers.labelled, settings)
    return tiers.count_tiers(tiers.assign_tiers(customers.labelled, edges), edges)


def campaign_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write customer lists partitioned by tier, with each tier's campaign objective and action.

    Actions come from the ``segment_actions`` table, falling back to the standard actions if it does not exist.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    if has_table(spark, data_dir, "segment_actions"):
        actions = read_table(spark, data_dir, "segment_actions")
    else:
        log.warning(
            "%s has no table segment_actions, so the campaign lists follow the standard plan",
            data_dir,
        )
        actions = tiers.standard_actions(spark)
    campaigns = tiers.attach_actions(
        baseline_tiers(customers.labelled, settings), actions
    ).select("customer_id", tiers.SCORE, "segment", "objective", "campaign_action")
    with publish(spark, output_folder(spark, settings, "campaign_list")) as release:
        write_csv(campaigns, release.path("campaigns"), partition_by=["segment"])
    return campaigns


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tier transitions between the cutoff and current snapshots, scoring both with the same model.

    Each snapshot uses its own quartiles. Customers acquired since the cutoff have the source tier ``New``. Percentages
    sum to 100 for each source tier.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    return tiers.count_tier_transitions(
        baseline_tiers(customers.labelled, settings),
        baseline_tiers(customers.current, settings),
    )


def segment_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain an effective-dated history of each customer's tier, treating the four rolling cutoffs as scoring runs.

    All runs use the same model but their own quartiles. Only runs newer than the last stored run are merged.
    """
    clean_lines = clean_history(spark, data_dir, settings)
    store = open_store(spark, settings, "segment_history")
    cutoffs = rolling_cutoffs(clean_lines, settings)
    tables = rolling_tables(clean_lines, cutoffs, settings)
    model = fit_least_squares(
        training_rows(mark_holdout(tables[settings.horizon_months], settings))
    )
    scores = model.score(reduce(DataFrame.union, tables.values())).select(
        col("months_back").cast("string").alias("series"),
        col(tiers.SCORE).alias("value"),
    )
    edges = quantiles(scores, tiers.EDGE_SHARES)
    last_run_time = get_last_run_time(store)
    for months, cutoff in cutoffs.items():
        if last_run_time is None or cutoff > last_run_time:
            run_edges = tiers.validate_edges(
                edges[str(months)], baseline_is_strict(settings)
            )
            record_run(
                store,
                cutoff,
                tiers.assign_tiers(model.score(tables[months]), run_edges),
            )
    return read_tier_intervals(store)


def rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every customer from 1 to 4 on recency, frequency and spend (RFM), without a model.

    Scores are quartiles of the current features, and 4 is always best. ``rfm_code`` concatenates the three digits.
    """
    return tiers.score_rfm(current_features(spark, data_dir, settings))


def rfm_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group customers into four k-means clusters by recency, frequency and spend.

    Unlike tiers, clusters need not be balanced in size. The ``z_`` columns are the standardised log features used for
    clustering. Cluster 1 has the lowest spend, and a large ``distance`` indicates an outlier within its cluster.
    """
    return cluster_customers(current_features(spark, data_dir, settings), settings.seed)
