"""CSV report writers shared by the full pipeline and the single-report jobs."""

from pyspark.sql import DataFrame

from worthcast.operators.features import TRAINING_TABLE_COLUMNS
from worthcast.operators.tiers import SCORE, SUMMARY_MEANS
from worthcast.storage.releases import Release
from worthcast.storage.sinks import write_csv, write_report


def write_run_summary(release: Release, summary: DataFrame) -> None:
    """Write the single-row summary of a run's input data."""
    write_csv(summary, release.path("run_summary"))


def write_scored_customers(release: Release, tiered: DataFrame) -> None:
    """Write the training table with each customer's score and tier."""
    write_csv(
        tiered.select(*TRAINING_TABLE_COLUMNS, SCORE, "segment"),
        release.path("scored_customers"),
    )


def write_model_results(release: Release, results: DataFrame) -> None:
    """Write each model's test metrics, sorted by model name so that the linear model comes first."""
    write_report(
        results,
        release.path("model_results"),
        ["model", "mae", "rmse", "r2"],
        order="model",
    )


def write_feature_importance(release: Release, ranking: DataFrame) -> None:
    """Write the feature importances in descending order."""
    write_report(
        ranking,
        release.path("feature_importance"),
        ["feature", "importance"],
        order="importance_rank",
    )


def write_segment_summary(release: Release, summary: DataFrame) -> None:
    """Write the mean values for each tier, ordered from Low to VIP."""
    write_report(
        summary,
        release.path("segment_summary"),
        ["segment", *SUMMARY_MEANS],
        order="segment_rank",
    )


def write_segment_distribution(release: Release, counts: DataFrame) -> None:
    """Write the size and score range of each tier, ordered from Low to VIP."""
    columns = ["segment", "customers", "share_pct", "lower_edge", "upper_edge"]
    write_report(
        counts, release.path("segment_distribution"), columns, order="segment_rank"
    )
