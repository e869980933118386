"""End-to-end CLV pipeline from raw lines to tiered customers, and batch scoring with the saved random forest."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expm1, lit

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import materialize, run_concurrently
from worthcast.functions.dates import timestamp_ntz_literal
from worthcast.functions.money import percent
from worthcast.models.evaluation import compare_errors
from worthcast.models.holdout import holdout_rows, training_rows
from worthcast.models.linear import fit_least_squares
from worthcast.models.saved import add_forest, load_forest
from worthcast.models.trees import fit_forest, rank_features, score_customers
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.features import (
    FEATURE_TABLE_COLUMNS,
    TRAINING_TABLE_COLUMNS,
    customer_tables,
)
from worthcast.operators.tiers import (
    SCORE,
    assign_tiers,
    count_tiers,
    summarize_tiers,
    tier_customers,
    tier_edges,
)
from worthcast.plans import reports
from worthcast.plans.common import output_folder
from worthcast.plans.ingestion import ingest_csv_exports, ingest_workbooks
from worthcast.plans.inputs import Customers, build_customers, history_customers
from worthcast.storage.releases import Release, publish
from worthcast.storage.sinks import publish_table

log = logging.getLogger(__name__)


def clv_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on ingested lines, producing scored and tiered customers, reports and a saved model.

    Returns the training table with ``is_test``, the random forest's ``predicted_clv`` and ``segment``. See
    ``run_on_lines`` for the published outputs.
    """
    return _run(history_customers(spark, data_dir, settings), settings)


def clv_run_from_workbooks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on xlsx ledgers, ingesting them first so that each file is parsed only once.

    Quarantined files and rows do not affect the result. Duplicate workbooks are double-counted; use
    ``workbook_audit`` to detect them.
    """
    return run_on_lines(ingest_workbooks(spark, data_dir, settings), settings)


def clv_run_from_csv_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on CSV exports, ingesting them first so that unparseable lines are quarantined."""
    return run_on_lines(ingest_csv_exports(spark, data_dir, settings), settings)


def run_on_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean the lines, build features, train and compare both models, then score and tier all pre-cutoff customers.

    All outputs use the same random forest and are published as one release under ``clv_run``. Training customers are
    scored too, so tier separation is optimistic; ``is_test`` flags the out-of-sample scores. Use ``forecast_lines`` to
    forecast the next horizon.
    """
    return _run(
        build_customers(clean_lines(lines, settings.cancellation_prefix), settings),
        settings,
    )


def _run(customers: Customers, settings: Settings) -> DataFrame:
    spark, customers = customers.labelled.sparkSession, customers.with_holdout(settings)
    forest = fit_forest(training_rows(customers.labelled), settings)
    with publish(spark, output_folder(spark, settings, "clv_run")) as release:
        tiered, *_ = run_concurrently(
            spark,
            [
                lambda: _score_and_report(
                    release, forest, customers.labelled, settings
                ),
                lambda: add_forest(release, forest, settings, customers.cutoff),
                lambda: reports.write_run_summary(release, _summarize_run(customers)),
            ],
        )
    log.info(
        "Published %s from %d clean lines up to %s",
        release.path(""),
        customers.line_count,
        customers.latest,
    )
    return tiered.select(*TRAINING_TABLE_COLUMNS, "is_test", SCORE, "segment")


def _score_and_report(
    release: Release, forest: PipelineModel, customers: DataFrame, settings: Settings
) -> DataFrame:
    spark = customers.sparkSession
    scored = materialize(score_customers(forest, customers))
    edges = tier_edges(scored, strict=bool(settings.strict_tiers))
    tiered = assign_tiers(scored, edges)
    run_concurrently(
        spark,
        [
            lambda: reports.write_model_results(
                release, compare_with_baseline(customers, holdout_rows(scored))
            ),
            lambda: reports.write_scored_customers(release, tiered),
            lambda: reports.write_feature_importance(
                release, rank_features(spark, forest)
            ),
            lambda: reports.write_segment_summary(release, summarize_tiers(tiered)),
            lambda: reports.write_segment_distribution(
                release, count_tiers(tiered, edges)
            ),
        ],
    )
    return tiered


def _summarize_run(customers: Customers) -> DataFrame:
    return customers.labelled.agg(
        lit(customers.line_count).alias("clean_lines"),
        timestamp_ntz_literal(customers.latest).alias("latest_date"),
        timestamp_ntz_literal(customers.cutoff).alias("cutoff_date"),
        count("*").alias("customers"),
        percent(count_if(col("future_clv") > 0), count("*")).alias("retention_pct"),
    )


def compare_with_baseline(
    customers: DataFrame, forest_predictions: DataFrame
) -> DataFrame:
    """Compare the currency-scale errors of ``forest_predictions`` and a linear baseline trained on ``customers``."""
    actual = col("future_clv")
    models = {
        "Linear Regression": (
            actual,
            expm1(fit_least_squares(training_rows(customers)).prediction()),
        ),
        "Random Forest": (actual, col(SCORE)),
    }
    return compare_errors(forest_predictions, "model", models)


def forecast_lines(
    lines: DataFrame, model_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each customer's CLV over the next horizon from their full history, using the model in ``model_dir``.

    No model is trained. The tiered customers are published under ``forecast`` and returned.
    """
    spark = lines.sparkSession
    forest, settings, _ = load_forest(spark, model_dir, settings)
    features = customer_tables(
        clean_lines(lines, settings.cancellation_prefix), aov_basis=settings.aov_basis
    ).current
    tiered = tier_customers(
        materialize(score_customers(forest, features)),
        strict=bool(settings.strict_tiers),
    )
    forecast = tiered.select(*FEATURE_TABLE_COLUMNS, SCORE, "segment")
    return publish_table(forecast, output_folder(spark, settings, "forecast"))
