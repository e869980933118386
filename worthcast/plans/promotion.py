"""Retrain the random forest on new sales and promote it only if it outperforms the production model."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import materialize
from worthcast.models.holdout import holdout_rows, training_rows
from worthcast.models.saved import add_forest, load_forest, save_forest
from worthcast.models.trees import fit_forest, predict, score_customers
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.features import LABEL
from worthcast.plans.common import output_folder
from worthcast.plans.inputs import build_customers, history_customers, read_raw_history
from worthcast.sources.feed import deduplicate_lines, read_feed
from worthcast.sources.schema import LINE_COLUMNS
from worthcast.storage.releases import find_release, publish
from worthcast.storage.sinks import add_table, read_release_table


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a challenger on the history plus the feed, compare it with the champion and forecast with the winner.

    The champion is the model in ``model_dir`` if set, otherwise one trained on the history alone. Both are evaluated on
    the combined data's holdout set, and the challenger is ``promoted`` only if its log RMSE is lower. Set ``model_dir``
    to ``forest_in_service`` to use the winner in later runs. The backtest columns are null for new customers.
    """
    serving_dir = output_folder(spark, settings, "forest_in_service")
    champion_dir = settings.model_dir
    if champion_dir is None:
        champion_dir = output_folder(spark, settings, "champion")
        history = history_customers(spark, data_dir, settings)
        champion = fit_forest(
            training_rows(history.with_holdout(settings).labelled), settings
        )
        save_forest(spark, champion_dir, champion, settings, history.cutoff)
    feed = deduplicate_lines(read_feed(spark, data_dir)).select(*LINE_COLUMNS)
    return run_champion_challenger(
        read_raw_history(spark, data_dir, settings).unionByName(feed),
        champion_dir,
        serving_dir,
        settings,
    )


def run_champion_challenger(
    lines: DataFrame, champion_dir: str, serving_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a challenger on ``lines`` with the saved champion's settings and publish the result to ``serving_dir``.

    A single release contains the winner as ``forest``, the other model as ``runner_up``, the scored customers, and a
    commit marker with both cutoffs, both RMSEs and the decision. The production model is unchanged until it commits.
    """
    spark = lines.sparkSession
    champion, settings, champion_cutoff = load_forest(spark, champion_dir, settings)
    if find_release(spark, serving_dir) is None:
        save_forest(spark, serving_dir, champion, settings, champion_cutoff)

    customers = build_customers(
        clean_lines(lines, settings.cancellation_prefix), settings
    ).with_holdout(settings)
    challenger = fit_forest(training_rows(customers.labelled), settings)
    backtest = materialize(
        _score_with_both_models(champion, challenger, customers.labelled)
    )
    rmse_exprs = [
        sqrt(avg(F.pow(col(name) - col(LABEL), 2)))
        for name in ("champion_log", "challenger_log")
    ]
    champion_rmse, challenger_rmse = holdout_rows(backtest).agg(*rmse_exprs).first()
    promoted = challenger_rmse < champion_rmse
    winner, runner_up = (challenger, champion) if promoted else (champion, challenger)

    # Materialize before the join, or Spark would optimize away the sort that speeds up scoring.
    forecast = materialize(
        score_customers(winner, customers.current).select(
            "customer_id", "predicted_clv"
        )
    )
    scored = forecast.join(backtest, "customer_id", "left").withColumn(
        "promoted", lit(promoted)
    )
    with publish(spark, serving_dir) as release:
        add_forest(
            release, winner, settings, customers.cutoff if promoted else champion_cutoff
        )
        runner_up.save(release.path("runner_up"))
        add_table(
            release,
            scored.select(*backtest.drop(LABEL).columns, "promoted", "predicted_clv"),
        )
        release.notes["decision"] = {
            "promoted": promoted,
            "champion": _build_evaluation_record(champion_cutoff, champion_rmse),
            "challenger": _build_evaluation_record(customers.cutoff, challenger_rmse),
        }
    return read_release_table(spark, release)


def _score_with_both_models(
    champion: PipelineModel, challenger: PipelineModel, labelled: DataFrame
) -> DataFrame:
    champion_scores = score_customers(champion, labelled).withColumnRenamed(
        "predicted_log", "champion_log"
    )
    combined_scores = predict(challenger, champion_scores).withColumnRenamed(
        "predicted_log", "challenger_log"
    )
    return combined_scores.select(
        "customer_id", "is_test", "future_clv", "champion_log", "challenger_log", LABEL
    )


def _build_evaluation_record(cutoff: datetime | None, test_rmse: float) -> dict:
    return {"cutoff": cutoff and cutoff.isoformat(), "test_rmse": test_rmse}
