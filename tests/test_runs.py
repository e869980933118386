"""Tests for the end-to-end pipeline, scoring with a saved model and the CLI."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.ledgers import HEADER, build_workbook
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_indexed_pandas,
    make_line,
    quartile_tiers,
    read_csv_folder,
    rmse,
    stopped_before_commit,
    write_part,
)
from worthcast import Settings
from worthcast.cli import main
from worthcast.models.saved import load_forest
from worthcast.models.trees import predict
from worthcast.operators.features import FEATURE_TABLE_COLUMNS, TRAINING_TABLE_COLUMNS
from worthcast.operators.tiers import SUMMARY_MEANS, TIERS
from worthcast.plans import ensembles, ingestion, runs
from worthcast.plans.catalog import discover_jobs
from worthcast.sources.schema import LINE_COLUMNS, LINE_SCHEMA
from worthcast.storage.releases import find_release
from worthcast.storage.sinks import read_published

FAST_SETTINGS = Settings(trees=3, max_depth=3)
FAST_CLI_OPTIONS = ["--trees", "3", "--max-depth", "3"]


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def scored(spark, small_dir, run_dir) -> pd.DataFrame:
    return to_indexed_pandas(
        runs.clv_run(spark, small_dir, Settings(output_dir=str(run_dir)))
    )


@pytest.fixture(scope="module")
def model_dir(scored, run_dir) -> str:
    return str(run_dir / "clv_run")


def _read_report(model_dir: str, name: str) -> pd.DataFrame:
    header, rows = read_csv_folder(Path(model_dir, "v000001", name))
    return pd.DataFrame(rows, columns=header).set_index(header[0])


def _assert_has_training_table(result: pd.DataFrame, data_dir) -> None:
    columns = [*TRAINING_TABLE_COLUMNS[1:], "is_test"]
    assert_same_rows(
        result[columns].itertuples(),
        to_indexed_pandas(run_reference_sql("split_customers", data_dir))[
            columns
        ].itertuples(),
    )


def test_run_scores_training_table_and_assigns_tiers(scored, small_dir):
    _assert_has_training_table(scored, small_dir)
    train_targets = scored["future_clv"][~scored["is_test"]]
    assert (
        scored["predicted_clv"].between(train_targets.min(), train_targets.max()).all()
    )
    assert list(scored["segment"]) == quartile_tiers(scored["predicted_clv"])


def test_written_customer_and_tier_reports_match_result(scored, model_dir):
    report = _read_report(model_dir, "scored_customers").rename(index=int).sort_index()
    pd.testing.assert_frame_equal(
        report.astype(scored.dtypes.drop("is_test")), scored.drop(columns="is_test")
    )
    by_tier = scored.groupby("segment")
    means = by_tier[list(SUMMARY_MEANS)].mean().loc[list(TIERS)]
    pd.testing.assert_frame_equal(
        _read_report(model_dir, "segment_summary").astype(float), means
    )
    assert dict(
        _read_report(model_dir, "segment_distribution")["customers"].astype(int)
    ) == dict(by_tier.size())


def test_model_metrics_are_computed_on_holdout(scored, model_dir, small_dir):
    report = _read_report(model_dir, "model_results").astype(float)
    holdout = scored[scored["is_test"]]
    predicted = holdout["predicted_clv"]
    actual = holdout["future_clv"]
    forest_rmse = rmse(predicted, actual)
    linear_metrics = to_indexed_pandas(
        run_reference_sql("linear_metrics", small_dir), "units"
    ).loc["currency", ["mae", "rmse", "r2"]]
    forest_metrics = [
        (predicted - actual).abs().mean(),
        forest_rmse,
        1 - forest_rmse**2 / actual.var(ddof=0),
    ]
    assert list(report.index) == ["Linear Regression", "Random Forest"]
    assert report.to_numpy() == pytest.approx(
        np.array([linear_metrics, forest_metrics])
    )


def test_run_feature_importance_matches_standalone_job(spark, model_dir, small_dir):
    importances = _read_report(model_dir, "feature_importance")["importance"].astype(
        float
    )
    assert importances.is_monotonic_decreasing
    expected_df = ensembles.feature_importance(spark, small_dir).select(
        "feature", "importance"
    )
    assert_same_rows(importances.items(), expected_df)


def test_saved_forest_is_evaluated_with_its_training_settings(
    spark, scored, model_dir, small_dir
):
    predictions = to_indexed_pandas(
        ensembles.predict_forest(
            spark, small_dir, Settings(model_dir=model_dir, seed=1, trees=1)
        )
    )
    pd.testing.assert_frame_equal(
        predictions[["is_test", "predicted_clv"]], scored[["is_test", "predicted_clv"]]
    )


def test_run_summary_matches_reference_sql(model_dir, small_dir):
    ((clean_line_count, latest_date, cutoff, customer_count, retention),) = (
        _read_report(model_dir, "run_summary").itertuples()
    )
    (bounds_row,), (retention_row,) = (
        run_reference_sql("window_bounds", small_dir).fetchall(),
        run_reference_sql("retention_rate", small_dir).fetchall(),
    )
    assert (pd.Timestamp(latest_date), pd.Timestamp(cutoff), int(clean_line_count)) == (
        *bounds_row[:2],
        bounds_row[3],
    )
    assert (int(customer_count), float(retention)) == (
        retention_row[0],
        pytest.approx(retention_row[2]),
    )


def test_forecast_applies_same_forest_to_current_features(spark, model_dir, small_dir):
    forecast_df = ensembles.score_with_saved_model(spark, small_dir)
    features_df = forecast_df.select(*FEATURE_TABLE_COLUMNS)
    assert_same_rows(
        features_df,
        [
            row[:-1]
            for row in run_reference_sql(
                "current_customer_features", small_dir
            ).fetchall()
        ],
    )
    rescored_df = predict(load_forest(spark, model_dir).model, features_df)
    assert_same_rows(forecast_df.drop("segment"), rescored_df.drop("predicted_log"))
    assert list(to_indexed_pandas(forecast_df)["segment"]) == quartile_tiers(
        to_indexed_pandas(forecast_df)["predicted_clv"]
    )


@pytest.mark.parametrize(
    ("run", "ingest"),
    [
        (runs.clv_run_from_workbooks, ingestion.ingest_workbooks),
        (runs.clv_run_from_csv_exports, ingestion.ingest_csv_exports),
    ],
)
def test_run_from_raw_files_uses_accepted_lines(
    spark, small_dir, tmp_path, run, ingest
):
    write_part(
        tmp_path,
        "invoice_lines",
        ingest(spark, small_dir).select(*LINE_COLUMNS).collect(),
        LINE_SCHEMA,
    )
    _assert_has_training_table(
        to_indexed_pandas(run(spark, small_dir, FAST_SETTINGS)), tmp_path
    )


def test_restarted_command_publishes_one_complete_release(spark, tmp_path):
    rows = [
        make_line(customer_id, f"2023-0{month}-01", price=customer_id * 1.0)
        for customer_id in range(1, 9)
        for month in (1, 6)
    ]
    (tmp_path / "ledger.xlsx").write_bytes(build_workbook([HEADER, *rows]))
    command = [
        "run",
        "--format",
        "xlsx",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        *FAST_CLI_OPTIONS,
    ]
    with stopped_before_commit(after=1):
        main(command, spark)
    assert find_release(spark, str(tmp_path / "out/clv_run")) is None

    assert main(command, spark) == 0
    release = find_release(spark, str(tmp_path / "out/clv_run"))
    assert len(read_csv_folder(release.path("scored_customers"))[1]) == 8
    assert read_csv_folder(release.path("run_summary"))[1][0][0] == "16"


def test_cli_scores_corrected_history(spark, model_dir, small_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    assert (
        main(
            ["job", "apply_invoice_corrections", "--input", small_dir, *output_args],
            spark,
        )
        == 0
    )
    history_args = ["--format", "stored", "--input", str(tmp_path / "history")]
    assert (
        main(["score", "--model-dir", model_dir, *history_args, *output_args], spark)
        == 0
    )

    corrected_df = read_published(
        spark, str(tmp_path / "results/apply_invoice_corrections")
    )
    write_part(
        tmp_path,
        "invoice_lines",
        corrected_df.select(*LINE_COLUMNS).collect(),
        LINE_SCHEMA,
    )
    features_df = read_published(spark, str(tmp_path / "forecast")).select(
        *FEATURE_TABLE_COLUMNS
    )
    assert_same_rows(
        features_df,
        [
            row[:-1]
            for row in run_reference_sql(
                "current_customer_features", tmp_path
            ).fetchall()
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["run", "--test-share", "1.5"],
            "test_share must lie strictly between 0 and 1",
        ),
        (["run", "--horizon-months", "600"], "found no training customers"),
        (["run", "--format", "stored"], "there is no complete table"),
        (["run", "--input", "nowhere"], "Path does not exist"),
        (
            ["score", "--model-dir", "nowhere"],
            "there is no complete forest model in nowhere",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, small_dir, tmp_path, capsys, arguments, message
):
    command, *invalid_args = arguments
    path_args = [
        "--input",
        f"{small_dir}/invoice_lines.parquet",
        "--output",
        str(tmp_path),
    ]
    assert main([command, *path_args, *invalid_args], spark) == 1
    assert message in capsys.readouterr().err


def test_superseded_results_are_listed_but_not_deleted(
    spark, small_dir, tmp_path, capsys
):
    for _ in range(2):
        main(
            ["job", "retention_rate", "--input", small_dir, "--output", str(tmp_path)],
            spark,
        )
    capsys.readouterr()
    results_dir = tmp_path / "results/retention_rate"
    assert main(["superseded", str(results_dir)], spark) == 0
    assert capsys.readouterr().out.splitlines() == [str(results_dir / "v000001")]
    assert (results_dir / "v000001").is_dir()


def test_score_command_requires_model_dir(capsys):
    with pytest.raises(SystemExit):
        main(["score", "--input", "lines", "--output", "out"])
    assert "required: --model-dir" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
