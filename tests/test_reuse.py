"""Tests that jobs produce the same results from persisted upstream outputs, without the source data directory."""

from dataclasses import replace

import pytest

from tests.support import assert_matches_sql, assert_same_rows, make_line, write_part
from worthcast import Settings
from worthcast.errors import NotPublishedError, SettingsError
from worthcast.plans import (
    baseline,
    customers,
    ingestion,
    preparation,
    sales,
    segmentation,
)
from worthcast.sources.schema import LINE_SCHEMA

MISSING_DATA_DIR = "no such folder"


@pytest.fixture(scope="module")
def from_stored_customers(spark, awkward_dir, tmp_path_factory) -> Settings:
    output_dir = tmp_path_factory.mktemp("customers")
    customers.training_table(spark, awkward_dir, Settings(output_dir=str(output_dir)))
    return Settings(customers_dir=str(output_dir / "training_table"))


@pytest.mark.parametrize(
    "job", [baseline.linear_metrics, segmentation.segment_migration]
)
def test_model_jobs_can_read_stored_customer_tables(
    spark, awkward_dir, from_stored_customers, job
):
    assert_matches_sql(
        job(spark, MISSING_DATA_DIR, from_stored_customers), job.__name__, awkward_dir
    )


def test_rejects_customer_tables_built_with_different_horizon(
    spark, from_stored_customers
):
    with pytest.raises(SettingsError, match="built with other settings"):
        baseline.fit_linear(
            spark, MISSING_DATA_DIR, replace(from_stored_customers, horizon_months=6)
        )


def test_jobs_can_read_stored_clean_lines(spark, awkward_dir, settings):
    preparation.clean_transactions(spark, awkward_dir, settings)
    lines_dir = f"{settings.output_dir}/clean_lines"
    assert_matches_sql(
        sales.invoice_totals(spark, MISSING_DATA_DIR, Settings(lines_dir=lines_dir)),
        "invoice_totals",
        awkward_dir,
    )
    with pytest.raises(NotPublishedError, match="no training table"):
        baseline.fit_linear(spark, MISSING_DATA_DIR, Settings(customers_dir=lines_dir))


def test_jobs_can_read_landed_files(spark, small_dir, settings):
    landed_df = ingestion.ingest_workbooks(spark, small_dir, settings)
    profile_df = preparation.input_profile(
        spark,
        MISSING_DATA_DIR,
        Settings(lines_dir=f"{settings.output_dir}/landed_workbooks"),
    )
    assert profile_df.first()["row_count"] == landed_df.count()


def test_stored_cutoff_is_reused_only_if_input_and_settings_are_unchanged(
    spark, settings, tmp_path
):
    def verify_backfill_and_get_files(settings: Settings) -> set[str]:
        rolling_df = customers.rolling_training_tables(spark, str(tmp_path), settings)
        expected_df = customers.training_table(spark, str(tmp_path), settings)
        assert_same_rows(
            rolling_df.filter("months_back = 3").select(expected_df.columns),
            expected_df,
        )
        return set(rolling_df.inputFiles())

    write_part(
        tmp_path,
        "invoice_lines",
        [make_line(), make_line(), make_line(when="2023-09-01")],
        LINE_SCHEMA,
    )
    initial_files = verify_backfill_and_get_files(settings)
    assert verify_backfill_and_get_files(settings) == initial_files
    write_part(tmp_path, "invoice_lines", [make_line(2)], LINE_SCHEMA, part=1)
    assert (
        initial_files
        != verify_backfill_and_get_files(settings)
        != verify_backfill_and_get_files(replace(settings, aov_basis="order"))
    )
