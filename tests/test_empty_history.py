"""Tests that empty input yields empty reports, or a clear error for jobs that need a model."""

import pytest

from tests.awkward_shop import CORRECTIONS_SCHEMA
from tests.support import write_part
from worthcast.errors import NotEnoughCustomersError
from worthcast.plans.catalog import discover_jobs
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.sources.workbooks import WORKBOOK_SCHEMA

EXPECTED_ROWS_ON_EMPTY = {
    "input_profile": [(0, 0, 0, 0, None)] * 8,
    "cleaning_funnel": [(0, 0, 0)] * 4,
    "window_bounds": [(None, None, None, 0, 0, 0, 0)],
    "feature_statistics": [(0, 0, *[None] * 6)] * 7,
    "feature_correlations": [(None, None)] * 15,
    "metric_confidence_intervals": [(0, None, None, None)] * 3,
    "retention_rate": [(0, 0, None, None)],
    "retention_by_horizon": [(None, 0, 0, None, None)] * 12,
}
JOBS_REQUIRING_CUSTOMERS = """
    approx_quantile_segments boosted_clv_model campaign_list churn_prediction clv_run clv_run_from_csv_exports
    clv_run_from_workbooks compare_models decile_lift expected_customer_value explain_forest_scores feature_importance
    fit_linear forecast_accuracy linear_metrics permutation_importance predict_forest predict_linear quantile_segments
    score_with_saved_model segment_distribution segment_history segment_migration segment_summary segment_top_products
    retrain_and_promote stream_customer_scores tier_holdout_check tune_forest
""".split()

pytestmark = pytest.mark.parametrize("shop", ["empty_dir"])


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    schemas = {
        "invoice_lines": LINE_SCHEMA,
        "invoice_feed": FEED_SCHEMA,
        "invoice_corrections": CORRECTIONS_SCHEMA,
        "workbooks": WORKBOOK_SCHEMA,
        "export_lines": "file_name string, line_no int, raw_text string",
    }
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in schemas.items():
        write_part(data_dir, table, [], schema)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS_ON_EMPTY)
def test_fixed_size_reports_return_zero_counts_and_null_metrics(
    started_jobs, shop, name
):
    _, rows = started_jobs[shop, name].result()
    num_columns = len(EXPECTED_ROWS_ON_EMPTY[name][0])
    assert [row[-num_columns:] for row in rows] == EXPECTED_ROWS_ON_EMPTY[name]


@pytest.mark.parametrize("name", JOBS_REQUIRING_CUSTOMERS)
def test_model_jobs_raise_not_enough_customers(started_jobs, shop, name):
    with pytest.raises(NotEnoughCustomersError, match="no training customers"):
        started_jobs[shop, name].result()


@pytest.mark.parametrize(
    "name",
    sorted(
        discover_jobs().keys() - EXPECTED_ROWS_ON_EMPTY - set(JOBS_REQUIRING_CUSTOMERS)
    ),
)
def test_other_jobs_return_no_rows(started_jobs, shop, name):
    _, rows = started_jobs[shop, name].result()
    assert rows == []
