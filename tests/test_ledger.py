"""Tests for ledger consolidation and champion/challenger promotion of a retrained random forest."""

from dataclasses import replace

import numpy as np
import pytest

from tests.awkward_shop import CORRECTIONS_SCHEMA
from tests.ledgers import HEADER, build_workbook
from tests.support import (
    assert_same_rows,
    parse_datetime,
    to_indexed_pandas,
    make_line,
    read_csv_folder,
    rmse,
    stopped_before_commit,
    write_part,
)
from worthcast.models.saved import load_forest
from worthcast.plans.inputs import read_output_lines
from worthcast.plans.promotion import retrain_and_promote
from worthcast.plans.upkeep import consolidate_ledger
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.sources.workbooks import WORKBOOK_SCHEMA
from worthcast.storage.releases import require_release

SENT_AT = parse_datetime("2023-06-01")


def test_ledger_contains_each_source_line_once_with_status(spark, settings, tmp_path):
    original = make_line(invoice="1")
    null_invoice = make_line(invoice=None)
    corrected = make_line(2, None, "1", quantity=3, country=None)
    workbook = build_workbook([HEADER, original])
    line_item = ("A", None, 3, 1.0)
    corrections = [
        (5, "1", SENT_AT, True, *[None] * 4),
        *[(6, "1", SENT_AT, False, None, 2, None, [line_item, None])] * 2,
    ]
    exports = [
        ("a.csv", 1, "1,A,,1,2023-01-10 00:00:00,1,1,Ixandria"),
        ("a.csv", 2, "not a record"),
    ]
    write_part(
        tmp_path, "invoice_lines", [original, null_invoice, null_invoice], LINE_SCHEMA
    )
    write_part(
        tmp_path,
        "invoice_feed",
        [(1, SENT_AT, *original), (2, SENT_AT, *null_invoice)] * 2,
        FEED_SCHEMA,
    )
    write_part(tmp_path, "invoice_corrections", corrections, CORRECTIONS_SCHEMA)
    write_part(
        tmp_path, "workbooks", [(8, "b", workbook), (9, "c", b"")], WORKBOOK_SCHEMA
    )
    write_part(
        tmp_path,
        "export_lines",
        exports,
        "file_name string, line_no int, raw_text string",
    )
    with stopped_before_commit(after=2):
        consolidate_ledger(spark, str(tmp_path), settings)
    write_part(tmp_path, "workbooks", [(7, "a", workbook)], WORKBOOK_SCHEMA, part=1)

    expected = [
        ("history", None, *original, "superseded"),
        *[("history", None, *null_invoice, "current")] * 2,
        ("feed", "1", *original, "superseded"),
        ("feed", "2", *null_invoice, "current"),
        ("correction", "6", *corrected, "current"),
        ("workbook", "7", *original, "current"),
        ("workbook", "8", *original, "resent"),
        ("export", "a.csv", *original, "current"),
    ]
    assert_same_rows(consolidate_ledger(spark, str(tmp_path), settings), expected)
    ledger_dir = f"{settings.output_dir}/ledger"
    assert_same_rows(
        read_output_lines(spark, ledger_dir),
        [row[2:-1] for row in expected if row[-1] == "current"],
    )
    _, counts = read_csv_folder(require_release(spark, ledger_dir).path("line_counts"))
    assert len(counts) == 8 and ["history", "current", "2"] in counts


@pytest.mark.parametrize("habits_change", [True, False])
def test_challenger_is_promoted_only_if_it_outperforms_champion(
    spark, settings, tmp_path, habits_change
):
    history = [
        make_line(customer_id, invoice_date, price=9.0)
        for customer_id in range(30)
        for invoice_date in ("2023-01-01", "2023-06-01")
    ]
    feed_lines = (
        [make_line(customer_id, "2023-10-01", price=99.0) for customer_id in range(31)]
        if habits_change
        else []
    )
    write_part(tmp_path, "invoice_lines", history, LINE_SCHEMA)
    write_part(
        tmp_path,
        "invoice_feed",
        [(index, SENT_AT, *line) for index, line in enumerate(feed_lines)] * 2,
        FEED_SCHEMA,
    )
    settings, champion_dir = (
        replace(settings, trees=3),
        f"{settings.output_dir}/forest_in_service",
    )
    with stopped_before_commit(after=2):
        retrain_and_promote(spark, str(tmp_path), settings)
    assert load_forest(spark, champion_dir).cutoff == parse_datetime("2023-03-01")

    scored = to_indexed_pandas(retrain_and_promote(spark, str(tmp_path), settings))
    assert (len(scored), len(scored.dropna()), set(scored["promoted"])) == (
        30 + habits_change,
        30,
        {habits_change},
    )
    assert scored["predicted_clv"].to_numpy() == pytest.approx(
        99 if habits_change else 9
    )
    assert load_forest(spark, champion_dir).cutoff == parse_datetime(
        "2023-07-01" if habits_change else "2023-03-01"
    )
    holdout = scored.query("is_test == True")
    recorded_rmse = require_release(spark, champion_dir).notes["decision"]["champion"][
        "test_rmse"
    ]
    assert recorded_rmse == pytest.approx(
        rmse(holdout["champion_log"], np.log1p(holdout["future_clv"]))
    )
