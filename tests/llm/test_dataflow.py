"""Test joining operator results back to documents when the results are too large to broadcast."""

import re

import pytest

from tests.llm.support import assert_agrees_with_sql
from worthcast.llm import dataflow, queries


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(dataflow, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("name", ["near_duplicate_classes", "benchmark_overlap"])
def test_text_column_is_not_shuffled_when_report_omits_it(
    spark, small_dir, capsys, name
):
    report = getattr(queries, name)(spark, small_dir)
    report.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert exchange_inputs
    assert [
        columns for columns in exchange_inputs if re.search(r"\btext#", columns)
    ] == []
    assert_agrees_with_sql(report, name, small_dir)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_passage_removal_shuffles_text_column_once(spark, small_dir, capsys):
    report = queries.repeated_passages(spark, small_dir)
    report.explain("formatted")
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btext#", plan)) == 1
    assert_agrees_with_sql(report, "repeated_passages", small_dir)
