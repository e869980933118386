"""Tests for binning scores into tiers and exporting tier summaries and campaign lists."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, read_csv_folder
from worthcast.errors import DuplicateBinEdgesError, InputError
from worthcast.execution import create_local_df
from worthcast.operators import tiers
from worthcast.plans.segmentation import campaign_list, segment_summary


def _create_scored_df(spark, scores):
    schema = "customer_id int, predicted_clv double, frequency int, monetary_value double, recency int"
    return create_local_df(
        spark,
        [(customer_id, score, 1, 2.0, 3) for customer_id, score in enumerate(scores)],
        schema,
    )


def _collect_segments(tiered_df) -> list[str]:
    return [row["segment"] for row in sorted(tiered_df.collect())]


def test_score_on_bin_edge_is_assigned_to_lower_tier(spark):
    tiered_df = tiers.tier_customers(_create_scored_df(spark, [1, 2, 3, 4, 5, None]))
    assert _collect_segments(tiered_df) == ["Low", "Low", "Mid", "High", "VIP", None]


def test_tier_customers_accepts_custom_score_column(spark):
    tiered_df = tiers.tier_customers(
        _create_scored_df(spark, [9, 7, 5, 3]), score="customer_id"
    )
    assert _collect_segments(tiered_df) == list(tiers.TIERS)


def test_tied_scores_share_a_tier_and_empty_tiers_are_reported(spark):
    scored_df = _create_scored_df(spark, [1, 2, 2, 2, 3, 4, 5, 6])
    edges = tiers.tier_edges(scored_df)
    tiered_df = tiers.assign_tiers(scored_df, edges)
    assert sorted(tiers.count_tiers(tiered_df, edges).drop("segment").collect()) == [
        (1, 4, 50.0, 1.0, 2.0),
        (2, 0, 0.0, 2.0, 2.5),
        (3, 2, 25.0, 2.5, 4.25),
        (4, 2, 25.0, 4.25, 6.0),
    ]
    means = dict(
        tiers.summarize_tiers(tiered_df).select("segment", "predicted_clv").collect()
    )
    assert means == {"Low": 1.75, "Mid": None, "High": 3.5, "VIP": 5.5}


def test_duplicate_bin_edges_raise_only_in_strict_mode(spark):
    scored_df = _create_scored_df(spark, [1, 1, 1, 1, 2, 3])
    with pytest.raises(DuplicateBinEdgesError):
        tiers.tier_customers(scored_df)
    assert (
        _collect_segments(tiers.tier_customers(scored_df, strict=False))
        == ["Low"] * 4 + ["VIP"] * 2
    )


def test_standard_actions_cover_every_tier_and_duplicates_are_rejected(spark):
    tiered_df = tiers.tier_customers(_create_scored_df(spark, [1, 2, 3, 4]))
    actions_df = tiers.standard_actions(spark)
    assert tiers.attach_actions(tiered_df, actions_df).dropna().count() == 4
    with pytest.raises(InputError, match="more than one row"):
        tiers.attach_actions(tiered_df, actions_df.union(actions_df.limit(1)))


def test_campaign_list_round_trips_through_csv_partitioned_by_tier(
    spark, awkward_dir, settings
):
    campaigns_df = campaign_list(spark, awkward_dir, settings)
    written_rows = []
    for tier in tiers.TIERS:
        header, rows = read_csv_folder(
            Path(
                settings.output_dir,
                "campaign_list/v000001/campaigns",
                f"segment={tier}",
            )
        )
        assert header == [
            "customer_id",
            "predicted_clv",
            "objective",
            "campaign_action",
        ]
        written_rows += [
            (int(key), float(score), tier, objective or None, action or None)
            for key, score, objective, action in rows
        ]
    assert_same_rows(written_rows, campaigns_df)


def test_segment_summary_is_written_in_tier_order(spark, small_dir, settings):
    summary_df = (
        segment_summary(spark, small_dir, settings)
        .orderBy("segment_rank")
        .drop("segment_rank")
    )
    header, rows = read_csv_folder(
        Path(settings.output_dir, "segment_summary/v000001/segment_summary")
    )
    assert header == summary_df.columns
    assert [(tier, *map(float, means)) for tier, *means in rows] == summary_df.collect()
