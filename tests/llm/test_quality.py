"""Test text statistics against a reference implementation and robust estimators against known distributions."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    random_text,
    read_table_rows,
    sliding_windows,
    split_words,
)
from worthcast.execution import materialize, create_local_df
from worthcast.llm import queries, robust
from worthcast.llm.quality import evaluate_quality
from worthcast.llm.robust import (
    RobustCovarianceEstimator,
    chi_square_quantile,
    estimate_groups,
    with_distances,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 3)
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_and_base_rules_match_reference_on_edge_cases(spark):
    half_repeated = f"{random_text(1, 15)} x {random_text(1, 15)} {random_text(2, 29)}"
    rows = [
        (1, random_text(1, 49)),
        (2, random_text(1, 50)),
        (3, half_repeated),
        (4, half_repeated.rpartition(" ")[0]),
    ]
    rows += [(5, "a a a a\n\n \n \nb\nb \nb\nb"), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    assert row_multiset(quality_df, *COLUMNS) == Counter(
        reference_statistics(*row) for row in rows
    )
    assert set(row_multiset(quality_df, "base_failed", "kept", "distance")) == {
        (True, False, None),
        (False, True, None),
    }


def test_outliers_are_detected_per_language_and_source(spark):
    def make_text(seed: int, stem: str) -> str:
        return random_text(seed, random.Random(seed).randint(80, 400)).replace(
            "w", stem
        )

    rows = [(seed, make_text(seed, "w"), "en", None) for seed in range(60)]
    rows += [(seed, make_text(seed, "w" * 12), None, "en") for seed in range(100, 160)]
    # These outliers make up 20% of the first group, enough to be masked under a non-robust covariance estimate.
    rows += [(seed, make_text(seed, "w" * 12), "en", None) for seed in range(200, 215)]
    rows += [(300, make_text(300, "w" * 11 + "#"), None, "en")]
    # Rare sources fall back to the language-level estimate, and rare languages to the corpus-level estimate.
    rows += [
        (400, make_text(400, "w"), None, "rare"),
        (401, make_text(401, "w" * 12), None, "rare"),
    ]
    rows += [
        (500, make_text(500, "###"), "fr", "rare"),
        (501, make_text(501, "w" * 12), "fr", "rare"),
    ]
    quality_rows = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in quality_rows if not row.kept} == {
        *range(200, 215),
        300,
        400,
        500,
    }


def test_search_finds_minimum_covariance_determinant_subset():
    points = np.random.default_rng(3).standard_t(2, (12, 2))
    estimator = RobustCovarianceEstimator([0.01, 0.01])
    covariances = (
        np.cov(np.array(subset).T, bias=True) + 1e-4 * np.eye(2)
        for subset in combinations(points, 9)
    )
    assert estimator.search(points, np.ones(12)).log_det == pytest.approx(
        min(np.linalg.slogdet(cov)[1] for cov in covariances)
    )


def test_group_split_into_parts_is_estimated_from_all_rows(spark, monkeypatch):
    monkeypatch.setattr(robust, "PART_ROWS", 300)
    rng = np.random.default_rng(5)
    estimator = RobustCovarianceEstimator([0.001, 0.001])
    inliers = rng.multivariate_normal([1, 2], [[4, 1.8], [1.8, 1]], 3600)
    points = np.vstack([inliers, rng.normal([4, -2], 0.1, (400, 2))])
    rows = [("big", index, point.tolist()) for index, point in enumerate(points)] + [
        ("same", 1, [1.0, 1.0])
    ] * 900
    vectors_df = materialize(
        create_local_df(spark, rows, "group string, draw bigint, vector array<double>")
    )
    estimates_df = estimate_groups(vectors_df, estimator)
    large_group, constant_group = estimates_df.orderBy("group").collect()
    assert constant_group.centre == pytest.approx([1, 1])

    distances_df = with_distances(
        vectors_df.filter("group = 'big'"), estimates_df, estimator
    ).orderBy("draw")
    distances = np.array([row.distance for row in distances_df.collect()])
    support = points[np.argsort(distances)[:3000]]
    assert large_group.centre == pytest.approx(support.mean(axis=0), abs=0.02)
    assert large_group.log_det == pytest.approx(
        estimator.search(points, np.ones(4000)).log_det, abs=0.002
    )
    assert distances[:3600].max() < 5 < distances[3600:].min()


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.5, 2, 1.3863), (0.975, 5, 12.8325), (0.9999, 5, 25.7448)],
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_quality_verdicts_match_sample_corpus_labels(spark, large_dir):
    quality_df = queries.quality_verdicts(spark, large_dir)
    assert row_multiset(quality_df, *COLUMNS) == Counter(
        reference_statistics(*row) for row in read_table_rows(large_dir)
    )
    quality_labels = dict(read_table_rows(large_dir, "labels", ["doc_id", "quality"]))
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in quality_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
