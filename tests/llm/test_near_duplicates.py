"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from math import comb

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    row_multiset,
    create_documents_df,
    replace_random_words,
    reference_clusters,
    random_text,
)
from worthcast.errors import SettingsError
from worthcast.llm import near_duplicates, queries
from worthcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def expected_duplicate_flags(rows, shingle_size: int, threshold: str) -> Counter:
    shingle_counts, cluster_ids = zip(
        *reference_clusters(rows, shingle_size, threshold), strict=True
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    members = sorted(
        (doc_id, cluster_id)
        for doc_id, cluster_id in zip(doc_ids, cluster_ids, strict=True)
        if doc_id is not None
    )
    min_id_by_cluster = {cluster_id: doc_id for doc_id, cluster_id in reversed(members)}
    return Counter(
        (
            doc_id,
            n_shingles,
            min_id_by_cluster.get(cluster_id),
            doc_id == min_id_by_cluster.get(cluster_id),
        )
        for doc_id, n_shingles, cluster_id in zip(
            doc_ids, shingle_counts, cluster_ids, strict=True
        )
    )


def test_clusters_match_all_pairs_reference_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    texts = [
        # Variants of one text near the similarity threshold, plus pairs similar to each other but not to the original.
        *(
            replace_random_words(random_text(1, 150), seed, seed % 7)
            for seed in range(90)
        ),
        *(
            replace_random_words(
                replace_random_words(random_text(1, 150), 200 + seed // 2, 6),
                300 + seed,
                1,
            )
            for seed in range(20)
        ),
        # A transitive chain whose first and last texts share no shingles.
        *(numbered_words(1000 + 7 * step, 1100 + 7 * step) for step in range(20)),
        # Jaccard similarity of exactly 17/20 (at the threshold) and 16/19 (just below it).
        *(
            numbered_words(0, 22),
            numbered_words(0, 19),
            numbered_words(100, 121),
            numbered_words(100, 118),
        ),
        *("Two Words", "two\twords ", "two", "two words two", "Été", "été"),
    ]
    rows = [
        *((37 * index % 1009, text) for index, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(3, 0.85)
    )
    expected = expected_duplicate_flags(rows, 3, "0.85")
    assert (
        row_multiset(marked_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 30 < sum(is_kept for *_, is_kept in expected) < 80


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (5, replace_random_words(text, 1, 1)),
        (7, replace_random_words(text, 2, 2)),
        (None, text),
    ]
    rows += [
        (3, replace_random_words(text, 3, 30)),
        (None, other_text),
        (None, other_text),
        (8, None),
        (8, None),
        (9, " "),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "copies") == Counter(
        (doc_id, "mine") for doc_id in (5, 3, None, 8, 8, 9)
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_match_threshold_is_highest_within_false_negative_bound(threshold):
    def probability_of_fewer(matches: int) -> float:
        return sum(
            comb(128, hits) * threshold**hits * (1 - threshold) ** (128 - hits)
            for hits in range(matches)
        )

    min_matches = SimilarityConfig(threshold=threshold).matches
    assert (
        probability_of_fewer(min_matches)
        <= 1e-9
        < probability_of_fewer(min_matches + 1)
    )


def test_rejects_signatures_too_short_for_false_negative_bound():
    with pytest.raises(SettingsError, match="too few coordinates"):
        SimilarityConfig(coordinates=8)


def test_sample_corpus_matches_sql_reference(spark, medium_dir):
    assert_agrees_with_sql(
        queries.near_duplicate_classes(spark, medium_dir),
        "near_duplicate_classes",
        medium_dir,
    )
