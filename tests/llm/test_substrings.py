"""Test substring deduplication against a reference implementation that indexes every word window."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    row_multiset,
    create_documents_df,
    reference_repeat_positions,
    random_text,
    split_words,
)
from worthcast.llm import blocks, queries, routes, substrings
from worthcast.llm.substrings import remove_repeated_passages


def assert_matches_reference(spark, rows, window_size: int, **options) -> None:
    expected = Counter()
    for (doc_id, text), removed_positions in zip(
        rows, reference_repeat_positions(rows, window_size), strict=True
    ):
        words = split_words(text)
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            remaining_words,
            tuple(sorted(removed_positions)),
        ] += 1
    actual = Counter()
    for row in remove_repeated_passages(
        create_documents_df(spark, rows), window_size, **options
    ).collect():
        positions = tuple(
            position
            for span in row.removed
            for position in range(span.start, span.stop)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            positions,
        ] += 1
    assert actual == expected


def test_passages_near_window_size_and_edge_cases_match_reference(spark):
    rows = [
        (
            2,
            f"{random_text(1, 49)} a {random_text(2, 50)} b {random_text(3, 51)} c {random_text(4, 60)} {random_text(4, 60)}",
        )
    ]
    rows += [
        (3, f"{random_text(3, 51)} x {random_text(2, 50)}\n{random_text(1, 49)} y"),
        (1, random_text(3, 51).upper()),
    ]
    # The duplicate passage is removed from document 11, but document 12 is still compared with 11's original text.
    rows += [
        (10, random_text(5, 60)),
        (11, f"{random_text(5, 60)} {random_text(6, 30)}"),
        (12, f"{random_text(5, 60)[200:]} {random_text(6, 30)}"),
    ]
    rows += [
        (100 + index, f"{random_text(100 + index, index)} {random_text(7, 55)}")
        for index in range(40)
    ]
    assert_matches_reference(spark, rows + EDGE_CASE_ROWS, 50)


@pytest.mark.parametrize("words_per_lane", [routes.WORDS_PER_LANE, 800])
@pytest.mark.parametrize("window", [1, 7])
def test_frequent_random_duplicates_across_blocks_match_reference(
    spark, monkeypatch, window, words_per_lane
):
    monkeypatch.setattr(routes, "WORDS_PER_LANE", words_per_lane)
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 900)
    monkeypatch.setattr(blocks, "KEYS_PER_PARTITION", 300)
    rows = [(seed % 50, random_text(seed, seed, vocabulary=3)) for seed in range(70)]
    assert_matches_reference(spark, rows, window, measure_longest=False)


def test_longest_repeat_doubles_window_until_no_duplicates_remain(spark):
    rows = [
        (0, random_text(1, 40)),
        *((size, random_text(1, size)) for size in (3, 4, 7, 8, 31, 32)),
    ]
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows), 4)
    assert dict(deduplicated_df.select("doc_id", "longest_repeat").collect()) == {
        0: 0,
        3: 0,
        4: 4,
        7: 4,
        8: 8,
        31: 16,
        32: 32,
    }


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b\n"),
        (2, "\tx  y\na \n b  z\n"),
        (3, "é a b "),
        (4, "a b"),
        (5, None),
        (6, " "),
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), 2, measure_longest=False
    )
    expected = [
        (1, " a b\n"),
        (2, "\tx  y\nz\n"),
        (3, "é "),
        (4, ""),
        (5, None),
        (6, " "),
    ]
    assert row_multiset(deduplicated_df, "doc_id", "text", "found") == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, small_dir):
    assert_agrees_with_sql(
        queries.repeated_passages(spark, small_dir), "repeated_passages", small_dir
    )
