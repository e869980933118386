"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    ascii_lower,
    random_text,
    read_table_rows,
    sliding_windows,
    split_words,
)
from tests.support import assert_same_rows
from worthcast.llm import blocks, queries, routes
from worthcast.llm.language_model import (
    count_ngrams,
    score_leave_one_out,
    score_documents,
)


def ngram_counts(texts, order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty tuple maps to the total word count."""
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    counts = Counter(
        ngram
        for words in tokenized
        for n in range(1, order + 1)
        for ngram in sliding_windows(words, n)
    )
    counts[()] = sum(map(len, tokenized))
    return counts


def reference_score(
    doc_id, text, counts: Counter, order: int, leave_out: bool
) -> tuple:
    held_out_counts = ngram_counts([text] * leave_out, order)

    def score_ngram(ngram: tuple) -> tuple[float, int]:
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1), 0
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            ), len(ngram)
        backoff_score, matched_order = score_ngram(ngram[1:])
        return 0.4 * backoff_score, matched_order

    words = split_words(ascii_lower(text))
    scores = [
        score_ngram(tuple(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    ]
    log10_score = math.fsum(math.log10(value) for value, _ in scores)
    n_backed_off = sum(
        matched_order < min(position + 1, order)
        for position, (_, matched_order) in enumerate(scores)
    )
    n_unseen = sum(not matched_order for _, matched_order in scores)
    return (
        doc_id,
        len(words),
        n_backed_off,
        n_unseen,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def assert_leave_one_out_scores(result, rows, order: int) -> None:
    counts = ngram_counts([text for _, text in rows], order)
    assert_same_rows(
        result, [reference_score(*row, counts, order, leave_out=True) for row in rows]
    )


@pytest.mark.parametrize("words_per_lane", [routes.WORDS_PER_LANE, 9000])
def test_handles_edge_cases_and_key_skew_across_blocks_and_partitions(
    spark, monkeypatch, words_per_lane
):
    monkeypatch.setattr(routes, "WORDS_PER_LANE", words_per_lane)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(blocks, "KEYS_PER_PARTITION", 3000)
    rows = [
        (seed, random_text(seed, seed, vocabulary=12).replace("w1 ", "The the "))
        for seed in range(80)
    ] + EDGE_CASE_ROWS
    assert_leave_one_out_scores(
        score_leave_one_out(create_documents_df(spark, rows), order=4), rows, 4
    )


def test_sample_corpus_scores_match_reference(spark, small_dir):
    assert_leave_one_out_scores(
        queries.backoff_scores(spark, small_dir), read_table_rows(small_dir), 3
    )


@pytest.mark.parametrize("words_per_lane", [routes.WORDS_PER_LANE, 4])
def test_scores_with_separate_training_corpus_match_hand_computed_values(
    spark, monkeypatch, words_per_lane
):
    monkeypatch.setattr(routes, "WORDS_PER_LANE", words_per_lane)
    counts = count_ngrams(
        create_documents_df(spark, [(1, "a b c"), (2, "A b d"), (3, "b c"), (4, None)])
    )
    scored_df = score_documents(
        create_documents_df(
            spark, [(1, "a b c"), (2, "d b c"), (3, "a b new"), (4, "")]
        ),
        counts,
    )
    assert {
        row.doc_id: 10**row.log10_score for row in scored_df.collect()
    } == pytest.approx(
        {
            1: 2 / 8 * 1 * 1 / 2,
            2: 1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3),
            3: 2 / 8 * 1 * (0.4**3 / 8),
            4: 1,
        }
    )


def test_handles_empty_input_and_empty_training_corpus(spark):
    empty_df = create_documents_df(spark, [])
    assert score_leave_one_out(empty_df).collect() == []
    scored_row = score_documents(
        create_documents_df(spark, [(1, "a")]), count_ngrams(empty_df, order=1)
    ).first()
    assert (scored_row.n_unseen, scored_row.perplexity) == (1, pytest.approx(2.5))
