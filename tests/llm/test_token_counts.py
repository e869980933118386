"""Test the token length histogram against aggregates computed directly from document lengths."""

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    read_table_rows,
)
from tests.support import assert_same_rows
from worthcast.execution import create_local_df
from worthcast.llm import queries
from worthcast.llm.token_counts import (
    corpus_totals,
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def reference_histogram(texts) -> list[tuple]:
    lengths = np.array([len(ids) for ids in reference_token_ids(texts)])
    return [
        (n, (lengths == n).sum(), (lengths >= n).sum(), lengths[lengths >= n].sum())
        + (np.minimum(lengths, n).sum(), (lengths <= n).mean())
        for n in np.unique(lengths)
    ]


def test_histogram_matches_reference_on_edge_cases(spark):
    histogram_df = length_histogram(
        count_tokens(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        histogram_df, reference_histogram(text for _, text in EDGE_CASE_ROWS)
    )


def test_histogram_matches_reference_on_sample_corpus(spark, small_dir):
    expected = reference_histogram(text for _, text in read_table_rows(small_dir))
    assert_same_rows(queries.token_length_histogram(spark, small_dir), expected)


def test_totals_quantiles_and_truncation_at_boundary_values(spark):
    lengths = [0, 0, 3, 3, 3, 4095, 4096, 4097, 50_000, 50_000]
    histogram_df = length_histogram(
        create_local_df(spark, [(n,) for n in lengths], "n_tokens bigint")
    )
    assert corpus_totals(histogram_df) == (10, sum(lengths))
    assert length_quantiles(histogram_df, [0, 0.2, 0.21, 0.5, 0.7, 0.71, 1]) == [
        0,
        0,
        3,
        3,
        4096,
        4097,
        50_000,
    ]
    limits = [0, 1, 3, 2048, 4096, 49_999, 50_000, 10**6]
    assert truncated_totals(histogram_df, limits) == [
        sum(min(n, limit) for n in lengths) for limit in limits
    ]


def test_empty_input_returns_empty_histogram_and_zero_totals(spark):
    histogram_df = length_histogram(count_tokens(create_documents_df(spark, [])))
    assert histogram_df.collect() == []
    assert corpus_totals(histogram_df) == (0, 0)
    assert (
        length_quantiles(histogram_df, [0.5]),
        truncated_totals(histogram_df, [8]),
    ) == ([None], [0])
