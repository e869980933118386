"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    row_multiset,
    create_documents_df,
    ascii_lower,
    random_text,
    sliding_windows,
)
from worthcast.execution import create_local_df
from worthcast.llm import decontamination, queries
from worthcast.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_benchmark_spans,
)

BENCHMARK_ITEMS = [
    (10, random_text(1, 30)),
    (9, random_text(1, 14)),
    (9, "Short, item"),
    (2, "short item here"),
    (3, "ÉTÉ"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
    (6, random_text(2, 600)),
    (6, random_text(2, 600)),
]
ROWS = [
    (1, f"{random_text(3, 250)} {random_text(1, 30).upper().replace(' ', '-')}"),
    (2, random_text(1, 12)),
    (3, f"{random_text(4, 38)} SHORT_item"),
    (4, f"{random_text(4, 39)} short item"),
    (5, "short item here, short item; no id"),
    (5, "short item here, short item; no id"),
    (6, "été shortitem short"),
    (None, random_text(2, 600)[1000:]),
    *(
        (100 + offset, f"{random_text(5, 240 + offset)} {random_text(1, 13)}")
        for offset in range(20)
    ),
    *EDGE_CASE_ROWS,
]


def expected_contamination(rows, items) -> Counter:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    expected = Counter()
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in sliding_windows(words, min(13, len(words)) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(matched_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("items", "per_broadcast"),
    [(BENCHMARK_ITEMS, 10**6), (BENCHMARK_ITEMS, 250), ([], 10)],
)
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, items, per_broadcast
):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BROADCAST", per_broadcast)
    marked_df = mark_contamination(
        create_documents_df(spark, ROWS),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert row_multiset(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == expected_contamination(ROWS, items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = create_documents_df(spark, [*ROWS[1:4], (7, None)])
    clean_df = drop_contaminated(
        docs, create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert row_multiset(clean_df) == row_multiset(docs.filter("doc_id <> 3"))


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    rows = [
        (1, "> Keep, SHORT-item! this\n"),
        (2, "short item"),
        (3, " Nothing here."),
        (4, None),
        (5, "A no id."),
    ]
    clean_df = remove_benchmark_spans(
        create_documents_df(spark, rows),
        create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert [row.text for row in clean_df.orderBy("doc_id").collect()] == [
        "> Keep, this\n",
        "",
        " Nothing here.",
        None,
        "A ",
    ]


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    # Synthetic data: two words joined by each character up to U+017F, and by a few rarer ones.
    code_points = [
        *range(0x180),
        0x2003,
        0x2028,
        0x212A,
        0x4E2D,
        0xFFFD,
        0x1F600,
        0x10FFFF,
    ]
    rows = [(code_point, f"Short{chr(code_point)}item") for code_point in code_points]
    benchmark_df = create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    all_rows = [*rows, *rows[:40], (None, None), *EDGE_CASE_ROWS]
    marked_df = mark_contamination(create_documents_df(spark, all_rows), benchmark_df)
    assert row_multiset(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == expected_contamination(all_rows, BENCHMARK_ITEMS)
    expected_rows = [
        (code_point, text if code_point > 0x7F or chr(code_point).isalnum() else "")
        for code_point, text in rows
    ]
    assert row_multiset(
        remove_benchmark_spans(create_documents_df(spark, rows), benchmark_df),
        "doc_id",
        "text",
    ) == Counter(expected_rows)


def test_detects_trailing_overlap_at_segment_boundaries(spark):
    rows = [
        (size, f"{random_text(5, size - 13)} {random_text(1, 13)}")
        for size in (255, 256, 257, 268, 269, 511, 512, 513)
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, rows),
        create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert row_multiset(marked_df, "doc_id", "n_words", "n_hit") == Counter(
        (size, size, 13) for size, _ in rows
    )


def test_tokenizes_once_without_regex_ranges_or_interpreted_lambdas(
    spark, small_dir, capsys
):
    docs = queries.read_documents(spark, small_dir).select("doc_id", "text")
    decontamination._explode_word_positions(docs, 13).explain("formatted")
    plan = capsys.readouterr().out
    (pattern,) = re.findall(r"regexp_extract_all\(translate\(.*?\), (\S+), 0\)", plan)
    assert "-" not in pattern
    assert "lambdafunction" not in plan


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []),
            create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_sample_corpus_matches_sql_reference(spark, medium_dir):
    assert_agrees_with_sql(
        queries.benchmark_overlap(spark, medium_dir), "benchmark_overlap", medium_dir
    )
