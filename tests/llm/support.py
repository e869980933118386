"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from worthcast.execution import create_local_df
from worthcast.llm.queries import sql_statement

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "found",
    "Result",
    "text_hash",
    "node",
    "copies",
    "place",
    "score",
    "kept",
    "n_words",
    "group",
    "a.b",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (
        9005,
        "ÉTÉ été ΟΔΟΣ İi é 日本語 😀 \x00\x1f it's <|endoftext|>12 #|\n\n x\r\n x\r",
    ),
    (9006, random_text(9006, 30_000)),
    (9007, "z" * 50_000),
    *[(9008, random_text(9008, 70))] * 3,
    (9008, random_text(9009, 70)),
    (None, random_text(9008, 70)),
    (None, random_text(9010, 70)),
    (None, None),
    (-(2**63), random_text(9011, 60)),
    (2**63 - 1, random_text(9011, 60)),
]


def to_document_rows(rows) -> list[tuple]:
    """Expand (doc_id, text) or (doc_id, text, lang, source) tuples to the full document schema."""
    return [(*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows]


def create_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns to expose column name collisions."""
    df = create_local_df(spark, to_document_rows(rows), DOCUMENT_SCHEMA).repartition(
        partitions
    )
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting lists to tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def read_table_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_agrees_with_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql_statement(query_name))
    assert row_multiset(result, *expected.columns) == Counter(expected.fetchall())


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts, name: str = "word_bpe_49k.json"
) -> list[tuple[int, ...]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], window_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def reference_clusters(
    rows, shingle_size: int, threshold: str
) -> list[tuple[int, int]]:
    """Return each row's shingle count and the index of its cluster's first row, using all-pairs Jaccard similarity."""
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    cluster_ids = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and Fraction(
            overlap, len(a) + len(b) - overlap
        ) >= Fraction(threshold):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(map(len, shingle_sets), cluster_ids, strict=True))


def reference_repeat_positions(rows, window_size: int) -> list[set[int]]:
    """Return each row's word positions covered by a window that also occurs in a document with a smaller id."""
    windows = [
        sliding_windows(split_words(text), window_size) if doc_id is not None else []
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        for window in doc_windows:
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    return [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
            for offset in range(window_size)
        }
        for (doc_id, _), doc_windows in zip(rows, windows, strict=True)
    ]
