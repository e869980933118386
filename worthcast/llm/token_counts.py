"""Exact token statistics from a single histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and the tokens retained at any context limit are then derived from
suffix sums over the histogram, without rescanning the text. The histogram stays small: n distinct lengths require a
corpus of roughly n * n / 2 tokens or more.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, floor, lit, when

from worthcast.llm.dataflow import map_text_batches, store, total
from worthcast.llm.tokenization import Encoder, read_tokenizer

_LENGTHS_PER_RANGE = 4096


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count excluding special tokens. Null and empty texts count as 0."""
    encoder = Encoder(read_tokenizer(tokenizer_path))
    return map_text_batches(
        documents,
        lambda texts: [pc.list_value_length(encoder(texts)).cast(pa.int64())],
        "n_tokens bigint",
    )


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Materialize a histogram with one row per distinct ``n_tokens``.

    Duplicate rows are counted separately, and empty input yields no rows. For each length:

    - ``n_documents``: number of documents of exactly this length.
    - ``documents_from``, ``tokens_from``: number of documents of at least this length, and their total tokens.
    - ``truncated_total``: total tokens if every document is truncated to this length.
    - ``share_up_to``: fraction of documents of at most this length.
    """
    length_counts = token_counts.groupBy("n_tokens").agg(
        count("*").alias("n_documents")
    )
    length_counts = store(
        length_counts.withColumn("range", floor(col("n_tokens") / _LENGTHS_PER_RANGE))
    )
    doc_count = col("n_documents")
    token_count = col("n_documents") * col("n_tokens")

    # Compute suffix sums within each length bucket, then offset them by the totals of all higher buckets.
    bucket_totals = length_counts.groupBy("range").agg(
        F.sum(doc_count).alias("documents"), F.sum(token_count).alias("tokens")
    )
    desc_window = Window.orderBy(desc("range"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = bucket_totals.select(
        "range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_above")
            for name in ("documents", "tokens")
        ),
        *(
            F.sum(name).over(full_window).alias(f"all_{name}")
            for name in ("documents", "tokens")
        ),
    )
    suffix_window = Window.partitionBy("range").orderBy(desc("n_tokens"))
    suffix_sums = length_counts.join(offsets, "range").withColumns(
        {
            "documents_from": col("documents_above")
            + F.sum(doc_count).over(suffix_window),
            "tokens_from": col("tokens_above") + F.sum(token_count).over(suffix_window),
        }
    )
    return store(
        suffix_sums.selectExpr(
            *("n_tokens", "n_documents", "documents_from", "tokens_from"),
            "all_tokens - tokens_from + n_tokens * documents_from AS truncated_total",
            "(all_documents - documents_from + n_documents) / all_documents AS share_up_to",
        )
    )


def corpus_totals(histogram: DataFrame) -> tuple[int, int]:
    """Return the total document and token counts."""
    total_docs, total_tokens = histogram.agg(
        F.max("documents_from"), F.max("tokens_from")
    ).first()
    return total_docs or 0, total_tokens or 0


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> list[int | None]:
    """Return the smallest length whose empirical CDF reaches each probability, or None for each if the corpus is empty."""
    total_docs = total(histogram, "n_documents")
    cumulative_docs = total_docs - col("documents_from") + col("n_documents")
    ranks = [ceil(Fraction(str(p)) * total_docs) for p in probabilities]
    return histogram.agg(
        array(
            *(F.min(when(cumulative_docs >= rank, col("n_tokens"))) for rank in ranks)
        )
    ).first()[0]


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> list[int]:
    """Return the total token count after truncating every document to each context limit."""
    length, (_, total_tokens) = col("n_tokens"), corpus_totals(histogram)
    dropped_exprs = [
        F.max(when(length >= limit, col("tokens_from") - limit * col("documents_from")))
        for limit in limits
    ]
    return [
        total_tokens - (dropped or 0)
        for dropped in histogram.agg(array(*dropped_exprs)).first()[0]
    ]
