"""Reject documents whose text statistics are outliers for their language and source.

Fixed thresholds cannot suit every language and site. Instead, each group gets a robust estimate of the location and
covariance of its statistics, which resists skew from low-quality documents. Each document is scored by its Mahalanobis
distance under that estimate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    log,
    min_by,
    octet_length,
    posexplode,
    to_json,
    when,
    xxhash64,
)

from worthcast.errors import SettingsError
from worthcast.llm.dataflow import (
    broadcast_if_measured_small,
    aggregate_by_key,
    map_text_batches,
    store,
)
from worthcast.llm.robust import (
    RobustCovarianceEstimator,
    chi_square_quantile,
    estimate_groups,
    with_distances,
)
from worthcast.llm.words import Words, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and for outlier detection among the documents that pass them.

    A document fails the base rules if it has fewer than ``least_words`` words, or more than ``most_repeat_percent``
    percent of its words in repeated n-grams. Groups with at least ``least_group_rows`` passing documents are fitted on
    the fraction ``support`` of them. ``coverage`` is the fraction of a normally distributed group that would be kept.
    ``floors`` are the minimum standard deviations for the features of ``statistic_vector``, so that an occasional
    symbol or duplicate line does not make a document an outlier.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    group_by: Sequence[str] = ("lang", "source")
    least_group_rows: int = 30
    support: float = 0.75
    coverage: float = 0.9999
    floors: Sequence[float] = (0.5, 0.05, 0.05, 0.15, 0.12)

    def __post_init__(self):
        if (
            self.least_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.coverage < 1
        ):
            raise SettingsError(
                "least_words must be positive, support in [0.5, 1) and coverage in (0, 1)"
            )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add five counts computed over each full text, all 0 for null or empty text. Words are split on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    """
    return map_text_batches(
        documents,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )


def statistic_vector() -> Column:
    """Transform the counts into approximately normal features: logs of sizes and square roots of per-word rates.

    Duplicate lines are counted per twenty words, roughly the length of a line.
    """
    n_words = col("n_words")
    rates = [
        col("n_symbols") / n_words,
        20 * col("n_dup_lines") / n_words,
        col("n_repeat_words") / n_words,
    ]
    return array(log(n_words), log(col("word_chars") / n_words), *map(F.sqrt, rates))


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    Rows that fail the base rules, including null and empty texts, are not kept, have a null distance and are excluded
    from the estimates. A null language or source forms its own group. A group too small to fit falls back to its
    language, then to the whole corpus; if that is also too small, its rows are kept with a null distance.
    Duplicate rows are each counted and get identical results, ids may be null, and other columns are not read.
    """
    group_keys = array(*(col(name).cast("string") for name in rules.group_by))
    n_words = col("n_words")
    groups = array(
        *(
            to_json(F.slice(group_keys, 1, depth))
            for depth in range(len(rules.group_by), -1, -1)
        )
    )
    texts = documents.select(
        "doc_id",
        "text",
        groups.alias("groups"),
        xxhash64("doc_id", "text").alias("draw"),
    )
    base_failed = (n_words < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    stats = text_statistics(texts).drop("text")
    features = store(
        stats.withColumns(
            {
                "base_failed": base_failed,
                "vector": when(~base_failed, statistic_vector()),
            }
        )
    )

    valid_rows = features.filter("NOT base_failed")
    estimator = RobustCovarianceEstimator(rules.floors, rules.support)
    group_mapping = _select_fallback_groups(valid_rows, rules.least_group_rows)
    members = valid_rows.select(
        explode("groups").alias("group"), "draw", "vector"
    ).join(group_mapping, "group", "semi")
    estimates = estimate_groups(store(members), estimator)
    scored = with_distances(
        features.join(group_mapping, "groups", "left"), estimates, estimator
    )
    is_inlier = col("distance") <= sqrt(
        chi_square_quantile(rules.coverage, len(rules.floors))
    )
    is_kept = (~col("base_failed") & coalesce(is_inlier, lit(True))).alias("kept")
    return scored.select("doc_id", *_COUNT_COLUMNS, "base_failed", is_kept, "distance")


def _select_fallback_groups(df: DataFrame, min_rows: int) -> DataFrame:
    """For each ``groups`` hierarchy (finest to coarsest), select the first ``group`` with at least ``min_rows``."""
    levels = (
        df.groupBy("groups")
        .count()
        .select("*", posexplode("groups").alias("width", "group"))
    )
    eligible_groups = aggregate_by_key(
        levels, "group", F.sum("count").alias("size")
    ).filter(col("size") >= min_rows)
    group_mapping = store(
        levels.join(eligible_groups, "group")
        .groupBy("groups")
        .agg(min_by("group", "width").alias("group"))
    )
    return broadcast_if_measured_small(
        group_mapping, 128 + 2 * octet_length(array_join("groups", ""))
    )


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    continuation_bytes, symbols, duplicate_lines = np.zeros((3, len(texts)), np.int64)
    for index, text in enumerate(words.texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        continuation_bytes[index] = len(text) - len(
            text.translate(None, _UTF8_CONTINUATIONS)
        )
        symbols[index] = len(text) - len(text.translate(None, SYMBOLS))
        duplicate_lines[index] = len(lines) - len(set(lines))

    starts = words.window_starts(REPEAT_WINDOW)
    repeated_starts = starts[
        words.own_counts(starts, window_hashes(words.hashes(), REPEAT_WINDOW)[starts])
        > 1
    ]
    in_repeated_ngram = np.zeros(len(words.owners), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    repeat_words = np.bincount(words.owners[in_repeated_ngram], minlength=len(texts))
    return [
        words.counts,
        word_bytes - continuation_bytes,
        symbols,
        duplicate_lines,
        repeat_words,
    ]
