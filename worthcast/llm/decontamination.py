"""Detect benchmark contamination in training documents using only built-in Spark functions.

Both sides are tokenised into words: A to Z is lowercased, and every non-alphanumeric ASCII character is a separator.
The hashes of the benchmark's n-grams (windows) are broadcast, so every document position is probed without a shuffle.
The few candidate matches are then verified word for word to rule out hash collisions.
"""

import string
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from worthcast.errors import SettingsError
from worthcast.llm.dataflow import (
    join_document_results,
    broadcast_if_measured_small,
    keyed_texts,
    unique_column_name,
    store,
)

WINDOWS_PER_BROADCAST = 4_000_000

# Java regex tests a named character class in one step, much faster than a list of ranges. Alnum is ASCII only.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]"
_SEGMENT_WORDS = 256


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram overlap settings for flagging a document as contaminated.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A document word
    is a hit if it is part of a matching window. A document is contaminated if it has at least one hit and at least
    ``hit_percent`` percent of its words are hits.
    """

    window: int = 13
    hit_percent: int = 5

    def __post_init__(self):
        if self.window < 1:
            raise SettingsError("a window needs at least one word")

    def applies(self, result: Column) -> Column:
        """Return whether a document is contaminated, given its match result (null if it has no hits)."""
        return result.isNotNull() & (
            100 * size(result.hits).cast("bigint") >= self.hit_percent * result.n_words
        )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` (matched benchmark items, sorted as strings) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Every row is returned, and duplicate rows get identical
    results. Null text on either side has no words. An id shared by several items is listed once; an item with a null
    id produces hits but is not listed. If the benchmark is empty, no document is contaminated.
    """

    def contamination_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(array_size(result.hits), lit(0)).cast("bigint"),
            "item_ids": coalesce(result.item_ids, array()),
            "contaminated": rule.applies(result),
        }

    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    return join_document_results(
        documents.withColumn("n_words", n_words),
        _find_benchmark_hits(documents, benchmark, rule.window),
        contamination_columns,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    flag_col = unique_column_name(documents, "contaminated")
    hits = _find_benchmark_hits(documents, benchmark, rule.window)
    return (
        join_document_results(
            documents, hits, lambda result: {flag_col: rule.applies(result)}
        )
        .filter(~col(flag_col))
        .drop(flag_col)
    )


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``. Every row is returned."""

    def remove_hits(result: Column) -> dict[str, Column]:
        # The first token is whatever precedes the first word; each later token is a word with its trailing separators.
        pattern = lit(f"^{_SEPARATOR_PATTERN}+|{_WORD_PATTERN}{_SEPARATOR_PATTERN}*")
        tokens = regexp_extract_all(concat(lit(" "), col("text")), pattern, 0)
        unmatched_positions = array_except(
            sequence(lit(-1), (result.n_words - 1).cast("int")), result.hits
        )
        # Wrap the tokens in an array so that they are evaluated once instead of once per word.
        clean_tokens = transform(
            array(tokens),
            lambda parts: transform(unmatched_positions, lambda pos: parts[pos + 1]),
        )[0]
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                substr(array_join(clean_tokens, ""), lit(2))
            )
        }

    return join_document_results(
        documents, _find_benchmark_hits(documents, benchmark, window), remove_hits
    )


def _find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``n_words``, the matched word positions (``hits``) and ``item_ids`` for each document with a match."""
    windows = store(_benchmark_windows(benchmark, window))
    positions = _explode_word_positions(keyed_texts(documents), window)
    # Shard a benchmark that is too large for one broadcast. Each shard costs one scan of the documents.
    n_shards = max(1, ceil(windows.count() / WINDOWS_PER_BROADCAST))
    shard_id = pmod(xxhash64("phrase"), lit(n_shards))
    candidates = reduce(
        DataFrame.union,
        (
            _find_candidate_phrases(positions, windows.filter(shard_id == shard))
            for shard in range(n_shards)
        ),
    )

    verified = candidates.join(windows, "phrase")
    spans = collect_set(struct("start", size("phrase").alias("size")))
    hit_positions = flatten(
        transform(
            spans, lambda span: sequence(span.start, span.start + span["size"] - 1)
        )
    )
    document_hits = verified.groupBy("doc_id", "text_hash", "n_words").agg(
        array_distinct(hit_positions).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    row_bytes = (
        64
        + 4 * size("hits")
        + 16 * size("item_ids")
        + octet_length(array_join("item_ids", ""))
    )
    return broadcast_if_measured_small(store(document_hits), row_bytes)


def _explode_word_positions(texts: DataFrame, window: int) -> DataFrame:
    """Explode texts to one row per ``word``, with its position ``start`` and its ``offset`` in a ``segment`` of words.

    Segments overlap so that no window is split, and they keep rows small regardless of text length.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenised = texts.select(
        *key_cols, regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    segment_starts = sequence(lit(0), array_size("words"), lit(_SEGMENT_WORDS))
    exploded = tokenised.select("*", explode(segment_starts).alias("first"))
    segment = F.slice("words", col("first") + 1, _SEGMENT_WORDS + window - 1).alias(
        "segment"
    )
    segments = exploded.select(
        *key_cols, array_size("words").cast("bigint").alias("n_words"), "first", segment
    )
    words = segments.select(
        "*", posexplode(F.slice("segment", 1, _SEGMENT_WORDS)).alias("offset", "word")
    )
    return words.withColumn("start", col("first") + col("offset"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``phrase`` array of words, with the ``item_ids`` that contain it."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    window_starts = _explode_word_positions(items, window).filter(
        col("start") <= greatest(col("n_words") - window, lit(0))
    )
    by_phrase = window_starts.groupBy(
        F.slice("segment", col("offset") + 1, window).alias("phrase")
    )
    return by_phrase.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _find_candidate_phrases(positions: DataFrame, windows: DataFrame) -> DataFrame:
    """Return document phrases whose hash matches a window's. The first word's hash selects the lengths to try."""
    first_words = windows.selectExpr(
        "xxhash64(phrase[0]) AS opening", "size(phrase) AS size"
    ).distinct()
    candidate_starts = positions.join(
        broadcast(first_words), xxhash64("word") == col("opening")
    )
    phrase = F.slice("segment", col("offset") + 1, col("size")).alias("phrase")
    hashes = broadcast(windows.select(xxhash64("phrase").alias("hash")))
    phrases = candidate_starts.select("doc_id", "text_hash", "n_words", "start", phrase)
    return phrases.join(hashes, xxhash64("phrase") == col("hash"), "semi")
