"""Score documents with Stupid Backoff (Brants et al., 2007) by joining their n-grams to n-gram count tables.

A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context,
times ``backoff`` for each backoff step. An out-of-vocabulary word backs off once more and is given a corpus count of
one. Text is split on ASCII whitespace, with A to Z lowercased; n-grams are identified by 64-bit hashes.

The tables grow with the corpus, so they are never broadcast. There is one hash-partitioned table per order, and the
exploded n-grams are shuffled to the matching partitions as described in ``blocks`` and ``routes``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from worthcast.errors import SettingsError
from worthcast.llm.arrays import (
    HashGroups,
    to_list_array,
    run_start_mask,
    flatten,
    lookup_sorted,
)
from worthcast.llm.blocks import (
    ordered_responses,
    partition_count,
    build_response_rows,
    store_blocks,
    deserialize_rows,
)
from worthcast.llm.dataflow import keyed_texts, store, total
from worthcast.llm.routes import KeySpec, KeyExchange
from worthcast.llm.words import Words, window_hashes

_COUNT_TABLE_SCHEMA = "partition int, ngrams array<bigint>, counts array<bigint>"
_MATCH_SCHEMA = "partition int, block bigint, answers array<bigint>"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unseen bigint, log10_score double"


@dataclass(frozen=True)
class NgramCounts:
    """Count tables keyed by order. Each has one row per hash ``partition``, with sorted ``ngrams`` and ``counts``."""

    tables: Mapping[int, DataFrame]
    partitions: int
    n_words: int


def count_ngrams(corpus: DataFrame, order: int = 3) -> NgramCounts:
    """Count every n-gram of up to ``order`` words in the corpus. Duplicate rows are each counted."""
    blocks, n_words, n_partitions = _prepare_corpus(corpus)
    tables = {
        n: store(
            _build_count_table(
                _shuffle_ngrams(blocks, n_words, n, n_partitions).packets
            )
        )
        for n in _descending_orders(order)
    }
    return NgramCounts(tables, n_partitions, n_words)


def score_documents(
    documents: DataFrame, counts: NgramCounts, backoff: float = 0.4
) -> DataFrame:
    """Score every row using the n-gram counts of a reference corpus.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words whose longest n-gram is unknown), ``n_unseen``,
    ``log10_score`` (the sum over all words) and ``perplexity``. Other columns are not read. Null ids and duplicate rows
    are scored normally. A null or empty text has no words, a score of 0 and a null perplexity.
    """
    blocks, n_words, _ = _prepare_corpus(documents)
    matches = []
    for n, count_table in counts.tables.items():
        exchange = _shuffle_ngrams(blocks, n_words, n, counts.partitions)
        matches.append(
            _materialize_matches(
                exchange, _join_counts(exchange.packets, count_table), n
            )
        )
    return _sum_per_document(blocks, matches, counts.n_words, backoff, leave_out=False)


def score_leave_one_out(
    documents: DataFrame, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Score every row using the counts of all other rows. Output columns and edge cases match ``score_documents``.

    A document's own counts are excluded because otherwise all its n-grams would be known and no document would be an
    outlier. Duplicates still contribute to each other's counts, so they get the lowest perplexities.
    """
    blocks, n_words, n_partitions = _prepare_corpus(documents)
    matches = []
    for n in _descending_orders(order):
        exchange = _shuffle_ngrams(blocks, n_words, n, n_partitions)
        # Reuse one shuffle for both sides of the join. Singleton n-grams occur in no other row, so they can be pruned.
        ngrams = exchange.packets.repartition("partition")
        matches.append(
            _materialize_matches(
                exchange, _join_counts(ngrams, _build_count_table(ngrams, least=2)), n
            )
        )
    return _sum_per_document(blocks, matches, n_words, backoff, leave_out=True)


def _descending_orders(order: int) -> range:
    """Return the orders from highest to lowest, so the largest shuffle runs while storage use is lowest."""
    if order < 1:
        raise SettingsError("the order must be at least 1")
    return range(order, 0, -1)


def _prepare_corpus(corpus: DataFrame) -> tuple[DataFrame, int, int]:
    blocks = store_blocks(keyed_texts(corpus).drop("text_hash"))
    n_words = total(blocks, "n_words")
    return blocks, n_words, partition_count(corpus.sparkSession, n_words)


def _shuffle_ngrams(
    blocks: DataFrame, n_words: int, n: int, n_partitions: int
) -> KeyExchange:
    """Build the exchange that shuffles each block's distinct n-grams and local counts to their hash partitions."""

    def count_block_ngrams(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = Words(rows["text"], lower=True)
        ngrams = np.sort(window_hashes(words.hashes(), n)[words.window_starts(n)])
        run_starts = np.flatnonzero(run_start_mask(ngrams))
        return {
            "hashes": ngrams[run_starts],
            "counts": np.diff(run_starts, append=len(ngrams)).astype(np.int32),
        }

    return KeyExchange(
        blocks,
        n_words,
        KeySpec(
            count_block_ngrams,
            {"hashes": "bigint", "counts": "int"},
            {"counts": np.add},
        ),
        n_partitions,
    )


def _build_count_table(ngrams: DataFrame, least: int = 1) -> DataFrame:
    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        keys = flatten(partial_counts["hashes"]).view(np.uint64)
        groups = HashGroups(keys)
        counts = groups.reduce(
            np.add, flatten(partial_counts["counts"]).astype(np.int64)
        )
        keys = keys[groups.firsts[counts >= least]]
        counts = counts[counts >= least]
        offsets = [0, len(keys)]
        columns = [
            partial_counts["partition"][:1],
            to_list_array(keys, offsets),
            to_list_array(counts, offsets),
        ]
        return pa.table(columns, names=["partition", "ngrams", "counts"])

    return ngrams.groupBy("partition").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join n-grams to their count table, partition by partition. Unknown n-grams get a count of 0."""

    def lookup_counts(requests: pa.Table, partition_counts: pa.Table) -> pa.Table:
        lookup_keys = flatten(requests["hashes"]).view(np.uint64)
        found, indices = lookup_sorted(
            flatten(partition_counts["ngrams"]).view(np.uint64), lookup_keys
        )
        counts = np.zeros(len(lookup_keys), np.int64)
        counts[found] = flatten(partition_counts["counts"])[indices]
        return build_response_rows(requests, "hashes", counts)

    return (
        ngrams.groupBy("partition")
        .cogroup(count_table.groupBy("partition"))
        .applyInArrow(lookup_counts, _MATCH_SCHEMA)
    )


def _materialize_matches(exchange: KeyExchange, joined: DataFrame, n: int) -> DataFrame:
    return store(exchange.back(joined).withColumn("n", lit(n)))


def _sum_per_document(
    blocks: DataFrame,
    matches: list[DataFrame],
    n_corpus_words: int,
    backoff: float,
    *,
    leave_out: bool
) -> DataFrame:
    order = len(matches)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = deserialize_rows(block["rows"][0])
        words = Words(rows["text"], lower=True)
        word_hashes = words.hashes()
        positions = np.arange(len(words.owners))
        # For each word, track its context count and the relative frequency and order of its longest match so far.
        context_counts = np.maximum(n_corpus_words - leave_out * words.counts, 1)[
            words.owners
        ]
        relative_freq = 1 / context_counts
        matched_order = np.zeros(len(positions), np.int64)
        for n in range(1, order + 1):
            starts = words.window_starts(n)
            ngrams = window_hashes(word_hashes, n)[starts]
            counts = np.zeros(len(positions), np.int64)
            counts[starts + n - 1] = ordered_responses(
                responses.filter(pc.equal(responses["n"], n))
            )[HashGroups(ngrams).of]
            if leave_out:
                counts[starts + n - 1] -= words.own_counts(starts, ngrams)
            is_known = (counts > 0) & (context_counts > 0)
            relative_freq[is_known], matched_order[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
            context_counts = np.roll(counts, 1)
        backoff_steps = (
            np.minimum(positions - words.bounds[words.owners] + 1, order)
            - matched_order
        )
        log_scores = np.log10(relative_freq) + backoff_steps * np.log10(backoff)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_backed_off": np.bincount(
                    words.owners[backoff_steps > 0], minlength=len(rows)
                ),
                "n_unseen": np.bincount(
                    words.owners[matched_order == 0], minlength=len(rows)
                ),
                "log10_score": np.bincount(words.owners, log_scores, len(rows)).astype(
                    float
                ),
            }
        )

    cogrouped = (
        blocks.select("block", "rows")
        .groupBy("block")
        .cogroup(reduce(DataFrame.union, matches).groupBy("block"))
    )
    perplexity = F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )
