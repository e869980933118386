"""Substring deduplication: remove passages that occur in an earlier document, found by doubling the window length.

Two documents can only share a window of words if they share every shorter window inside it. Each level therefore looks
up windows of one length, keeps only the passages made of shared windows, and passes them to the next level at twice
the length, until no candidates remain. Only the first level scans the whole corpus.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    size,
    struct,
    when,
)

from worthcast.errors import SettingsError
from worthcast.llm.arrays import HashGroups, to_list_array, run_start_mask, flatten
from worthcast.llm.blocks import (
    ordered_responses,
    serialize_rows,
    partition_count,
    build_response_rows,
    store_blocks,
    deserialize_rows,
)
from worthcast.llm.dataflow import (
    join_document_results,
    broadcast_if_measured_small,
    keyed_texts,
    map_text_batches,
    release_unused_memory,
    store,
    total,
)
from worthcast.llm.routes import KeySpec, KeyExchange
from worthcast.llm.words import Words, window_hashes

# Long windows rarely repeat within a block, so larger blocks would use more memory without reducing shuffle size.
_BLOCK_BYTES = 2_300_000
_ALONE, _FIRST, _LATER = np.arange(3, dtype=np.int8)
_RESPONSE_SCHEMA = "partition int, block bigint, answers array<tinyint>"
_NARROWED_SCHEMA = """
    block bigint, rows binary, n_words bigint,
    repeats array<struct<doc_id: bigint, text_hash: bigint, start: bigint, stop: bigint>>
"""


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, *, measure_longest: bool = True
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input, so the
    first occurrence of a passage is always kept. Words are removed with their trailing whitespace; nothing else changes.

    Adds ``n_words`` (before removal), ``n_removed``, ``removed`` (spans of word positions from ``start`` inclusive to
    ``stop`` exclusive) and ``longest_repeat``, the largest tested window length that matches an earlier document, or 0.
    Levels beyond ``window`` remove no additional words, so ``measure_longest=False`` skips them.

    All rows are returned. Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching.
    """
    repeats = find_repeats(
        documents, window, longest=None if measure_longest else window
    )
    span = when(col("length") == window, struct("start", "stop"))
    repeats_by_doc = store(
        repeats.groupBy("doc_id", "text_hash").agg(
            collect_set(span).alias("spans"), F.max("length").alias("longest")
        )
    )
    marked_df = join_document_results(
        documents,
        broadcast_if_measured_small(repeats_by_doc, 64 + 32 * size("spans")),
        lambda result: {
            "removed": result.spans,
            "longest_repeat": coalesce(result.longest, lit(0)),
        },
    )
    schema = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"
    return map_text_batches(
        marked_df, _remove_spans, schema, col("text").cast("string"), "removed"
    )


def find_repeats(
    documents: DataFrame, window: int = 50, *, longest: int | None = None
) -> DataFrame:
    """Find runs of windows that also occur under a smaller ``doc_id``, at lengths ``window``, twice that, and so on.

    Returns ``doc_id``, ``text_hash``, the run's ``start`` and ``stop`` word positions, and the window ``length``.
    Doubling continues up to ``longest`` or until no candidates remain. It starts at half of ``window`` with 32-bit keys,
    since a hash collision there only keeps a candidate for one extra level. All reported levels compare over 96 bits.
    """
    if window < 1:
        raise SettingsError("a window needs at least one word")
    passages = (
        keyed_texts(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("first_word", lit(0).cast("bigint"))
    )
    candidates = store_blocks(passages, _BLOCK_BYTES)
    length = (window + 1) // 2
    n_words = total(candidates, "n_words")
    repeat_dfs = []
    while not repeat_dfs or (n_words and (longest is None or length <= longest)):
        reported = length >= window
        level = _WindowLookup(length, 2 * length if reported else window, reported)
        pruned_df = store(level.narrow(candidates, n_words))
        if reported:
            repeat_dfs.append(
                pruned_df.select(inline("repeats"), lit(length).alias("length"))
            )
        candidates = pruned_df.filter("n_words > 0")
        length = level.next_length
        n_words = total(candidates, "n_words")
    return reduce(DataFrame.union, repeat_dfs)


@dataclass(frozen=True)
class _WindowLookup:
    """Duplicate lookup for all candidate windows of one length."""

    length: int
    next_length: int
    reported: bool

    def narrow(self, candidates: DataFrame, n_words: int) -> DataFrame:
        """Prune each block to the candidate passages for the next level and attach the repeats found in it."""
        if self.reported:
            types = {"short": "int", "check": "bigint", "first_doc": "bigint"}
            reducers = {"first_doc": np.minimum}
        else:
            types, reducers = {"short": "int"}, {}
        partitions = partition_count(candidates.sparkSession, n_words)
        exchange = KeyExchange(
            candidates,
            n_words,
            KeySpec(self._distinct_windows, types, reducers),
            partitions,
        )
        classified_df = exchange.packets.groupBy("partition").applyInArrow(
            lambda requests: build_response_rows(
                requests, "short", self._judge(requests)
            ),
            _RESPONSE_SCHEMA,
        )
        routed_df = exchange.back(
            classified_df,
            lambda requests, statuses: np.maximum(statuses, self._judge(requests)),
        )
        cogrouped = (
            candidates.select("block", "rows")
            .groupBy("block")
            .cogroup(routed_df.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, responses: self._keep_shared(block, responses),
            _NARROWED_SCHEMA,
        )

    def _windows(self, passages: pa.RecordBatch):
        words = Words(passages["text"])
        starts = words.window_starts(self.length)
        word_hashes = words.hashes()
        hashes = window_hashes(word_hashes, self.length)[starts]
        check_hashes = (
            window_hashes(word_hashes, self.length, seed=1)[starts]
            if self.reported
            else None
        )
        return (
            words,
            starts,
            passages["doc_id"].to_numpy()[words.owners[starts]],
            hashes,
            check_hashes,
        )

    def _distinct_windows(self, passages: pa.RecordBatch) -> dict[str, np.ndarray]:
        _, _, doc_ids, hashes, check_hashes = self._windows(passages)
        groups = HashGroups(hashes, check_hashes)
        distinct_hashes = hashes[groups.firsts]
        arrays = {"hashes": distinct_hashes, "short": distinct_hashes.astype(np.uint32)}
        if self.reported:
            arrays |= {
                "check": check_hashes[groups.firsts],
                "first_doc": groups.reduce(np.minimum, doc_ids),
            }
        return arrays

    def _judge(self, requests: pa.Table) -> np.ndarray:
        """Classify each window by whether it occurs in another block and, if so, in an earlier document."""
        short_hashes = flatten(requests["short"])
        if not self.reported:
            groups = HashGroups(short_hashes.astype(np.uint64) << 32)
            return np.where(groups.sizes > 1, _FIRST, _ALONE)[groups.of]
        groups = HashGroups(flatten(requests["check"]).view(np.uint64), short_hashes)
        doc_ids = flatten(requests["first_doc"])
        statuses = np.where(groups.sizes > 1, _FIRST, _ALONE)[groups.of]
        statuses[groups.reduce(np.minimum, doc_ids)[groups.of] < doc_ids] = _LATER
        return statuses

    def _keep_shared(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        release_unused_memory()
        passages = deserialize_rows(block["rows"][0])
        words, starts, doc_ids, hashes, check_hashes = self._windows(passages)
        groups = HashGroups(hashes, check_hashes)
        statuses = ordered_responses(responses)
        first_doc = groups.reduce(np.minimum, doc_ids)
        last_doc = groups.reduce(np.maximum, doc_ids)
        is_shared = ((statuses != _ALONE) | (first_doc < last_doc))[groups.of]
        is_repeat = (statuses[groups.of] == _LATER) | (first_doc[groups.of] < doc_ids)

        def locate_words(word_indices: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
            """Map word indices in the block to document keys and word positions within those documents."""
            row_indices = words.owners[word_indices]
            positions = (
                passages["first_word"].to_numpy()[row_indices]
                + word_indices
                - words.bounds[row_indices]
            )
            return passages.select(["doc_id", "text_hash"]).take(row_indices), positions

        run_starts, sizes = self._runs(words, starts[is_shared])
        run_starts = run_starts[sizes >= self.next_length]
        sizes = sizes[sizes >= self.next_length]
        byte_ranges = zip(
            words.starts[run_starts], words.ends[run_starts + sizes - 1], strict=True
        )
        texts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.large_binary()
        )
        keys, positions = locate_words(run_starts)
        candidates = pa.record_batch(
            [*keys.columns, texts, positions], passages.schema.names
        )
        pruned_block = {
            "block": block["block"],
            "rows": [serialize_rows(candidates)],
            "n_words": [sizes.sum()],
        }

        run_starts, sizes = self._runs(words, starts[is_repeat & self.reported])
        keys, positions = locate_words(run_starts)
        spans = pa.record_batch(
            [*keys.columns, positions, positions + sizes],
            [*keys.schema.names, "start", "stop"],
        )
        return pa.table(
            {
                **pruned_block,
                "repeats": to_list_array(spans.to_struct_array(), [0, len(spans)]),
            }
        )

    def _runs(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the word count of each run of consecutive windows."""
        run_indices = np.flatnonzero(
            run_start_mask(starts - np.arange(len(starts)))
            | run_start_mask(words.owners[starts])
        )
        return (
            starts[run_indices],
            np.diff(run_indices, append=len(starts)) + self.length - 1,
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Remove the words in ``spans`` and return the texts, original and removed word counts, and merged spans."""
    words, flat_spans = Words(texts), spans.flatten()
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    # With starts and stops sorted independently, a merged span begins exactly where a start exceeds the previous stop.
    starts, stops = (
        np.sort(words.bounds[row_indices] + flat_spans.field(name).to_numpy())
        for name in ("start", "stop")
    )
    is_new_span = run_start_mask(row_indices) | (starts > np.roll(stops, 1))
    row_indices, starts, stops = (
        row_indices[is_new_span],
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
    )

    text_ends = words.offsets[1:] - 1
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[row_indices]
    )
    segment_starts = np.append(words.offsets[:-1], span_ends)
    segment_ends = np.append(words.starts[starts], text_ends)
    segments = words.spans(np.sort(segment_starts), np.sort(segment_ends))
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    deduped = pc.binary_join(
        to_list_array(
            segments.cast(pa.binary()), span_offsets + np.arange(len(texts) + 1)
        ),
        b"",
    )
    merged_spans = [
        starts - words.bounds[row_indices],
        stops - words.bounds[row_indices],
    ]
    return [
        pc.if_else(texts.is_valid(), deduped.view(pa.string()), None),
        words.counts,
        np.bincount(row_indices, stops - starts, len(texts)).astype(np.int64),
        to_list_array(
            pa.StructArray.from_arrays(merged_spans, ["start", "stop"]), span_offsets
        ),
    ]
