"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias (Garg et al., 2019).

Abusive texts often mention an identity group, so a standard classifier learns the identity term and also flags neutral
mentions. To counter this, each labelled sentence with an identity term is paired with counterfactuals that substitute
the other terms in its category, and the squared difference in log-odds is added to the loss.

The model is a sparse logistic regression on length-normalized word and prefix frequencies. Prefix features generalize
to unseen inflections in any language. Weights are non-negative, so benign terms cannot cancel out toxic ones.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, sqrt, xxhash64

from worthcast.llm.arrays import (
    GOLDEN_GAMMA,
    HashGroups,
    to_list_array,
    flatten,
    lookup_sorted,
    mix64,
    slices_by_size,
    concat_ranges,
)
from worthcast.llm.dataflow import (
    CHUNK_BYTES,
    broadcast_if_measured_small,
    estimate_byte_sizes,
    map_text_batches,
    unique_column_name,
    store,
)
from worthcast.llm.logistic import Entries, fit_sparse_logistic, sigmoid
from worthcast.llm.words import PREFIX_MASKS, Words, decode_texts

# English identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SENTENCE_END = re.compile(r"[.!?\n]+")
_SENTENCE_CONTEXT = 200
_PREFIX_LENGTHS = range(4, 13)
_BASE_WORDS = 100
_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity classifier.

    ``sample_rows`` caps the number of labelled rows, sampled by id hash. ``features`` caps the number of word and
    prefix features, selected by association with the label. ``fairness`` weights the per-mention counterfactual penalty
    on ``identity_terms`` relative to the per-text loss. ``lasso`` and ``ridge`` are the L1 and L2 penalty strengths.
    """

    sample_rows: int = 20_000
    features: int = 8192
    fairness: float = 4.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    lasso: float = 0.1
    ridge: float = 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tf = _normalized_term_frequencies(texts, self.features)
        return sigmoid(
            self.bias
            + np.bincount(tf.rows, tf.values * self.weights[tf.columns], len(texts))
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and labels are ignored. Rows are deduplicated by id and by text, and are toxic if any duplicate is labelled
    toxic. With no toxic examples, the model predicts a constant score below 0.5.
    """
    deduped_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    matched_labels = deduped_labels.filter("toxic IS NOT NULL").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = store(
        matched_labels.orderBy(xxhash64("doc_id")).limit(config.sample_rows)
    )
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    labelled = texts.join(broadcast_if_measured_small(sampled_labels), "doc_id")
    deduped_by_id = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = store(deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic")))

    terms = pa.array(
        [term for category in config.identity_terms for term in category], pa.string()
    )
    features = np.union1d(
        _select_features(sample, config.features),
        _hash_words_and_prefixes(_words(terms))[1],
    )
    design_matrix, targets = _build_design_matrix(sample, features)
    raw_penalty = _build_counterfactual_penalty(sample, features, config.identity_terms)
    penalty = Entries(
        raw_penalty.rows, raw_penalty.columns, config.fairness * raw_penalty.values
    )
    weights, bias = fit_sparse_logistic(
        design_matrix, targets, len(features), penalty, config.lasso, config.ridge
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a single column with the toxicity score (0 to 1) of each full text. Null and empty texts score lowest."""
    return map_text_batches(
        documents, lambda texts: [model.scores(texts)], f"{output_col} double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Duplicates are either all kept or all dropped."""
    score_col = unique_column_name(documents, "score")
    return (
        score_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _words(texts: pa.Array) -> Words:
    return Words(
        pc.utf8_lower(pa.array(decode_texts(texts), pa.large_string())),
        separators=_SEPARATORS,
    )


def _hash_words_and_prefixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    text_indices = [words.owners]
    hashes = [words.hashes()]
    lengths = words.ends - words.starts
    first_chunks = words.eight_bytes(words.starts, words.ends)
    word_indices = np.arange(len(lengths))
    for prefix_len in _PREFIX_LENGTHS:
        word_indices = word_indices[lengths[word_indices] >= prefix_len]
        prefix_hashes = mix64(
            first_chunks[word_indices] & PREFIX_MASKS[min(prefix_len, 8)]
        )
        if prefix_len > 8:
            prefix_hashes = mix64(
                prefix_hashes
                + words.eight_bytes(
                    words.starts[word_indices] + 8,
                    words.starts[word_indices] + prefix_len,
                )
            )
        text_indices.append(words.owners[word_indices])
        hashes.append(prefix_hashes)
    return np.concatenate(text_indices), np.concatenate(hashes)


def _normalized_term_frequencies(texts: pa.Array, features: np.ndarray) -> Entries:
    """Return sparse feature counts per text, scaled down as the text grows beyond a short paragraph."""
    words = _words(texts)
    text_indices, hashes = _hash_words_and_prefixes(words)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[features >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(prefilter[(hashes >> 64 - _FILTER_BITS).view(np.int64)])
    found, feature_indices = lookup_sorted(features, hashes[candidates])
    keys, counts = np.unique(
        text_indices[candidates[found]] << 32 | feature_indices, return_counts=True
    )
    return Entries(
        keys >> 32,
        keys & 2**32 - 1,
        counts * _BASE_WORDS / (_BASE_WORDS + words.counts[keys >> 32]),
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose toxic rate exceeds the sample's base rate by the most standard errors."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                estimate_byte_sizes(batch["text"]), CHUNK_BYTES
            ):
                text_indices, hashes = _hash_words_and_prefixes(
                    _words(batch["text"][chunk])
                )
                unique_indices = HashGroups(
                    hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA
                ).firsts
                groups = HashGroups(hashes[unique_indices])
                toxic_counts = groups.reduce(
                    np.add,
                    batch["toxic"][chunk]
                    .to_numpy()
                    .astype(np.int64)[text_indices[unique_indices]],
                )
                feature_hashes = hashes[unique_indices][groups.firsts].view(np.int64)
                yield pa.record_batch(
                    {
                        "feature": feature_hashes,
                        "texts": groups.sizes,
                        "toxic": toxic_counts,
                    }
                )

    base_rate = sample.agg(avg("toxic")).first()[0] or 0
    counts = sample.mapInArrow(
        count_document_frequencies, "feature bigint, texts bigint, toxic bigint"
    ).groupBy("feature")
    association = (F.sum("toxic") - base_rate * F.sum("texts")) / sqrt(F.sum("texts"))
    candidates = counts.agg(
        association.alias("excess"), F.sum("toxic").alias("toxic")
    ).filter("toxic > 1 AND excess > 0")
    return (
        candidates.orderBy(desc("excess"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_design_matrix(
    sample: DataFrame, features: np.ndarray
) -> tuple[Entries, np.ndarray]:
    """Collect the sample's term frequency matrix and labels, in a row order independent of partitioning."""

    def to_sparse_rows(texts: pa.Array) -> list:
        tf = _normalized_term_frequencies(texts, features)
        offsets = np.searchsorted(tf.rows, np.arange(len(texts) + 1))
        return [
            to_list_array(tf.columns.astype(np.int32), offsets),
            to_list_array(tf.values.astype(np.float32), offsets),
        ]

    vectorized = map_text_batches(
        sample, to_sparse_rows, "columns array<int>, rates array<float>"
    )
    table = (
        vectorized.select(xxhash64("text").alias("order"), "columns", "rates", "toxic")
        .toArrow()
        .sort_by("order")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    return (
        Entries(rows, flatten(table["columns"]), flatten(table["rates"])),
        table["toxic"].to_numpy(),
    )


def _build_counterfactual_penalty(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> Entries:
    """Build the matrix P such that w'Pw is the squared change in log-odds, averaged per mention and summed over mentions.

    A substitution only changes identity term features, which bounds the number of nonzero entries in P.
    """

    def compute_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = generate_counterfactuals(
            (text for batch in batches for text in decode_texts(batch["text"])),
            identity_terms,
        )
        while chunk := list(islice(pairs, 1024)):
            originals, counterfactuals, weights = zip(*chunk, strict=True)
            delta = _normalized_term_frequencies(
                pa.array(counterfactuals), features
            ).minus(_normalized_term_frequencies(pa.array(originals), features))
            row_starts = np.searchsorted(delta.rows, delta.rows)
            row_sizes = np.bincount(delta.rows)[delta.rows]
            left = np.repeat(np.arange(len(row_starts)), row_sizes)
            right = concat_ranges(row_starts, row_sizes)
            products = (
                delta.values[left]
                * delta.values[right]
                * np.array(weights)[delta.rows[left]]
            )
            yield pa.record_batch(
                {
                    "one": delta.columns[left],
                    "other": delta.columns[right],
                    "value": products,
                }
            )

    entries = sample.select("text").mapInArrow(
        compute_outer_products, "one bigint, other bigint, value double"
    )
    summed = entries.groupBy("one", "other").agg(F.round(F.sum("value"), 9)).toArrow()
    return Entries(
        *(
            column.to_numpy()
            for column in summed.sort_by([("one", "ascending"), ("other", "ascending")])
        )
    )


def generate_counterfactuals(
    texts: Iterator[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each identity mention and each other term in its category.

    Weights sum to 1 per mention. Sentences are truncated to 200 characters on either side of the mention.
    """
    alternatives = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    for text in map(str.lower, texts):
        for mention in re.finditer(r"\w+", text):
            if substitutes := alternatives.get(mention[0]):
                before = _SENTENCE_END.split(
                    text[max(0, mention.start() - _SENTENCE_CONTEXT) : mention.start()]
                )[-1]
                after = _SENTENCE_END.split(
                    text[mention.end() : mention.end() + _SENTENCE_CONTEXT]
                )[0]
                yield from (
                    (
                        before + mention[0] + after,
                        before + term + after,
                        1 / len(substitutes),
                    )
                    for term in substitutes
                )
