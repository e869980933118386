"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Two shingle sets agree in each signature coordinate with probability equal to their Jaccard similarity, so a similar
pair is very likely to collide in at least ``SimilarityConfig.matches`` of them. Documents are indexed by *tokens*,
their coordinate-value pairs. With tokens ordered rarest first, such a pair must share a token within a short *prefix*
of each document's tokens (prefix filtering). Only those short posting lists are merged; the long ones are skipped, and
their collisions are counted from the signatures of the candidate pairs. A candidate pair becomes an edge once it is
verified against the full shingle sets.

Posting lists are never exploded into pairs. Identical sets are indexed once. Each set is first compared with one hub,
which connects most of a near-duplicate cluster in linear time. Members of a posting list that remain outside its
largest cluster are then compared with the whole list, in bounded-size tiles that emit only edges that merge clusters.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from worthcast.errors import SettingsError
from worthcast.execution import task_count
from worthcast.llm.arrays import (
    GOLDEN_GAMMA,
    HashGroups,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    flatten,
    mix64,
    concat_ranges,
)
from worthcast.llm.components import connected_components
from worthcast.llm.dataflow import (
    join_document_results,
    broadcast_if_measured_small,
    keyed_texts,
    aggregate_by_key,
    map_text_batches,
    unique_column_name,
    store,
)
from worthcast.llm.words import Words, window_hashes

TILE_SIDE = 256
TILE_SIDE_SHINGLES = 2**19

_TILE_KEY = ["token", "row", "column"]
_CANDIDATE_SCHEMA = "token bigint, row int, column int, node bigint, component bigint, place int, partners array<int>"
_SHINGLES_PER_STEP = 1024
_THRESHOLD_STEPS = 10**6


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A shorter text forms a single shingle. ``miss_rate``
    bounds the false-negative rate for a pair exactly at the threshold, given signatures of length ``coordinates``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.coordinates <= 256
        ):
            raise SettingsError(
                "shingles need a word, the threshold lies in (0, 1], and coordinates in 1 to 256"
            )
        if not self.matches:
            raise SettingsError("too few coordinates for this threshold and miss rate")

    @property
    def matches(self) -> int:
        """The largest number of signature collisions that can be required without exceeding the miss rate."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold (to six decimals) in exact integer arithmetic."""
        return intersection * _THRESHOLD_STEPS >= union * round(
            self.threshold * _THRESHOLD_STEPS
        )


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (whether the row has that id).

    Every row is returned, and duplicate rows get identical results. A null text or one without words has no shingles,
    matches nothing and is kept. A row with a null id joins its cluster, and is kept only if no member has an id.
    """

    def cluster_columns(result: Column) -> dict[str, Column]:
        component = coalesce(result.survivor.doc_id, col("doc_id"))
        n_shingles = coalesce(result.n_shingles, lit(0))
        return {
            "n_shingles": n_shingles,
            "component_id": component,
            "kept": component.eqNullSafe(col("doc_id")),
        }

    return join_document_results(
        documents,
        broadcast_if_measured_small(_find_duplicate_clusters(documents, similarity)),
        cluster_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster (one with the smallest id) and every row without words, all unchanged."""
    survivor = col("survivor")
    copies_col = unique_column_name(documents, "copies")
    is_survivor = col("doc_id").eqNullSafe(survivor.doc_id) & (
        col("text_hash") == survivor.text_hash
    )
    surviving_copies = when(is_survivor, col("copies")).otherwise(0).alias("copies")
    # Most rows are kept as they are, so join back only those that must be dropped or deduplicated.
    duplicates = (
        _find_duplicate_clusters(documents, similarity)
        .select("doc_id", "text_hash", surviving_copies)
        .filter("copies <> 1")
    )
    duplicate_lookup = broadcast_if_measured_small(duplicates)
    with_copies = join_document_results(
        documents,
        duplicate_lookup,
        lambda result: {copies_col: coalesce(result.copies, lit(1))},
    )
    unique_rows = with_copies.filter(col(copies_col) == 1)
    if duplicates.filter("copies > 1").isEmpty():
        return unique_rows.drop(copies_col)
    return unique_rows.union(
        with_copies.filter(col(copies_col) > 1).dropDuplicates(["doc_id", "text"])
    ).drop(copies_col)


def _find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``n_shingles``, the number of ``copies`` and the cluster's ``survivor`` per id and text with words."""
    sketch_schema = "n_shingles bigint, digest binary, tokens array<bigint>"
    sketches = map_text_batches(
        keyed_texts(documents),
        lambda texts: _compute_sketches(texts, similarity),
        sketch_schema,
    ).drop("text")
    sketches = store(
        sketches.filter("n_shingles > 0").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes = store(sketches.groupBy("digest").agg(F.min("node").alias("node")))

    def filter_sketches(selected_nodes: DataFrame) -> DataFrame:
        return sketches.join(
            broadcast_if_measured_small(selected_nodes.select("node")), "node", "semi"
        )

    indexed_sets = store(_find_shared_tokens(filter_sketches(nodes), similarity))
    texts = store(_lookup_texts(filter_sketches(indexed_sets), documents))
    hub_components = connected_components(
        _find_hub_edges(indexed_sets, texts, similarity)
    )
    tile_edges = _verify_candidates(
        _generate_candidates(indexed_sets, hub_components, similarity),
        texts,
        similarity,
    )
    components = connected_components(hub_components.union(tile_edges))

    copy_counts = sketches.groupBy("doc_id", "text_hash", "digest", "n_shingles").agg(
        count("*").alias("copies")
    )
    members = store(
        copy_counts.join(_with_component(nodes, components), "digest").drop(
            "digest", "node"
        )
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    return store(
        members.join(
            aggregate_by_key(members, "component", F.min(sort_key).alias("survivor")),
            "component",
        )
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = Words(texts, lower=True)
    # Zero-pad each text so that a short one still forms one full shingle.
    padded = np.zeros(len(words.owners) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.owners)) + shingle_size * words.owners] = words.hashes()
    shingles = window_hashes(padded, shingle_size)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops, strict=True)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> list:
    """Compute each shingle set's size, digest and tokens (rehashed MinHash values, coordinate in the low byte)."""
    shingle_sets = _shingle_sets(texts, similarity.shingle_words)
    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    permutations = mix64((coordinates + 1) * GOLDEN_GAMMA)[:, None] | 1
    signatures = np.full((len(shingle_sets), len(coordinates)), 2**64 - 1, np.uint64)
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            np.minimum(
                signature,
                (permutations * shingles[start : start + _SHINGLES_PER_STEP]).min(
                    axis=1
                ),
                out=signature,
            )
    return [
        pa.array([len(shingles) for shingles in shingle_sets]),
        pa.array([hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]),
        to_list_array(
            (mix64(signatures) << 8 | coordinates).ravel(),
            np.arange(len(shingle_sets) + 1) * len(coordinates),
        ),
    ]


def _find_shared_tokens(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that share enough tokens to have a possible match, with those ``tokens`` sorted rarest first.

    ``prefix`` is the number of leading tokens to index, and ``centrality`` measures how common the shared tokens are.
    """
    postings = sketches.select("node", "n_shingles", explode("tokens").alias("token"))
    token_counts = store(postings.groupBy("token").count().filter("count > 1"))
    shared_postings = postings.join(
        token_counts.hint("shuffle_hash"), "token"
    ).repartition("node")
    tokens_per_set = shared_postings.groupBy("node", "n_shingles").agg(
        sort_array(collect_list(struct("count", "token"))).token.alias("tokens"),
        F.sum(floor(16 * log("count"))).alias("centrality"),
    )
    return tokens_per_set.withColumn(
        "prefix", size("tokens") - similarity.matches + 1
    ).filter("prefix > 0")


def _lookup_texts(sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node``. Texts are shuffled instead of shingle sets, as they are half the size."""
    node_lookup = broadcast_if_measured_small(
        store(sketches.select("doc_id", "text_hash", "node"))
    )
    joined = join_document_results(
        keyed_texts(documents), node_lookup, lambda sketch: {"node": sketch.node}
    )
    return (
        joined.filter("node IS NOT NULL")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _find_hub_edges(
    indexed_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each set to its hub, the set that is most often most central in its posting lists."""

    def verify_pairs(*text_columns: pa.Array) -> list:
        pairs = zip(
            *(
                _shingle_sets(column, similarity.shingle_words)
                for column in text_columns
            ),
            strict=True,
        )
        intersection, total_size = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in pairs
            ]
        ).T
        return [similarity.reached(intersection, total_size - intersection)]

    postings = indexed_sets.select(
        "node",
        "centrality",
        explode(F.slice("tokens", 1, col("prefix"))).alias("token"),
    )
    leaders = aggregate_by_key(
        postings, "token", F.max(struct("centrality", "node")).alias("leader")
    )
    votes = (
        postings.join(leaders, "token")
        .filter("node <> leader.node")
        .groupBy("node", "leader")
        .count()
    )
    hubs = votes.groupBy("node").agg(
        F.max(struct("count", "leader")).leader.node.alias("hub")
    )

    signatures = indexed_sets.select("node", "tokens")
    pairs = hubs.join(signatures, "node").join(
        signatures.toDF("hub", "hub_tokens"), "hub"
    )
    collisions = size(array_intersect("tokens", "hub_tokens"))
    pairs = broadcast_if_measured_small(
        store(pairs.filter(collisions >= similarity.matches).select("node", "hub"))
    )
    hub_texts = store(texts.toDF("hub", "hub_text").join(pairs, "hub", "semi"))
    text_pairs = texts.join(pairs, "node").join(hub_texts, "hub")
    return (
        map_text_batches(text_pairs, verify_pairs, "linked boolean", "text", "hub_text")
        .filter("linked")
        .select("node", "hub")
    )


def _unresolved_postings(indexed_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of lists that span multiple clusters, each with its ``rank`` in the set's prefix.

    A large near-duplicate cluster fills dozens of posting lists with the same sets. The lists it dominates are merged
    into one, whose ``token`` is the node id of the cluster's most central member in those lists.
    """
    weight = greatest("n_shingles", lit(TILE_SIDE_SHINGLES // TILE_SIDE)).alias(
        "weight"
    )
    prefix = posexplode(F.slice("tokens", 1, col("prefix"))).alias("rank", "token")
    postings = _with_component(indexed_sets, components).select(
        "node", "component", "centrality", weight, prefix
    )
    should_merge = (col("all") > TILE_SIDE_SHINGLES) & (
        3 * col("top.weight") > col("all")
    )
    merged_columns = {
        "token": when(should_merge, col("top.leader.node")).otherwise(col("token")),
        "rank": when(should_merge, 0).otherwise(col("rank")),
    }
    return (
        postings.join(_multi_cluster_posting_lists(postings), "token")
        .withColumns(merged_columns)
        .select(postings.columns)
        .distinct()
    )


def _multi_cluster_posting_lists(postings: DataFrame) -> DataFrame:
    """Return each multi-cluster list's total weight (``all``) and its ``top`` cluster with its weight and leader."""
    leader = F.max(struct("centrality", "node")).alias("leader")
    cluster_weights = postings.groupBy("token", "component").agg(
        F.sum("weight").alias("weight"), leader
    )
    top_cluster = F.max(struct("weight", "component", "leader")).alias("top")
    return aggregate_by_key(
        cluster_weights, "token", F.sum("weight").alias("all"), top_cluster
    ).filter("all > top.weight")


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Assign each posting to the tiles in which it is compared.

    A long posting list is hash-partitioned into inner parts for its largest cluster and outer parts for the rest. A
    tile pairs an outer part (``row``) with the same or a later part (``column``), so the largest cluster is never
    compared with itself.
    """
    inner_weight = when(col("all") > TILE_SIDE_SHINGLES, col("top.weight")).otherwise(0)
    tile_plans = _multi_cluster_posting_lists(postings).select(
        "token",
        when(inner_weight > 0, col("top.component")).alias("largest"),
        ceil((col("all") - inner_weight) / TILE_SIDE_SHINGLES)
        .cast("int")
        .alias("outer"),
        ceil(inner_weight / TILE_SIDE_SHINGLES).cast("int").alias("inner"),
    )
    in_largest = col("component").eqNullSafe(col("largest"))
    n_outer = col("outer")
    n_inner = col("inner")
    part = when(in_largest, n_outer + pmod(F.hash("node"), n_inner)).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    other_part = explode(
        sequence(lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1)
    )
    assignments = postings.join(tile_plans, "token").select(
        "*", part.alias("part"), other_part.alias("other")
    )
    return assignments.selectExpr(
        "node",
        "component",
        "token",
        "rank",
        "part",
        "least(part, other) AS row",
        "greatest(part, other) AS column",
    )


def _build_tiles(indexed_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Collect the ``members`` of each tile, sorted by part.

    Each member includes the ``earlier`` tokens of its prefix, and ``tags``: each token's coordinate and one hash byte.
    """
    tags = transform(
        "tokens", lambda token: (token.bitwiseAND(0xFFFF) - 0x8000).cast("smallint")
    )
    earlier_tokens = F.slice("tokens", 1, col("rank")).alias("earlier")
    member = struct(
        "part", "node", "component", "n_shingles", "tags", earlier_tokens
    ).alias("member")
    assignments = _assign_tiles(
        store(_unresolved_postings(indexed_sets, components))
    ).join(indexed_sets.withColumn("tags", tags), "node")
    repartitioned = assignments.select(*_TILE_KEY, member).repartition(
        task_count(indexed_sets.sparkSession), *_TILE_KEY
    )
    return repartitioned.groupBy(*_TILE_KEY).agg(
        sort_array(collect_list("member")).alias("members")
    )


def _generate_candidates(
    indexed_sets: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile member in a candidate pair, with its index (``place``) and those of its later ``partners``."""
    min_matches = similarity.matches

    def generate_candidate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_index, tile in enumerate(batch["members"]):
                members = tile.values
                if partners := _find_collisions(members, similarity, min_matches):
                    indices = np.unique(
                        np.concatenate([list(partners), *partners.values()])
                    ).astype(np.int32)
                    columns = {
                        name: batch[name].take(np.full(len(indices), tile_index))
                        for name in _TILE_KEY
                    }
                    columns |= {
                        name: members.field(name).take(indices)
                        for name in ("node", "component")
                    }
                    partner_lists = pa.array(
                        [partners.get(index, []) for index in indices],
                        pa.list_(pa.int32()),
                    )
                    yield pa.record_batch(
                        {**columns, "place": indices, "partners": partner_lists}
                    )

    return _build_tiles(indexed_sets, components).mapInArrow(
        generate_candidate_batches, _CANDIDATE_SCHEMA
    )


def _find_collisions(
    members: pa.StructArray, similarity: SimilarityConfig, min_matches: int
) -> dict[int, np.ndarray]:
    """Map each tile member to the later members of other clusters with at least ``min_matches`` collisions.

    Pairs that share an earlier prefix token are skipped. Collisions are counted on one byte per coordinate, which can
    overcount but never undercount.
    """
    parts, components, sizes = (
        members.field(name).to_numpy() for name in ("part", "component", "n_shingles")
    )
    tags = members.field("tags")
    earlier_tokens = members.field("earlier")
    indices = np.arange(len(members))
    # Coordinates without a shared token hold a sentinel unique to the member, so they never collide.
    signatures = np.repeat(
        256 + indices[:, None], similarity.coordinates, axis=1
    ).astype(np.uint16)
    prefix_matrix = np.zeros((similarity.coordinates, len(members)), np.int64)
    tag_values = flatten(tags).view(np.uint16)
    signatures[np.repeat(indices, np.diff(tags.offsets)), tag_values & 0xFF] = (
        tag_values >> 8
    )
    tokens = flatten(earlier_tokens)
    offsets = sizes_to_offsets(np.diff(earlier_tokens.offsets))
    prefix_matrix[tokens & 0xFF, np.repeat(indices, np.diff(offsets))] = tokens

    partners_by_member = {}
    second_part_start = np.searchsorted(parts, parts[-1])
    for index, (start, stop) in zip(
        range(second_part_start or len(members) - 1), pairwise(offsets), strict=False
    ):
        others = slice(second_part_start or index + 1, None)
        member_tokens = tokens[start:stop]
        is_new_pair = (
            prefix_matrix[member_tokens & 0xFF, others] != member_tokens[:, None]
        ).all(axis=0)
        if not len(
            candidates := indices[others][
                is_new_pair & (components[others] != components[index])
            ]
        ):
            continue
        passes_size_filter = similarity.reached(
            np.minimum(sizes[candidates], sizes[index]),
            np.maximum(sizes[candidates], sizes[index]),
        )
        if len(
            partners := candidates[
                passes_size_filter
                & (
                    (signatures[candidates] == signatures[index]).sum(axis=1)
                    >= min_matches
                )
            ]
        ):
            partners_by_member[index] = partners
    return partners_by_member


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets. Texts are shuffled once per tile rather than once per pair."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place").combine_chunks().to_batches()[0]
        nodes = tile["node"].to_numpy()
        indices = tile["place"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingle_sets = _shingle_sets(tile["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        shingle_ids = HashGroups(np.concatenate(shingle_sets)).of
        last_seen_in = np.full(len(shingle_ids), -1, np.int32)
        edges = []
        for member, partners in enumerate(tile["partners"]):
            others = np.searchsorted(indices, partners.values.to_numpy())
            if not len(others := others[components[others] != components[member]]):
                continue
            last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
            is_shared = (
                last_seen_in[shingle_ids[concat_ranges(offsets[others], sizes[others])]]
                == member
            )
            intersection = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            for other in others[
                similarity.reached(
                    intersection, sizes[member] + sizes[others] - intersection
                )
            ]:
                if components[other] != components[member]:
                    components[components == components[other]] = components[member]
                    edges.append((nodes[member], nodes[other]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "partner"]
        )

    candidates = broadcast_if_measured_small(
        store(candidates), 64 + 4 * size("partners")
    )
    tiles = texts.join(candidates, "node").repartition(
        task_count(texts.sparkSession), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "node bigint, partner bigint"
    )
