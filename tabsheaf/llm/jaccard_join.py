"""An exact Jaccard self-join on word shingles, by prefix filtering (PPJoin+, Xiao et al., 2008).

Shingles are globally ordered by corpus frequency, rarest first. Two sets can only reach the
similarity threshold if they share a shingle among their first few, the *prefix*. Documents are
joined on prefix shingles, candidates are pruned by the length, positional and suffix filters, and
each remaining pair is verified once. Documents with equal sets are deduplicated into one *node*.

The counts come from a Bloom filter that may overestimate them. This cannot cause false negatives:
any global order is valid, and a shingle reported as unique really is unique. Shingles are compared
by 58-bit hashes.

A document's set holds its distinct runs of `width` words, with A-Z lowercased. With fewer words
the whole sequence is one shingle. A null or wordless text has the empty set and matches nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import TEXT_JOIN_BROADCAST_BYTES, wrap_row_in_struct
from tabsheaf.llm.count_filter import (
    MAX_BROADCAST_BYTES,
    KeyCounts,
    count_keys,
    map_with_counts,
    estimate_shard_count,
    short_key_mask,
)
from tabsheaf.llm.word_hashes import HashKeys, hash_shingles
from tabsheaf.llm.workers import tidy
from tabsheaf.plans.graphs import connected_components
from tabsheaf.plans.joins import lookup_join, salted_join
from tabsheaf.plans.scratch import materialize

_SIGNATURE_TYPE = pa.struct(
    {
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "parity": pa.list_(pa.int64()),
    }
)
_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, digest binary, "
    "outline struct<prefix: array<bigint>, n_shared: bigint, parity: array<bigint>>, shared binary"
)
_PARITY_WORDS = 2
_SUFFIX_FILTER_DEPTH = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their sets of `width`-word shingles reaches `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_reached(self, overlap, size, other_size):
        """Check whether `overlap` meets the threshold for these set sizes, using exact arithmetic on integers or columns."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `n_shingles` and `component_id`, the smallest id in its connected component, for each `(doc_id, text)` row.

    Every input row is treated as a separate document and yields one output row, even if its id is null or duplicated.
    Null ids are ignored when choosing `component_id`. Other columns are ignored, and empty input yields no rows.
    """
    grouped = _assign_duplicate_groups(
        _build_profiles(docs, similarity, max_broadcast_bytes), similarity
    )
    return grouped.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by text hash. Rows without words are always kept.
    """
    grouped = _assign_duplicate_groups(
        _build_profiles(docs, similarity, MAX_BROADCAST_BYTES), similarity
    ).where("size > 0")
    duplicate_keys = materialize(
        grouped.groupBy("identity")
        .agg(
            F.expr("bool_or(identity = leader) as leads"), F.count("*").alias("n_rows")
        )
        .where("not leads or n_rows > 1")
        .drop("n_rows")
    )
    rows = wrap_row_in_struct(
        docs, identity=_row_key(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    join_on_key = partial(
        lookup_join,
        on=["identity"],
        spread_by=["identity"],
        max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
    )
    deduplicated = join_on_key(rows, duplicate_keys, how="left_anti")
    canonical_keys = duplicate_keys.where("leads")
    if not canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_on_key(rows, canonical_keys, how="left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as `(left_id, right_id, jaccard)`, and a `(doc_id, set_id)` mapping.

    A set's id is the smallest id among its documents, or null for the empty set. Unlike the groups, this
    result is quadratic in the number of distinct, mutually similar texts.
    """
    profiles = _build_profiles(docs, similarity, MAX_BROADCAST_BYTES)
    nodes = _deduplicate_shingle_sets(profiles)
    postings = _build_postings(nodes, similarity)
    other_postings = postings.select("shingle", F.col("this").alias("other"))
    prefix_matches = salted_join(
        postings, other_postings, ["shingle"], spread_by=["this"]
    ).where("this.node < other.node")
    edges = _verified(
        _filter_candidate_pairs(prefix_matches, similarity),
        _get_shared_shingles(profiles, postings),
        similarity,
    )
    for side, other_side in ("ab", "ba"):
        set_ids = nodes.select(
            F.col("node").alias(side), F.col("leader.doc_id").alias(f"{side}_id")
        )
        edges = lookup_join(edges, set_ids, [side], spread_by=[other_side])
    set_ids = nodes.select("digest", F.col("leader.doc_id").alias("set_id"))
    members = lookup_join(
        profiles.select("doc_id", "node", "digest"),
        set_ids,
        ["digest"],
        "left",
        spread_by=["node"],
    )
    ids = F.sort_array(F.array("a_id", "b_id"))
    pairs = edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")
    return pairs, members.select("doc_id", "set_id")


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a row key that sorts the canonical row of a duplicate group first."""
    return F.struct(
        doc_id.isNull().alias("late"), doc_id.alias("doc_id"), text_hash.alias("hash")
    )


def _build_profiles(
    docs: DataFrame, similarity: SimilarityConfig, max_broadcast_bytes: int
) -> DataFrame:
    """Compute each row's `node` id, the `size` and `digest` of its shingle set, and its potentially shared shingles."""
    rows = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash")
    )
    shingle_fn = partial(hash_shingles, width=similarity.width)
    n_shards = estimate_shard_count(rows)
    # Short keys are sufficient for counting: a collision only overestimates a shingle's frequency.
    key_mask = short_key_mask(n_shards)

    def get_short_keys(texts: pa.Array) -> HashKeys:
        shingles = shingle_fn(texts)
        return HashKeys(shingles.values & key_mask, shingles.bounds)

    repeat_counts = count_keys(rows, get_short_keys, n_shards, discount=1)
    profile_fn = partial(_profile_batch, similarity=similarity)
    profiles = map_with_counts(
        rows,
        repeat_counts,
        shingle_fn,
        profile_fn,
        _PROFILE_SCHEMA,
        key_mask=key_mask,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    row_key = _row_key(F.col("doc_id"), F.col("text_hash"))
    return materialize(
        profiles.withColumns(
            {"node": F.monotonically_increasing_id(), "identity": row_key}
        )
    )


def _profile_batch(
    batch: pa.RecordBatch,
    shingles: HashKeys,
    counts: KeyCounts,
    similarity: SimilarityConfig,
) -> pa.RecordBatch:
    """Build the shingle profile of each document in a batch.

    Unique shingles sort first and match nothing, so they are counted but not stored. `shared` holds
    the rest. The signature, `outline`, holds their count, those within the prefix, and one `parity`
    bit per hash bucket. Both columns are null in the common case where the whole prefix is unique,
    since such a document cannot match another. Each stored shingle has its frequency level in its
    high bits, so numeric order is rarest first.
    """
    (numerator, denominator), n_buckets = similarity.ratio, 64 * _PARITY_WORDS
    digests, signatures, shared_sets = ([None] * len(batch) for _ in range(3))
    for row, (start, size) in enumerate(
        zip(shingles.bounds.tolist(), shingles.sizes.tolist())
    ):
        if not size:
            continue
        hashes = shingles.values[start : start + size]
        levels = counts.levels[start : start + size]
        digests[row] = xxhash.xxh3_128_digest(hashes)
        min_overlap = -(-size * numerator // denominator)
        if (n_in_prefix := np.count_nonzero(levels) - min_overlap + 1) > 0:
            shared = np.sort(
                (levels.astype(np.uint64) << 58 | hashes >> 6)[levels > 0]
            ).view(np.int64)
            parity = np.packbits(
                np.bincount(shared % n_buckets, minlength=n_buckets) & 1
            ).view(np.int64)
            signatures[row], shared_sets[row] = (
                shared[:n_in_prefix],
                len(shared),
                parity,
            ), shared.tobytes()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": shingles.sizes,
            "digest": pa.array(digests, pa.binary()),
            "outline": pa.array(signatures, _SIGNATURE_TYPE),
            "shared": pa.array(shared_sets, pa.binary()),
        }
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set."""
    sets = profiles.where("size > 0").groupBy("digest", "size")
    return materialize(
        sets.agg(
            F.min("node").alias("node"),
            F.min("identity").alias("leader"),
            F.first("outline").alias("outline"),
        )
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index `(shingle, this, hub)` of the nodes that may match another on a prefix shingle.

    `this` holds the node id, its set size, its signature statistics and the number of shingles `before` this one.
    `hub` is the same struct for the node in which the shingle comes earliest, which tends to be the original
    among near-duplicates.
    """
    exploded = nodes.selectExpr(
        "node",
        "size",
        "outline.n_shared",
        "outline.parity",
        "posexplode(outline.prefix)",
    )
    parity = [
        F.col("parity")[word].alias(f"parity_{word}") for word in range(_PARITY_WORDS)
    ]
    this = F.struct(
        F.expr("size - n_shared + pos").alias("before"),
        "size",
        "node",
        "n_shared",
        *parity,
    )
    postings = exploded.select(F.col("col").alias("shingle"), this.alias("this"))
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            F.min("this").alias("hub"),
            F.min("this.size").alias("smallest"),
            F.count("*").alias("n_nodes"),
        )
        .where("n_nodes > 1")
    )
    size = F.col("this.size")
    can_reach_threshold = similarity.is_reached(
        size - F.col("this.before"), size, F.col("smallest")
    )
    candidate_postings = salted_join(
        postings, shingle_stats, ["shingle"], spread_by=["this"]
    ).where(can_reach_threshold)
    return materialize(candidate_postings.select("shingle", "this", "hub"))


def _get_shared_shingles(profiles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the shared shingles of the nodes that have postings."""
    sets = profiles.where("shared is not null").select("node", "size", "shared")
    indexed_nodes = postings.select("this.node").distinct()
    return materialize(
        lookup_join(
            sets,
            indexed_nodes,
            ["node"],
            spread_by=["node"],
            max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
        )
    )


def _filter_candidate_pairs(
    prefix_matches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per `(this, other)` node pair that passes the length, positional and parity filters on any shingle.

    A true match passes the positional filter on its first shared shingle, since none of its overlap
    comes earlier. Each differing parity bit implies a shingle present in only one of the two sets,
    which prunes large clusters of texts that fall just below the threshold.
    """
    this, other = F.col("this"), F.col("other")
    numerator, denominator = similarity.ratio
    length_filter = (
        F.least(this.size, other.size) * denominator
        >= F.greatest(this.size, other.size) * numerator
    )
    hamming_distance = sum(
        F.bit_count(this[f"parity_{n}"].bitwiseXOR(other[f"parity_{n}"]))
        for n in range(_PARITY_WORDS)
    )
    parity_bound = F.shiftright(this.n_shared + other.n_shared - hamming_distance, 1)
    max_overlap = F.least(
        this.size - this.before, other.size - other.before, parity_bound
    )
    candidates = prefix_matches.where(
        length_filter & similarity.is_reached(max_overlap, this.size, other.size)
    )
    pair = F.least(this.node, other.node).alias("a"), F.greatest(
        this.node, other.node
    ).alias("b")
    return candidates.groupBy(*pair).agg(F.min("shingle").alias("shingle"))


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, as `(a, b, jaccard)`."""

    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scalar_cols = (
                batch[name].to_pylist() for name in ("shingle", "a_size", "b_size")
            )
            set_cols = (
                (np.frombuffer(x.as_buffer(), np.uint64) for x in batch[name])
                for name in ("a_set", "b_set")
            )
            jaccard = pa.array(
                [
                    _verify_jaccard(similarity, *pair)
                    for pair in zip(*scalar_cols, *set_cols)
                ],
                pa.float64(),
            )
            yield pa.record_batch(
                {"a": batch["a"], "b": batch["b"], "jaccard": jaccard}
            ).filter(jaccard.is_valid())

    # Detect hot keys on both sides from the candidate pairs alone, before joining the shingle sets.
    pairs = candidates
    for side, other_side in ("ab", "ba"):
        side_sets = sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = salted_join(
            pairs, side_sets, [side], spread_by=[other_side], keys_from=candidates
        )
    return pairs.mapInArrow(verify, "a bigint, b bigint, jaccard double")


def _verify_jaccard(
    similarity: SimilarityConfig,
    shingle: int,
    size: int,
    other_size: int,
    shared: np.ndarray,
    other_shared: np.ndarray,
) -> float | None:
    """Return the Jaccard similarity of two sets that share `shingle`, or None if it is below the threshold."""
    left = memoryview(shared.tobytes()).cast("Q")
    right = memoryview(other_shared.tobytes()).cast("Q")
    i = bisect_left(left, shingle % 2**64)
    j = bisect_left(right, shingle % 2**64)
    max_overlap = (
        min(i, j)
        + 1
        + _overlap_upper_bound(left[i + 1 :], right[j + 1 :], _SUFFIX_FILTER_DEPTH)
    )
    if not similarity.is_reached(max_overlap, size, other_size):
        return None
    overlap = len(np.intersect1d(shared, other_shared, assume_unique=True))
    return (
        overlap / (size + other_size - overlap)
        if similarity.is_reached(overlap, size, other_size)
        else None
    )


def _overlap_upper_bound(left: memoryview, right: memoryview, depth: int) -> int:
    """Compute the suffix filter bound: split both sorted lists at a pivot and bound each side by its shorter part."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    i = len(left) // 2
    j = bisect_left(right, left[i])
    pivot_found = j < len(right) and right[j] == left[i]
    max_overlap_below = _overlap_upper_bound(left[:i], right[:j], depth - 1)
    return (
        max_overlap_below
        + pivot_found
        + _overlap_upper_bound(left[i + 1 :], right[j + pivot_found :], depth - 1)
    )


def _find_components(
    profiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for every node that is not the smallest in its connected component.

    Two passes avoid comparing all pairs in a large cluster of near-duplicates. The first compares each
    node only with the hubs of its shingles, which already connects such a cluster. The second only
    needs pairs that are still disconnected, so at least one node lies outside the hub's component.
    """
    postings = _build_postings(nodes, similarity)
    sets = _get_shared_shingles(profiles, postings)
    non_hub_postings = postings.where("this.node != hub.node")
    hub_pairs = materialize(
        _filter_candidate_pairs(
            non_hub_postings.withColumnRenamed("hub", "other"), similarity
        )
    )
    initial_components = connected_components(_verified(hub_pairs, sets, similarity))

    labelled = _join_component_ids(
        non_hub_postings,
        F.col("this.node"),
        initial_components,
        "own",
        spread_by="shingle",
    )
    labelled = materialize(
        _join_component_ids(
            labelled, F.col("hub.node"), initial_components, "central", spread_by="this"
        )
    )
    disconnected = labelled.where("own != central").selectExpr(
        "shingle", "this as other", "own as foreign"
    )
    prefix_matches = salted_join(
        labelled, disconnected, ["shingle"], spread_by=["this"]
    ).where("own = central or own < foreign")
    remaining_pairs = materialize(
        _filter_candidate_pairs(prefix_matches, similarity).join(
            hub_pairs, ["a", "b"], "left_anti"
        )
    )
    if remaining_pairs.isEmpty():
        return initial_components
    return connected_components(
        _verified(remaining_pairs, sets, similarity)
        .select("a", "b")
        .union(initial_components)
    )


def _join_component_ids(
    df: DataFrame, node: Column, components: DataFrame, name: str, spread_by: str
) -> DataFrame:
    joined = lookup_join(
        df.withColumn("node", node), components, ["node"], "left", spread_by=[spread_by]
    )
    return joined.withColumn(name, F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _assign_duplicate_groups(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `doc_id`, `size`, row key (`identity`) and the key of its group's canonical row (`leader`)."""
    nodes = _deduplicate_shingle_sets(profiles.where("outline is not null"))
    components = _find_components(profiles, nodes, similarity)
    sets = _join_component_ids(
        nodes.select("digest", "node", "leader"),
        F.col("node"),
        components,
        "group",
        "digest",
    )
    sets = materialize(sets)
    canonical_keys = sets.groupBy("group").agg(F.min("leader").alias("leader"))
    canonical_by_digest = salted_join(
        sets.drop("leader"), canonical_keys, ["group"], spread_by=["digest"]
    )
    rows = profiles.select("doc_id", "size", "identity", "node", "digest")
    joined = salted_join(
        rows, canonical_by_digest, ["digest"], "left", spread_by=["node"]
    )
    return joined.select(
        "doc_id", "size", "identity", F.coalesce("leader", "identity").alias("leader")
    )
