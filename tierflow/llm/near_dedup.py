"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes ``tables * hashes_per_key`` minhashes per document. Tensored banding instead computes two
small collections of half keys and uses every left/right pair as a table key (Andoni and Indyk 2006; Christiani 2019),
so 144 tables of 4 hashes need 48 minhashes rather than 576. Documents that share a key are candidate pairs, and every
match is verified against the full shingle sets.

The following steps avoid enumerating all pairs in a bucket without missing any that could merge two components:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's representative and compute connected components over the matches.
3. For buckets that still span several components, prune members with too few shingles occurring outside their own
   component. This eliminates documents that only share a passage.
4. Verify the remaining cross-component pairs, unless their parity bitmaps rule out a match (Sandes et al.,
   "Bitmap filter", 2020). Only this check of a few machine words runs between a cluster's outliers and all its members.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.batches import (
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
    split_words,
)
from tierflow.llm.rows import join_results, row_key, text_or_empty, uniform
from tierflow.operators.graph import connected_components
from tierflow.operators.skew import join_lookup
from tierflow.session import MAX_PARALLELISM_CONF, default_settings
from tierflow.sources.scratch import ScratchSpace, materialize

# The multiplier of the SplitMix64 generator's first mixing step.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. The left and right collections each hold ``halves`` half keys of ``hashes_per_half`` minhashes.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 12
    hashes_per_half: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.halves, self.hashes_per_half) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and the percentage at most 100")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard ``similarity`` shares a table key.

        With the default settings, recall is 0.9999 at a similarity of 0.75.
        """
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2

    def reaches(self, intersection: Column, union: Column) -> Column:
        return 100 * intersection.cast("bigint") >= self.percent * union.cast("bigint")


def mark_near_duplicates(
    documents: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding the ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are hashed to 64 bits. A text shorter than the
    shingle width yields one shingle. A text with no words yields none and never matches. Rows with a null id never
    match and are always kept. Rows that share an id are treated as one document, so they are kept or dropped together
    if their texts are equal.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    with ScratchSpace(documents.sparkSession, "minhash") as scratch, default_settings(
        documents.sparkSession, MAX_PARALLELISM_CONF
    ):
        signatures = scratch.store(
            _compute_signatures(texts, config).withColumn("node", F.col("key.doc_id"))
        )
        valid_signatures = signatures.filter(
            (F.col("size") > 0) & F.col("node").isNotNull()
        )
        unique_signatures = scratch.store(
            valid_signatures.groupBy("digest", "size", "left", "right").agg(
                F.min("node").alias("node")
            )
        )
        components = _find_components(
            unique_signatures.drop("digest"), texts, config, scratch
        )

        components_by_digest = unique_signatures.join(
            components, "node", "left"
        ).select("digest", F.coalesce("component", "node").alias("id"))
        component_id = F.when(F.col("node").isNotNull(), F.coalesce("id", "node"))
        results = join_lookup(
            signatures, scratch.store(components_by_digest), ["digest"]
        ).select(
            "key",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )
        return join_results(
            documents, row_key(), materialize(results.distinct(), "near-duplicates")
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )[word_ids]

    # ngram_hashes[n][i] is the hash of the (n + 1)-gram starting at word i.
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append((mixed ^ (mixed >> np.uint64(31))) + word_hashes[length:])

    doc_shingles = []
    for start, count in zip(
        lengths_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        ngram_size = max(min(count, width), 1)
        shingles = np.sort(
            ngram_hashes[ngram_size - 1][start : start + count - ngram_size + 1]
        )
        doc_shingles.append(shingles[find_run_starts(shingles)])
    return doc_shingles


def half_keys(doc_shingles: list[np.ndarray], config: LshConfig) -> np.ndarray:
    """Return the left half keys followed by the right half keys of each shingle set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = np.concatenate(doc_shingles).astype(np.uint32)
    shape = (2 * config.halves, config.hashes_per_half, 2)
    permutations = np.random.default_rng(config.seed).integers(
        2**32, size=shape, dtype=np.uint32
    )

    keys = np.zeros((len(doc_shingles), 2 * config.halves), np.uint64)
    permuted = np.empty_like(values)
    for half_index, coefficients in enumerate(permutations if len(values) else ()):
        key = np.full(len(starts), half_index, np.uint64)
        for multiplier, offset in coefficients:
            np.add(
                np.multiply(values, multiplier | 1, out=permuted), offset, out=permuted
            )
            key = (key + np.minimum.reduceat(permuted, starts)) * _HASH_MULTIPLIER
        keys[sizes > 0, half_index] = key
    return keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. The length
    is a power of two with four to eight bits per shingle, so a longer bitmap can be XOR-folded to match a shorter one.
    """
    num_bits = max(1 << (4 * len(shingles)).bit_length(), 64)
    toggle_counts = np.bincount(
        (shingles >> np.uint64(32)).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(toggle_counts % 2).view(np.int64)


def _compute_signatures(texts: DataFrame, config: LshConfig) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest``, and ``left`` and ``right`` half keys of each row's shingle set."""

    def compute_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                doc_shingles = shingle_sets(batch["text"][rows], config.shingle_words)
                left, right = np.hsplit(half_keys(doc_shingles, config), 2)
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        "size": [len(shingles) for shingles in doc_shingles],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in doc_shingles
                        ],
                        "left": list(left),
                        "right": list(right),
                    }
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        compute_signature_batches,
        f"key {key_type}, size long, digest binary, left array<long>, right array<long>",
    )


def _compute_candidate_shingles(
    texts: DataFrame, nodes: DataFrame, config: LshConfig
) -> DataFrame:
    """Compute ``shingles`` and ``parity`` for ``nodes``. Shingles are recomputed because only candidates need them."""

    def compute_shingle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                doc_shingles = shingle_sets(batch["text"][rows], config.shingle_words)
                shingles = [hashes.view(np.int64) for hashes in doc_shingles]
                bitmaps = list(map(parity_bitmap, doc_shingles))
                yield pa.record_batch(
                    {
                        "node": batch["node"][rows],
                        "shingles": shingles,
                        "parity": bitmaps,
                    }
                )

    texts_by_node = texts.select(F.col("key.doc_id").alias("node"), "text")
    candidate_texts = join_lookup(
        texts_by_node, nodes, ["node"], "left_semi", sieve=True
    )
    return candidate_texts.mapInArrow(
        compute_shingle_batches, "node long, shingles array<long>, parity array<long>"
    )


def _find_components(
    signatures: DataFrame, texts: DataFrame, config: LshConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    bucket_members = _assign_lsh_buckets(signatures, config, scratch)
    representatives = bucket_members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.max_by("node", "rank").alias("other")
    )
    representatives = scratch.store(
        representatives.filter(F.col("members") > 1).drop("members")
    )
    star_edges = join_lookup(
        bucket_members, representatives, ["bucket"], "inner"
    ).filter(F.col("node") != F.col("other"))
    star_edges = scratch.store(star_edges.select("node", "other").distinct())

    node_shingles = scratch.store(
        _compute_candidate_shingles(
            texts, scratch.store(_distinct_nodes(star_edges)), config
        )
    )
    components = connected_components(_confirmed(star_edges, node_shingles, config))

    # A bucket spans several components only if a member is in a different component from its representative.
    labelled_edges = _with_component_label(
        _with_component_label(star_edges, components, "node", "own"),
        components,
        "other",
        "theirs",
    )
    labelled_edges = scratch.store(
        labelled_edges.filter(F.col("own") != F.col("theirs"))
        .select("other")
        .distinct()
    )
    unresolved_nodes = _with_component_label(
        _distinct_nodes(
            join_lookup(star_edges, labelled_edges, ["other"], "left_semi")
        ),
        components,
        "node",
        "group",
    )
    candidates, row_count = scratch.store_counting(
        _filter_candidate_nodes(
            scratch.store(unresolved_nodes), signatures, node_shingles, config, scratch
        )
    )
    if not row_count:
        return components
    pairs = scratch.store(_generate_candidate_pairs(candidates, config, scratch))
    verified_edges, row_count = scratch.store_counting(
        _confirmed(pairs, node_shingles, config)
    )
    return (
        connected_components(verified_edges.union(components))
        if row_count
        else components
    )


def _assign_lsh_buckets(
    signatures: DataFrame, config: LshConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``node`` to one ``bucket`` per table key, skipping keys with a half that no other node shares.

    A node's ``rank`` grows with the number of documents sharing its half keys, so originals outrank edited copies.
    """
    node_half_keys = signatures.select(
        "node", F.posexplode(F.concat("left", "right")).alias("position", "half")
    )
    shared_half_keys = scratch.store(
        node_half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    is_left = F.col("position") < config.halves
    shared_keys_by_node = (
        join_lookup(node_half_keys, shared_half_keys, ["half"], "inner")
        .groupBy("node")
        .agg(
            (F.sum("count") + uniform("node")).alias("rank"),
            F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
        )
    )
    key_pairs = (
        scratch.store(shared_keys_by_node)
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
    )
    return key_pairs.select("node", "rank", F.xxhash64("left", "right").alias("bucket"))


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()


def _with_component_label(
    rows: DataFrame, components: DataFrame, node: str, output_col: str
) -> DataFrame:
    """Look up the component id for the column named by ``node`` and add it as ``output_col``."""
    return join_lookup(rows, components.toDF(node, output_col), [node]).withColumn(
        output_col, F.coalesce(output_col, node)
    )


def _confirmed(
    pairs: DataFrame, node_shingles: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the exact Jaccard threshold. Either join key may be skewed."""
    other_shingles = node_shingles.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    # Shingle sets are too large to broadcast, so skip size estimation.
    pairs_with_other = join_lookup(
        pairs, other_shingles, ["other"], "inner", lookup_bytes=sys.maxsize
    )
    pairs_with_shingles = pairs_with_other.join(node_shingles.hint("merge"), "node")
    intersection_size = F.array_size(
        F.array_intersect("shingles", "other_shingles")
    ).cast("bigint")
    total_size = F.array_size("shingles").cast("bigint") + F.array_size(
        "other_shingles"
    )
    return pairs_with_shingles.filter(
        (100 + config.percent) * intersection_size >= config.percent * total_size
    ).select("node", "other")


def _filter_candidate_nodes(
    nodes: DataFrame,
    signatures: DataFrame,
    node_shingles: DataFrame,
    config: LshConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``nodes`` whose count of shingles ``shared`` with other components is high enough to allow a match."""
    shingles = join_lookup(node_shingles, nodes, ["node"], "inner").select(
        "node", "group", F.explode("shingles").alias("value")
    )
    shingle_flags = shingles.groupBy("value").agg(
        (F.min("group") != F.max("group")).alias("spans")
    )
    shared_shingles = join_lookup(
        shingles,
        scratch.store(shingle_flags.filter("spans").select("value")),
        ["value"],
        "left_semi",
    )
    shared_counts = (
        shared_shingles.groupBy("node", "group")
        .agg(F.count("*").alias("shared"))
        .join(signatures, "node")
    )
    return shared_counts.filter(config.reaches(F.col("shared"), F.col("size"))).join(
        node_shingles.drop("shingles"), "node"
    )


def _generate_candidate_pairs(
    candidates: DataFrame, config: LshConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct cross-component pairs that share a table key and pass the count and bitmap filters."""
    members = candidates.select("*", F.posexplode("left").alias("position", "half"))
    unshared_count = F.col("size") - F.col("shared")
    component_stats = members.groupBy("half", "group").agg(
        F.count("*").alias("members"), F.min(unshared_count).alias("private")
    )
    largest_component = F.max(F.struct("members", "group"))["group"].alias("largest")
    half_key_stats = component_stats.groupBy("half").agg(
        largest_component,
        F.min("private").alias("private"),
        F.count("*").alias("groups"),
    )
    members = join_lookup(
        members,
        scratch.store(half_key_stats.filter(F.col("groups") > 1)),
        ["half"],
        "inner",
    )
    members = scratch.store(
        members.filter(
            config.reaches(F.col("shared"), F.col("size") + F.col("private"))
        )
    )

    # Exclude the largest component from one side of the join to avoid generating pairs within it.
    minority_members = members.filter(F.col("group") != F.col("largest")).select(
        "half", F.struct("*").alias("b")
    )
    joined = join_lookup(
        members.select("half", F.struct("*").alias("a")),
        minority_members,
        ["half"],
        "inner",
    )
    a, b = F.col("a"), F.col("b")
    max_intersection = F.least(a["shared"], b["shared"])
    total_size = a["size"] + b["size"]
    return joined.filter(
        ((a["group"] == a["largest"]) | (a["group"] < b["group"]))
        & config.reaches(max_intersection, total_size - max_intersection)
        & ~F.arrays_overlap(F.slice(a["left"], 1, a["position"]), b["left"])
        & F.arrays_overlap(a["right"], b["right"])
        & (
            (100 + config.percent) * _hamming_distance(a["parity"], b["parity"])
            <= (100 - config.percent) * total_size
        )
    ).select(a["node"].alias("node"), b["node"].alias("other"))


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps. If one is twice as long, it is XOR-folded first."""
    num_words = F.least(F.array_size(left), F.array_size(right))

    def add_word_distance(acc: Column, index: Column) -> Column:
        upper_word = F.coalesce(
            F.get(left, index + num_words), F.get(right, index + num_words), F.lit(0)
        )
        return acc + F.bit_count(
            left[index].bitwiseXOR(right[index]).bitwiseXOR(upper_word)
        )

    return F.aggregate(F.sequence(F.lit(0), num_words - 1), F.lit(0), add_word_distance)
