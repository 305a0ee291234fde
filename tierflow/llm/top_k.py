"""Exact top-k maximum inner product search, based on Teflioudi et al., "LEMP" (2015).

Vectors are sorted by norm and split into buckets. Once a query has k results scoring at least ``t``, a match in a
bucket needs a cosine similarity of at least ``t / (|query| * max norm in the bucket)``. If this local threshold exceeds
1, the bucket is pruned. Otherwise candidates are selected either by norm or by the feasible intervals of the query's
largest coordinates, whichever is cheaper, and are then verified by computing their inner products.

The vectors are shuffled once. Queries are broadcast in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierflow.errors import LimitExceededError
from tierflow.functions.columns import is_finite
from tierflow.llm.batches import lengths_to_segment_ids, concat_ranges, find_run_starts
from tierflow.session import MAX_PARALLELISM_CONF, default_settings
from tierflow.sources.scratch import ScratchSpace, materialize

BUCKET_SIZE = 1024
QUERY_BLOCK_BYTES = 32 * 2**20

_FOCUS_COORDINATES = 4
# Approximate cost of checking one candidate individually, relative to one inner product in a matrix multiplication.
_LOOKUP_COST = 8
# Floating-point bounds are widened by this tolerance so that rounding errors never prune a valid result.
_TOLERANCE = 1e-7
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 512, 16_384

_Pairs = tuple[np.ndarray, np.ndarray]


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    bucket_size: int = BUCKET_SIZE,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``vec_id``, ``score`` and one-based ``rank`` of the top ``k`` vectors for each ``query_id``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Ties go to the smaller id.
    ``skip_own_id`` excludes vectors with the same id as the query. Scores are exact 64-bit integers if both embedding
    columns hold integers, and doubles otherwise.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Shorter embeddings are
    zero-padded. ``vectors`` is not deduplicated, so every row is a candidate. Queries are deduplicated by id, keeping
    the lexicographically greatest embedding.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    kind = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    deduped = (
        _filter_valid_vectors(queries, kind)
        .groupBy("vec_id")
        .agg(F.max(F.struct("embedding", "norm")).alias("query"))
    )

    with ScratchSpace(spark, "top-k") as scratch, default_settings(
        spark, MAX_PARALLELISM_CONF
    ):
        sort_cols = [F.desc("norm"), "vec_id"]
        sorted_vectors = (
            _filter_valid_vectors(vectors, kind)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        index = scratch.store(sorted_vectors)
        query_df = scratch.store(deduped.select("vec_id", "query.*"))
        num_queries, width, max_norm = query_df.agg(
            F.count("*"), F.max(F.array_size("embedding")), F.max("norm")
        ).first()
        seed_vectors = (
            index.orderBy(*sort_cols).limit(max(bucket_size, k + 1)).toArrow()
        )
        if (
            kind == "bigint"
            and num_queries
            and len(seed_vectors)
            and max_norm * seed_vectors["norm"][0].as_py() >= 2**63
        ):
            raise LimitExceededError(
                "scores may not fit 64 bits; cast the embeddings to doubles"
            )

        search = _TopKSearch(k, width or 1, kind, skip_own_id, bucket_size)
        num_blocks = max(
            math.ceil(num_queries * 8 * (search.width + 2 * k) / block_bytes), 1
        )
        seeded = search.seed(query_df, spark.sparkContext.broadcast(seed_vectors))
        seeded = seeded.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
        )
        seeded = scratch.store(seeded.sortWithinPartitions("block"))

        block_results = []
        for block in range(num_blocks):
            broadcast = spark.sparkContext.broadcast(
                seeded.filter(F.col("block") == block).toArrow()
            )
            block_results.append(scratch.store(search.best(index, broadcast)))
            broadcast.destroy()
        return materialize(reduce(DataFrame.union, block_results), "top-k")


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    all_finite = F.forall("embedding", lambda x: is_finite(x.cast("double")))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return rows.filter(F.col("vec_id").isNotNull() & all_finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast(f"array<{kind}>").alias("embedding"),
        F.sqrt(squared_norm).alias("norm"),
    )


class Vectors:
    """A matrix of embeddings with ``width`` columns, along with their ids, norms and normalized directions."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, width: int) -> None:
        sizes = pc.list_value_length(rows["embedding"]).to_numpy()
        flat = pc.list_flatten(rows["embedding"]).to_numpy()
        padded = np.zeros((len(rows), max(width, sizes.max(initial=0))), flat.dtype)
        padded[np.arange(padded.shape[1]) < sizes[:, None]] = flat
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.values = padded[:, :width]
        self.directions = self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


class Bucket(Vectors):
    """Vectors with similar norms, sorted by descending norm."""

    def candidates(self, directions: np.ndarray, thresholds: np.ndarray) -> _Pairs:
        """Return a superset of the (query, vector) pairs where ``direction . vector`` meets the query's threshold."""
        min_cosines = np.clip(
            thresholds / max(self.norms[0], np.finfo(float).tiny) - _TOLERANCE, -1, 2
        )
        prefix_sizes = np.searchsorted(
            -self.norms, -thresholds * (1 - _TOLERANCE), side="right"
        )
        prefix_sizes[min_cosines > 1] = 0

        # A negative cosine bound only holds for the vector with the largest norm, so it cannot prune by direction.
        prunable = np.flatnonzero((prefix_sizes > 0) & (min_cosines > 0))
        focus_dims = np.argsort(-np.abs(directions[prunable]), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        low, high = feasible_interval(
            np.take_along_axis(directions[prunable], focus_dims, 1),
            min_cosines[prunable, None],
        )
        starts, sizes = self._inside(focus_dims[:, 0], low[:, 0], high[:, 0])
        use_coords = _LOOKUP_COST * sizes < prefix_sizes[prunable]
        prefix_sizes[prunable[use_coords]] = 0

        query_idx, vec_idx = self._by_coordinates(
            *(arr[use_coords] for arr in (focus_dims, low, high, starts, sizes))
        )
        norm_query_idx, norm_vec_idx = self._by_length(
            directions, thresholds, prefix_sizes
        )
        return np.concatenate(
            [prunable[use_coords][query_idx], norm_query_idx]
        ), np.concatenate([vec_idx, norm_vec_idx])

    @cached_property
    def _sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Vector indices and values sorted per dimension, with the values offset to form a single sorted array."""
        order = np.argsort(self.directions.T, axis=1)
        values = (
            np.take_along_axis(self.directions.T, order, 1)
            + 4 * np.arange(len(order))[:, None]
        )
        return order.ravel(), values.ravel()

    def _inside(
        self, dims: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's start offset in the sorted lists and the number of vectors it contains."""
        starts = np.searchsorted(self._sorted_lists[1], low + 4 * dims)
        return (
            starts,
            np.searchsorted(self._sorted_lists[1], high + 4 * dims, side="right")
            - starts,
        )

    def _by_coordinates(
        self,
        focus_dims: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> _Pairs:
        query_idx = lengths_to_segment_ids(sizes)
        vec_idx = self._sorted_lists[0][concat_ranges(starts, sizes)]
        values = self.directions[vec_idx[:, None], focus_dims[query_idx]]
        feasible = ((low[query_idx] <= values) & (values <= high[query_idx])).all(
            axis=1
        )
        return query_idx[feasible], vec_idx[feasible]

    def _by_length(
        self, directions: np.ndarray, thresholds: np.ndarray, prefix_sizes: np.ndarray
    ) -> _Pairs:
        active = np.flatnonzero(prefix_sizes)
        max_prefix = prefix_sizes.max(initial=0)
        upper_bounds = (
            directions[active] @ self.directions[:max_prefix].T + _TOLERANCE
        ) * self.norms[:max_prefix]
        query_idx, vec_idx = np.nonzero(upper_bounds >= thresholds[active, None])
        return active[query_idx], vec_idx


def feasible_interval(
    coordinates: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coordinate bounds for unit vectors whose cosine similarity to the query is at least ``min_cosines``."""
    angle = np.arccos(np.clip(coordinates, -1, 1))
    radius = np.arccos(min_cosines)
    return (
        np.cos(np.minimum(angle + radius, np.pi)) - _TOLERANCE,
        np.cos(np.maximum(angle - radius, 0)) + _TOLERANCE,
    )


class _TopKResults:
    """The running top-k results for a block of queries, and each query's minimum score for a new result."""

    def __init__(
        self, queries: Vectors, thresholds: np.ndarray, k: int, skip_own_id: bool
    ) -> None:
        self.queries = queries
        self.thresholds = thresholds.copy()
        self.k = k
        self.skip_own_id = skip_own_id
        self.ids = np.zeros((len(thresholds), k), np.int64)
        self.scores = np.zeros((len(thresholds), k), queries.values.dtype)
        self.filled = np.zeros((len(thresholds), k), bool)

    def visit(self, bucket: Bucket) -> None:
        norms = self.queries.norms
        scaled_thresholds = np.divide(
            self.thresholds, norms, out=np.full(len(norms), -np.inf), where=norms > 0
        )
        active = np.flatnonzero(scaled_thresholds * (1 - _TOLERANCE) <= bucket.norms[0])
        for query_start in range(0, len(active), _QUERIES_AT_ONCE):
            batch = active[query_start : query_start + _QUERIES_AT_ONCE]
            query_idx, vec_idx = bucket.candidates(
                self.queries.directions[batch], scaled_thresholds[batch]
            )
            for pair_start in range(0, len(query_idx), _PAIRS_AT_ONCE):
                pair_slice = slice(pair_start, pair_start + _PAIRS_AT_ONCE)
                self._verify(batch[query_idx[pair_slice]], vec_idx[pair_slice], bucket)

    def _verify(
        self, query_idx: np.ndarray, vec_idx: np.ndarray, bucket: Bucket
    ) -> None:
        scores = np.einsum(
            "ij,ij->i", self.queries.values[query_idx], bucket.values[vec_idx]
        )
        ids = bucket.ids[vec_idx]
        accepted = (scores >= self.thresholds[query_idx]) & ~(
            self.skip_own_id & (ids == self.queries.ids[query_idx])
        )
        updated_queries = np.unique(query_idx[accepted])
        filled = self.filled[updated_queries]
        query_idx = np.concatenate(
            [query_idx[accepted], updated_queries[np.nonzero(filled)[0]]]
        )
        scores = np.concatenate(
            [scores[accepted], self.scores[updated_queries][filled]]
        )
        ids = np.concatenate([ids[accepted], self.ids[updated_queries][filled]])

        order = np.lexsort((ids, -scores, query_idx))
        starts = find_run_starts(query_idx[order])
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        top_idx = order[ranks < self.k]
        cells = query_idx[top_idx], ranks[ranks < self.k]
        self.ids[cells], self.scores[cells], self.filled[cells] = (
            ids[top_idx],
            scores[top_idx],
            True,
        )
        full_queries = updated_queries[self.filled[updated_queries, -1]]
        self.thresholds[full_queries] = self.scores[full_queries, -1]


class _TopKSearch:
    """The two Spark passes of a search: seeding the thresholds and scanning the index."""

    def __init__(
        self, k: int, width: int, kind: str, skip_own_id: bool, bucket_size: int
    ) -> None:
        self.k = k
        self.width = width
        self.kind = kind
        self.skip_own_id = skip_own_id
        self.bucket_size = bucket_size

    def seed(self, queries: DataFrame, seed_vectors: Broadcast) -> DataFrame:
        """Add an initial ``threshold`` from the largest-norm vectors, so every task can prune from its first bucket."""

        def add_initial_thresholds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                top_k = _TopKResults(
                    Vectors(batch, self.width),
                    np.full(len(batch), -np.inf),
                    self.k,
                    self.skip_own_id,
                )
                # Start with a small bucket to establish a threshold before most pairs are evaluated.
                for rows in filter(
                    len,
                    (
                        seed_vectors.value[: 8 * self.k],
                        seed_vectors.value[8 * self.k :],
                    ),
                ):
                    top_k.visit(Bucket(rows, self.width))
                yield batch.append_column("threshold", pa.array(top_k.thresholds))

        schema = (
            f"vec_id long, embedding array<{self.kind}>, norm double, threshold double"
        )
        return queries.mapInArrow(add_initial_thresholds, schema)

    def best(self, index: DataFrame, block: Broadcast) -> DataFrame:
        """Return the ranked top-k results for one ``block`` of seeded queries."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = Vectors(block.value, self.width)
            top_k = _TopKResults(
                queries, block.value["threshold"].to_numpy(), self.k, self.skip_own_id
            )
            for batch in batches:
                for start in range(0, len(batch), self.bucket_size):
                    top_k.visit(
                        Bucket(batch[start : start + self.bucket_size], self.width)
                    )
            filled_idx = np.nonzero(top_k.filled)
            columns = [
                queries.ids[filled_idx[0]],
                top_k.ids[filled_idx],
                top_k.scores[filled_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        # The index is sorted by norm, so predicate pushdown skips files whose norms are too small for every query.
        thresholds = block.value["threshold"].to_numpy()
        norms = block.value["norm"].to_numpy()
        min_norm = np.min(
            np.maximum(thresholds, 0) / np.where(norms > 0, norms, 1), initial=np.inf
        ) * (1 - _TOLERANCE)
        candidates = index.filter(F.col("norm") >= float(min_norm))
        local_top_k = candidates.mapInArrow(
            search_partition, f"query_id long, vec_id long, score {self.kind}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return local_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self.k)
