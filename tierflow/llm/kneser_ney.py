"""Per-shard computations for an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

N-grams are stored as the columns of an array of word ids. The rows hold the context, nearest word first, followed by
the predicted word. Counts are sharded by the nearest context word. All shorter contexts start with the same word, so
a shard can derive its lower orders and score its n-grams independently, given the language's discounts and unigrams.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tierflow.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

# Reserved ids for document boundaries and out-of-vocabulary words. Vocabulary ids start at FIRST_WORD.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2

# Conventional discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def extract_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Extract one n-gram per word and per document end from concatenated ``ids``, given the document ``lengths``."""
    starts = lengths_to_offsets(lengths + order)[:-1] + order - 1
    padded = np.full(len(ids) + order * len(lengths), BOUNDARY, np.uint32)
    padded[concat_ranges(starts, lengths)] = ids
    target_positions = concat_ranges(starts, lengths + 1)
    return np.stack(
        [padded[target_positions - distance] for distance in (*range(1, order), 0)]
    )


def get_shard_ids(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each n-gram's shard id. Shard 0 is reserved for the unknown-word context, which can be a hot key."""
    return np.where(ngrams[0] == UNKNOWN, 0, 1 + ngrams[0] % (num_shards - 1)).astype(
        np.min_scalar_type(num_shards)
    )


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode ``ngrams`` as order-preserving integer keys, replacing a prefix with its rank if 64 bits would overflow."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for words in ngrams:
        if _bits(keys) + _bits(words) > 64:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = (keys << np.uint64(_bits(words))) | words
    return keys


def aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``ngrams`` with their summed ``counts``, or their frequencies if none are given."""
    keys = sort_keys(ngrams)
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    sums = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[sort_indices], starts)
    )
    return ngrams.take(sort_indices[starts], axis=1), sums


def orders(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted n-grams and counts of each order, from the highest down to this shard's partial unigrams.

    Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    """
    yield ngrams, counts
    while len(ngrams) > 1:
        ngrams, counts = aggregate_counts(np.delete(ngrams, -2, axis=0))
        yield ngrams, counts


def counts_of_counts(counts: np.ndarray) -> list[int]:
    """Return the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    return [int(np.count_nonzero(counts == count)) for count in (1, 2, 3, 4)]


def discounts(histogram: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from one order's :func:`counts_of_counts`."""
    if min(histogram) > 0:
        scale = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimated = [
            count - (count + 1) * scale * histogram[count] / histogram[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimated) > 0:
            return np.array([0.0, *estimated])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return unigram probabilities, interpolated with the uniform distribution over all word ids."""
    word_discounts = discounts(counts_of_counts(counts))[np.minimum(counts, 3)]
    return (counts - word_discounts + word_discounts.sum() / len(counts)) / counts.sum()


class NgramOrder:
    """Discounted n-gram probabilities and per-context backoff weights for one order above unigrams."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discount: np.ndarray
    ) -> None:
        starts = find_run_starts(sort_keys(ngrams[:-1]))
        parent_starts = find_run_starts(sort_keys(ngrams[:-2, starts]))
        self._counts, self._discount = counts, discount
        self._keys = _pack_keys(
            lengths_to_segment_ids(np.diff(starts, append=len(counts))), ngrams[-1]
        )
        self._contexts = _pack_keys(
            lengths_to_segment_ids(np.diff(parent_starts, append=len(starts))),
            ngrams[-2, starts],
        )
        self._totals = np.add.reduceat(counts, starts)
        self._left_over = np.add.reduceat(discount[np.minimum(counts, 3)], starts)

    def extend(
        self, parent_ids: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the lower-order contexts ``parent_ids`` extended by ``words``. Return context ids and a found mask."""
        return _search_sorted(self._contexts, _pack_keys(parent_ids, words))

    def interpolate(
        self, context_ids: np.ndarray, words: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probabilities of ``words`` given ``context_ids``, interpolated with ``lower_order_probs``."""
        indices, found = _search_sorted(self._keys, _pack_keys(context_ids, words))
        counts = self._counts[indices] * found
        discounted_counts = counts - self._discount[np.minimum(counts, 3)]
        return (
            discounted_counts + self._left_over[context_ids] * lower_order_probs
        ) / self._totals[context_ids]


def interpolate_probabilities(
    ngrams: np.ndarray, unigrams: np.ndarray, higher_orders: Sequence[NgramOrder]
) -> np.ndarray:
    """Return the probability of each n-gram's last word, interpolating ``higher_orders`` from bigrams up.

    An unseen context backs off to the lower-order probability unchanged.
    """
    _, unique_indices, inverse = np.unique(
        sort_keys(ngrams), return_index=True, return_inverse=True
    )
    *context_rows, words = ngrams.take(unique_indices, axis=1)
    probs = unigrams[words]
    context_ids = np.zeros(len(words), np.int64)
    seen = np.ones(len(words), bool)
    for order, context_words in zip(higher_orders, context_rows):
        context_ids, found = order.extend(context_ids, context_words)
        seen &= found
        probs[seen] = order.interpolate(context_ids[seen], words[seen], probs[seen])
    return probs[inverse]


def predicts_unknown(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[-1] == UNKNOWN


def compress(values: np.ndarray) -> list[bytes]:
    """Split non-negative ``values`` into byte planes and compress them with zstd.

    A value's leading byte is far more predictable than later ones, so each plane stores the two kinds separately.
    """
    planes, is_leading = [], np.ones(len(values), bool)
    for shift in reversed(range(0, max(_bits(values), 1), 8)):
        plane = (values >> shift).astype(np.uint8)
        planes += [
            pa.compress(plane[mask].tobytes(), "zstd", asbytes=True)
            for mask in (is_leading, ~is_leading)
        ]
        is_leading &= plane == 0
    return planes


def decompress(planes: Sequence[bytes], count: int) -> np.ndarray:
    """Decode ``count`` values from the output of :func:`compress`."""
    values = np.zeros(count, np.int64)
    plane = np.empty(count, np.uint8)
    for buffer_pair in zip(planes[::2], planes[1::2]):
        for mask, buffer in zip((values == 0, values != 0), buffer_pair):
            plane[mask] = np.frombuffer(
                pa.decompress(buffer, np.count_nonzero(mask), "zstd", asbytes=True),
                np.uint8,
            )
        values = (values << 8) | plane
    return values


def compress_ngrams(ngrams: np.ndarray) -> list[list[bytes]]:
    """Compress each row. The nearest context words are mostly ascending, so that row is delta-encoded."""
    return [
        compress(row) for row in (np.diff(ngrams[0], prepend=np.uint32(0)), *ngrams[1:])
    ]


def decompress_ngrams(rows: Sequence[Sequence[bytes]], count: int) -> np.ndarray:
    """Decode ``count`` n-grams from the output of :func:`compress_ngrams`."""
    deltas, *other_rows = (
        decompress(planes, count).astype(np.uint32) for planes in rows
    )
    return np.stack([np.cumsum(deltas, dtype=np.uint32), *other_rows])


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _pack_keys(context_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (context_ids << 32) | words


def _search_sorted(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` for ``query_keys``. Return the indices and a found mask."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys
