"""Pack documents into training sequences of multiple context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). A seeded hash partitions the documents into pools of bounded
size, which also mixes the sources. Each pool is then tokenized and packed independently:

1. Assign each document to the smallest tier that fits it. Longer documents first fill whole longest-tier windows.
2. From the longest tier down, start a window with each pending document and fill the rest from the shorter tiers.
3. Sort each tier's windows by attention cost and group them into steps with equal token counts, so that the load is
   balanced across the devices in a step.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierflow.functions.columns import total
from tierflow.llm.batches import SLICE_BYTES, iter_slices
from tierflow.llm.rows import row_key, text_or_empty
from tierflow.llm.tokenizing import CachingEncoder, TokenizerFile, get_cached_encoder

TOKEN_BYTES = 4
POOL_BYTES = 8 * 2**20

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "offset", "doc_tokens"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "step": pa.int64(),
        "device": pa.int32(),
        "pieces": pa.list_(_PIECE_TYPE),
        "tokens": pa.binary(),
    }
)
# Per-document memory overhead excluding the text, so that pools of empty documents are also bounded.
_DOCUMENT_BYTES = 64
_SEQUENCES_PER_BATCH = 512
# Sequence and step ids use this many low bits for a per-pool counter, and the high bits for the pool id.
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingLayout:
    """Context length ``tiers`` and the number of ``devices`` per step. Each tier must evenly divide the next.

    In each step, a device gets one window of the longest tier, or shorter windows with the same total length.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    devices: int = 8

    def __post_init__(self) -> None:
        if min(self.tiers, default=0) < 1 or self.devices < 1:
            raise ValueError(
                "there must be a tier and a device, and sizes must be positive"
            )
        if any(
            longer <= shorter or longer % shorter
            for shorter, longer in pairwise(self.tiers)
        ):
            raise ValueError(
                f"each tier must be a multiple of the one before it, unlike in {self.tiers}"
            )

    def windows_per_step(self, tier: int) -> int:
        return self.devices * self.tiers[-1] // tier


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with pool-local index ``document``."""

    length: int
    document: int
    start: int


Window = list[Piece]
_Document = tuple[int | None, np.ndarray]


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    eos_token_id: int,
    layout: PackingLayout = PackingLayout(),
    *,
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    ``eos_token_id`` is appended to each document, and every token appears in exactly one sequence.

    Each row has a unique ``sequence_id``, its ``tier``, its assigned ``step`` and ``device``, its unpadded ``tokens``
    as little-endian 32-bit integers, and its ``pieces``. Each piece records the ``doc_id``, its ``start`` and
    ``length`` in the document, its ``offset`` in the sequence, and the document's token count as ``doc_tokens``. Pools
    hold about ``pool_bytes`` of text, and only the last few windows of a pool can be shorter than their tier.

    Null or empty text is encoded as just ``eos_token_id``. All rows are packed, including those with null or duplicate
    ids. Other columns are ignored. The output is deterministic for given rows and ``seed``, regardless of partitioning.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        F.xxhash64(F.lit(seed), row_key()).alias("draw"),
    )
    total_bytes = texts.agg(
        total(F.octet_length("text").cast("bigint") + _DOCUMENT_BYTES)
    ).first()[0]
    pooled_texts = texts.withColumn(
        "pool", F.pmod("draw", F.lit(max(math.ceil(total_bytes / pool_bytes), 1)))
    )
    shared_tokenizer = tokenizer.share(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_rows in groupby(
            _tokenize_batches(
                batches, get_cached_encoder(shared_tokenizer), eos_token_id
            ),
            itemgetter(0),
        ):
            sequence_ids = count(pool_id << _POOL_SHIFT)
            step_ids = count(pool_id << _POOL_SHIFT)
            # Duplicate rows always hash to the same pool, so pack skewed pools in bounded batches.
            for doc_batch in _batch_by_token_count(
                map(itemgetter(1), pool_rows), pool_bytes
            ):
                sequences = list(
                    _build_sequences(doc_batch, layout, sequence_ids, step_ids)
                )
                for chunk in _chunks(sequences, _SEQUENCES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, _SEQUENCE_SCHEMA)

    sorted_texts = pooled_texts.repartition("pool").sortWithinPartitions("pool", "draw")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its ``tokens`` and their ``ids_crc32`` checksum."""

    def with_tokens(piece: Column) -> Column:
        start_byte = (piece["offset"] * TOKEN_BYTES + 1).cast("int")
        num_bytes = (piece["length"] * TOKEN_BYTES).cast("int")
        return piece.withField("tokens", F.substring("tokens", start_byte, num_bytes))

    schedule_cols = ["tier", "step", "device"]
    pieces = sequences.select(
        "sequence_id",
        *schedule_cols,
        F.inline_outer(F.transform("pieces", with_tokens)),
    )
    document_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(
        *document_cols, "sequence_id", "offset", *schedule_cols, "tokens"
    )


def plan_steps(
    lengths: Sequence[int], layout: PackingLayout
) -> Iterator[tuple[int, list[Window]]]:
    """Yield each step's tier and windows for the given document ``lengths``, with windows in descending cost order."""
    windows = _fill_windows(lengths, layout.tiers)
    # Merge leftover windows into the next tier, so that only the longest tier can have a partial step.
    for shorter, longer in pairwise(layout.tiers):
        leftover_start = len(windows[shorter]) - len(
            windows[shorter]
        ) % layout.windows_per_step(shorter)
        windows[longer] += [
            list(chain(*chunk))
            for chunk in _chunks(windows[shorter][leftover_start:], longer // shorter)
        ]
        del windows[shorter][leftover_start:]
    for tier in reversed(layout.tiers):
        sorted_windows = sorted(windows[tier], key=attention_cost, reverse=True)
        for step_windows in _chunks(sorted_windows, layout.windows_per_step(tier)):
            yield tier, step_windows


def attention_cost(window: Window) -> int:
    """Estimate a window's attention cost as the sum of its squared piece lengths."""
    return sum(piece.length**2 for piece in window)


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}
        self._tails: set[Piece] = set()

    def put(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self.lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)
        if piece.start:
            self._tails.add(piece)

    def take(self, length: int, index: int = -1) -> Piece:
        piece = self._pieces[length].pop(index)
        self._tails.discard(piece)
        if not self._pieces[length]:
            del self._pieces[length], self.lengths[bisect_left(self.lengths, length)]
        return piece

    def take_for(self, capacity: int) -> Piece:
        """Remove and return the best-fitting piece for a window's remaining ``capacity``.

        Prefer the longest piece that fills the window exactly, alone or with one other piece, then the longest that
        leaves room for another. Split a piece only as a last resort, preferring documents that are already split.
        """
        if capacity in self._pieces:
            return self.take(capacity)
        if candidate_lengths := self.lengths[
            : bisect_right(self.lengths, capacity - self.lengths[0])
        ]:
            pairable_lengths = (
                n
                for n in reversed(candidate_lengths)
                if len(self._pieces.get(capacity - n, ())) > (2 * n == capacity)
            )
            return self.take(next(pairable_lengths, candidate_lengths[-1]))
        if (tail := max(self._tails, default=None)) and tail.length > capacity:
            length, doc_index, start = self.take(
                tail.length, self._pieces[tail.length].index(tail)
            )
        else:
            length, doc_index, start = self.take(self.lengths[-1])
        if length > capacity:
            self.put(Piece(length - capacity, doc_index, start + capacity))
        return Piece(min(length, capacity), doc_index, start)


def _fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[Window]]:
    """Bin-pack documents into windows, keyed by tier. Only the last window created may be partially filled."""
    max_tier, pending = tiers[-1], _PendingPieces()
    windows: dict[int, list[Window]] = {tier: [] for tier in tiers}
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        windows[max_tier] += [
            [Piece(max_tier, doc_index, start)]
            for start in range(0, length - remainder, max_tier)
        ]
        if remainder:
            pending.put(Piece(remainder, doc_index, length - remainder))

    while pending.lengths:
        window = [pending.take(pending.lengths[-1])]
        tier = tiers[bisect_left(tiers, window[0].length)]
        capacity = tier - window[0].length
        while capacity and pending.lengths:
            window.append(pending.take_for(capacity))
            capacity -= window[-1].length
        windows[tier].append(window)
    return windows


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, eos_token_id: int
) -> Iterator[tuple[int, _Document]]:
    eos = np.array([eos_token_id], np.uint32)
    for batch in batches:
        for rows in iter_slices(batch["text"], 2 * SLICE_BYTES):
            chunk = batch[rows]
            tokens = (
                np.concatenate([ids.values.to_numpy(), eos], dtype="<u4")
                for ids in encoder.encode(chunk["text"])
            )
            yield from zip(
                chunk["pool"].to_pylist(), zip(chunk["doc_id"].to_pylist(), tokens)
            )


def _batch_by_token_count(
    documents: Iterable[_Document], max_tokens: int
) -> Iterator[list[_Document]]:
    batch, token_count = [], 0
    for doc_id, tokens in documents:
        if token_count > max_tokens:
            yield batch
            batch, token_count = [], 0
        batch.append((doc_id, tokens))
        token_count += len(tokens) + _DOCUMENT_BYTES // 2
    yield batch


def _build_sequences(
    documents: Sequence[_Document],
    layout: PackingLayout,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[dict]:
    # Assign windows in zigzag order to balance attention cost across devices.
    device_order = [*range(layout.devices), *reversed(range(layout.devices))]
    for tier, windows in plan_steps([len(tokens) for _, tokens in documents], layout):
        step_id = next(step_ids)
        for window_index, window in enumerate(windows):
            pieces, token_slices, offset = [], [], 0
            for length, doc_index, start in window:
                doc_id, tokens = documents[doc_index]
                pieces.append((doc_id, start, length, offset, len(tokens)))
                token_slices.append(tokens[start : start + length])
                offset += length
            values = (
                next(sequence_ids),
                tier,
                step_id,
                device_order[window_index % len(device_order)],
                pieces,
                b"".join(token_slices),
            )
            yield dict(zip(_SEQUENCE_SCHEMA.names, values))


def _chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
