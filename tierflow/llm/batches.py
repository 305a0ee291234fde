"""Array helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on a text takes many times its size in memory, so batches are cut into slices of about this size.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these ``lengths`` starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges with these ``starts`` and ``lengths``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs with these ``lengths``, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal ``values`` starts."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def members(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the distinct integer ``labels``, with the rising indices at which it stands."""
    order = np.argsort(labels, kind="stable")
    starts = find_run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about ``size`` bytes each. No text is ever split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    starts = find_run_starts(offsets[:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings between consecutive ``offsets`` of the bytes ``data``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space into the distinct words, each word's index among them, and each text's word count."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    return (
        encoded.dictionary,
        indices[is_word],
        np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()]),
    )
