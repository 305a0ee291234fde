"""Build per-language vocabularies of any size and encode texts as word IDs."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.columns import total
from tierflow.llm import kneser_ney as kn
from tierflow.llm.batches import SLICE_BYTES, members, iter_slices, split_words
from tierflow.operators.skew import BROADCAST_BYTES, join_lookup
from tierflow.sources.scratch import ScratchSpace

# Number of hash blocks per language and frequency band used when assigning word IDs.
_NUM_BLOCKS = 256


class EncodedBatch(NamedTuple):
    """Encoded documents in one language, with their non-text columns in ``rows`` and word counts in ``lengths``.

    ``ids`` holds the concatenated vocabulary IDs of all documents. ``words`` holds the same sequence as batch-local
    indices, which also distinguish between out-of-vocabulary words.
    """

    lang: str
    rows: pa.StructArray
    lengths: np.ndarray
    ids: np.ndarray
    words: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``lang``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, unique_words, word_indices, _ in _tokenize_batches(batches):
            counts = np.bincount(word_indices, minlength=len(unique_words))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_words)),
                    "word": unique_words,
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def assign_word_ids(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add a contiguous ``id`` within each language. Frequent words get small IDs, which compress well.

    IDs are assigned per block to avoid shuffling a language's whole vocabulary into one task.
    """
    words = words.withColumn(
        "block",
        F.pmod(F.xxhash64("word"), F.lit(_NUM_BLOCKS))
        - _NUM_BLOCKS * F.length(F.bin("count")),
    )
    block_sizes = words.groupBy("lang", "block").agg(F.count("*").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("lang").orderBy("block")) - F.col(
        "size"
    )
    start_ids = scratch.store(
        block_sizes.select("lang", "block", (offset + kn.FIRST_WORD).alias("first"))
    )
    ranked = words.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("lang", "block").orderBy("word")) - 1,
    )
    joined = join_lookup(ranked, start_ids, ["lang", "block"], "inner")
    return joined.select(
        "lang", "word", "count", (F.col("first") + F.col("place")).alias("id")
    )


class VocabularyEncoder:
    """Encodes words as IDs from ``vocabulary``, using a broadcast if it is small and a join otherwise."""

    def __init__(self, vocabulary: DataFrame, scratch: ScratchSpace) -> None:
        self._vocabulary = vocabulary.select("lang", "word", "id")
        self._scratch = scratch
        self._shared = None
        # Each word needs 8 extra bytes for its string offset and ID.
        if (
            vocabulary.agg(total(F.octet_length("word") + 8)).first()[0]
            <= BROADCAST_BYTES
        ):
            self._shared = vocabulary.sparkSession.sparkContext.broadcast(
                _group_by_language(self._vocabulary.toArrow())
            )

    def map(
        self,
        texts: DataFrame,
        func: Callable[[EncodedBatch], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Encode ``texts`` in slices of bounded size and apply ``func`` to each slice."""
        broadcast_vocab = self._shared

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded in (
                _unpack_batches(batches)
                if broadcast_vocab is None
                else _encode_batches(batches, broadcast_vocab.value)
            ):
                yield from func(encoded)

        return (self._joined(texts) if broadcast_vocab is None else texts).mapInArrow(
            process_partition, schema
        )

    def _joined(self, texts: DataFrame) -> DataFrame:
        """Return one row per slice with the IDs of its ``known`` words. Words are deduplicated per slice to avoid hot keys."""
        row_type = texts.drop("text").schema.simpleString()
        schema = f"lang string, rows array<{row_type}>, spellings array<string>, lengths array<long>, words array<binary>"
        packed = texts.mapInArrow(_pack_batches, schema).withColumn(
            "slice", F.monotonically_increasing_id()
        )
        # Materialize so that the generated slice IDs match on both sides of the join.
        packed = self._scratch.store(packed)
        slice_words = packed.select(
            "slice", "lang", F.posexplode("spellings").alias("place", "word")
        )
        matched = slice_words.join(self._vocabulary.hint("merge"), ["lang", "word"])
        ids_by_slice = matched.groupBy("slice").agg(
            F.collect_list(F.struct("place", "id")).alias("known")
        )
        return packed.drop("spellings").join(
            ids_by_slice.hint("merge"), "slice", "left"
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.StructArray, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the language, non-text columns and :func:`split_words` output for each size-bounded, single-language slice."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for span in iter_slices(lang_batch["text"], 2 * SLICE_BYTES):
                yield lang.as_py(), lang_batch[span].drop_columns(
                    ["text"]
                ).to_struct_array(), *split_words(lang_batch[span]["text"])


def _group_by_language(vocabulary: pa.Table) -> dict[str, tuple[pa.Array, pa.Array]]:
    """Map each language to its words and their IDs."""
    langs, words, ids = (
        vocabulary[name].combine_chunks() for name in ("lang", "word", "id")
    )
    langs, ids = langs.dictionary_encode(), ids.cast(pa.uint32())
    groups = members(langs.indices.to_numpy())
    return {
        langs.dictionary[lang].as_py(): (words.take(indices), ids.take(indices))
        for lang, indices in groups
    }


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabularies: dict
) -> Iterator[EncodedBatch]:
    for lang, rows, unique_words, word_indices, lengths in _tokenize_batches(batches):
        vocab_words, ids = vocabularies.get(
            lang, (pa.array([], pa.string()), pa.array([], pa.uint32()))
        )
        ids = ids.take(
            pc.index_in(unique_words, vocab_words.cast(unique_words.type))
        ).fill_null(kn.UNKNOWN)
        yield EncodedBatch(
            lang, rows, lengths, ids.to_numpy()[word_indices], word_indices
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows, unique_words, word_indices, lengths in _tokenize_batches(batches):
        arrays = {"rows": rows, "spellings": unique_words, "lengths": pa.array(lengths)}
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        yield pa.record_batch(
            {"lang": [lang], **list_columns, "words": [kn.compress(word_indices)]}
        )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            lengths = row["lengths"].values.to_numpy()
            word_indices = kn.decompress(row["words"].as_py(), lengths.sum())
            ids = np.full(word_indices.max(initial=0) + 1, kn.UNKNOWN, np.uint32)
            if (matches := row["known"].values) is not None:
                ids[matches.field("place").to_numpy()] = (
                    matches.field("id").cast(pa.uint32()).to_numpy()
                )
            yield EncodedBatch(
                row["lang"].as_py(),
                row["rows"].values,
                lengths,
                ids[word_indices],
                word_indices,
            )
