"""Train one n-gram model per language, and score a corpus by joining it with the sharded counts.

A task holds at most one shard's counts and its language's unigrams. Document n-grams are shuffled to their shards
and joined with the counts there, then their log probabilities are summed by document. They are shuffled in compressed
blocks, at a few bytes per n-gram, since one row per n-gram would be several times the size of the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierflow.functions.columns import total
from tierflow.llm import kneser_ney as kn
from tierflow.llm.batches import (
    members,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
)
from tierflow.llm.rows import row_key, text_or_empty
from tierflow.llm.vocabulary import (
    EncodedBatch,
    VocabularyEncoder,
    count_words,
    assign_word_ids,
)
from tierflow.operators.skew import join_lookup
from tierflow.session import default_settings, get_shuffle_partitions
from tierflow.sources.scratch import ScratchSpace, materialize

# Assumed number of distinct out-of-vocabulary words. They share the unknown word's probability equally.
UNSEEN_WORDS = 1_000_000
# Target maximum number of n-grams sent to one task for one shard.
NGRAMS_PER_SALT = 50_000_000
# Documents are split across this many sequential passes, so only one pass's n-grams are on disk at a time.
SCORING_PASSES = 2

# Spark would otherwise keep the shuffle files of a finished job until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# Each salt replicates its shard, so another is added only once the load per salt exceeds this multiple of the shard size.
_LOAD_PER_REPLICA = 2
_LOAD_SAMPLE_DOCUMENTS = 2_000
_SHARD_KEYS = ["lang", "shard"]
_PACKED_FIELDS = {
    "size": pa.int64(),
    "ngrams": pa.list_(pa.list_(pa.binary())),
    "counts": pa.list_(pa.binary()),
}
# Statistics shared by all shards of a language: each order's counts of counts (for the discounts) and the unigrams.
_SUMMARY_FIELDS = {
    "seen": pa.list_(pa.list_(pa.int64())),
    "unigrams": pa.struct(_PACKED_FIELDS),
}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "shard": pa.int64(), **_PACKED_FIELDS}
)
_SHARD_SCHEMA = pa.schema([*_PARTIAL_COUNTS_SCHEMA, *_SUMMARY_FIELDS.items()])
_LANGUAGE_SUMMARY_SCHEMA = pa.schema({"lang": pa.string(), **_SUMMARY_FIELDS})
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram ``order`` and the number of ``shards`` for each language's counts.

    Training increases the shard count until the largest language has one shard per ``shard_words`` words of text.

    A language's vocabulary is every word that occurs more than once in its training text, with no limit on size or
    word length. Words that occur once map to the unknown word, which gives the model its out-of-vocabulary probability.
    Words are case-sensitive and include their punctuation.
    """

    order: int = 3
    shards: int = 8
    shard_words: int = 10_000_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.shards < 2:
            raise ValueError("use an order of at least 2, and at least two shards")

    def sized_for(self, words: int) -> "NgramSettings":
        """Return a copy of these settings with enough shards for the given number of ``words``."""
        return replace(
            self, shards=max(self.shards, math.ceil(words / self.shard_words))
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model, stored as the ``vocabulary``, ``counts`` and ``summaries`` tables under ``path``."""

    path: str
    settings: NgramSettings = NgramSettings()

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/vocabulary")

    def counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/counts")

    def summaries(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/summaries")


def language_or_default() -> Column:
    """Return ``lang`` as a string. Nulls become the empty string, which is treated as a separate language."""
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def train(
    trusted_documents: DataFrame, path: str, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Count every n-gram in ``trusted_documents`` by ``lang``, and write the model to the new directory ``path``.

    Nothing is sampled or pruned, so the counts and the number of shards grow with the corpus. All distinct n-grams with
    the same nearest context word share a shard, which must fit in a task's memory along with one count per word.
    """
    spark = trusted_documents.sparkSession
    texts = trusted_documents.select(
        language_or_default().alias("lang"), text_or_empty().alias("text")
    )

    def count_ngrams(batch: EncodedBatch) -> Iterator[pa.RecordBatch]:
        ngrams, counts = kn.aggregate_counts(
            kn.extract_ngrams(batch.ids, batch.lengths, settings.order)
        )
        shard_groups = members(kn.get_shard_ids(ngrams, settings.shards))
        yield pa.RecordBatch.from_pylist(
            [
                _to_shard_row(batch.lang, shard, ngrams[:, indices], counts[indices])
                for shard, indices in shard_groups
            ]
        )

    def merge_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_counts(
            partial for batch in batches for partial in batch.to_pylist()
        )
        *higher_orders, (words, continuation_counts) = kn.orders(ngrams, counts)
        summary = {
            "seen": [
                kn.counts_of_counts(order_counts) for _, order_counts in higher_orders
            ],
            "unigrams": _serialize_counts(words, continuation_counts),
        }
        row = _to_shard_row(*(value.as_py() for value in shard_key), ngrams, counts)
        yield pa.RecordBatch.from_pylist([row | summary], _SHARD_SCHEMA)

    with ScratchSpace(spark, "words") as scratch, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        word_counts = scratch.store(count_words(texts))
        assign_word_ids(word_counts.where(F.col("count") > 1), scratch).write.parquet(
            f"{path}/vocabulary"
        )
        language_sizes = word_counts.groupBy("lang").agg(F.sum("count").alias("words"))
        settings = settings.sized_for(
            language_sizes.agg(F.max("words")).first()[0] or 0
        )
        model = NgramModel(path, settings)
        vocabulary = model.vocabulary(spark)
        languages_with_vocabulary = vocabulary.where(
            F.col("id") == kn.FIRST_WORD
        ).select("lang")
        texts = join_lookup(texts, languages_with_vocabulary, ["lang"], "left_semi")
        counts_by_shard = (
            VocabularyEncoder(vocabulary, scratch)
            .map(texts, count_ngrams, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA))
            .groupBy(*_SHARD_KEYS)
        )
        counts_by_shard.applyInArrow(
            merge_shard, from_arrow_schema(_SHARD_SCHEMA)
        ).write.parquet(f"{path}/counts")
    summaries_by_language = (
        model.counts(spark).select("lang", "seen", "unigrams").groupBy("lang")
    )
    summaries_by_language.applyInArrow(
        _merge_summaries, from_arrow_schema(_LANGUAGE_SUMMARY_SCHEMA)
    ).write.parquet(f"{path}/summaries")
    return model


def score(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``lang`` and three text metrics per distinct row, with ``row_key(language_or_default())`` as its ``key``.

    ``words`` is the word count. ``log_perplexity`` is the mean negative natural log probability of the words and the
    end-of-document token; it is null for languages without a model. ``repetition`` is the fraction of word trigrams
    that repeat an earlier one.
    """
    spark = documents.sparkSession
    settings = model.settings
    texts = documents.select(
        row_key(language_or_default()).alias("key"),
        language_or_default().alias("lang"),
        text_or_empty().alias("text"),
    )

    def join_shard(requests: pa.Table, counts: pa.Table) -> pa.Table:
        shard = {
            name: value
            for row in counts.to_pylist()
            for name, value in row.items()
            if value is not None
        }
        return _answer(requests, shard)

    with ScratchSpace(spark, "lanes") as scratch, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        encoder = VocabularyEncoder(model.vocabulary(spark), scratch)
        # Replicate hot shards across several salts (the "lane" column). Each input partition sends its requests to one.
        salt_counts = scratch.store(
            _estimate_salt_counts(texts, model, encoder, scratch)
        )
        salt = F.spark_partition_id() % F.coalesce(
            "lanes", F.lit(get_shuffle_partitions(spark))
        )
        # Each salt gets the language summary and the shard counts as two rows, since joining them would need a shuffle.
        summaries = join_lookup(salt_counts, model.summaries(spark), ["lang"], "inner")
        counts = join_lookup(
            model.counts(spark).drop(*_SUMMARY_FIELDS),
            salt_counts,
            _SHARD_KEYS,
            "inner",
        )
        replicas = summaries.unionByName(counts, allowMissingColumns=True)
        replicas = replicas.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
        # Both sides of the cogroup derive from salt_counts, so re-alias the columns to avoid ambiguous references.
        replicas = replicas.select(
            *(F.col(name).alias(name) for name in replicas.columns)
        )
        key_type = texts.schema["key"].dataType.simpleString()

        def run_scoring_pass(pass_index: int) -> DataFrame:
            pass_texts = texts.where(
                F.pmod(F.xxhash64("key"), F.lit(SCORING_PASSES)) == pass_index
            )
            requests = join_lookup(
                _build_lookup_requests(pass_texts, encoder, settings),
                salt_counts,
                _SHARD_KEYS,
            ).withColumn("lane", salt)
            partial_sums = requests.groupBy(*_SHARD_KEYS, "lane").cogroup(
                replicas.groupBy(*_SHARD_KEYS, "lane")
            )
            partial_sums = partial_sums.applyInArrow(
                join_shard,
                f"key {key_type}, lang string, ends int, ngrams int, repeats int, log_probability float",
            )
            # Duplicate rows share a key and each contributes one document end, so sum("ends") is the number of copies.
            ngram_count = F.sum("ngrams")
            scores = partial_sums.groupBy("key", "lang").agg(
                (ngram_count / F.sum("ends") - 1).cast("bigint").alias("words"),
                (-F.sum("log_probability") / ngram_count).alias("log_perplexity"),
                (F.sum("repeats") / ngram_count).alias("repetition"),
            )
            return materialize(scores, "perplexities")

        return reduce(DataFrame.union, map(run_scoring_pass, range(SCORING_PASSES)))


def _serialize_counts(ngrams: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "size": len(counts),
        "ngrams": kn.compress_ngrams(ngrams),
        "counts": kn.compress(counts),
    }


def _to_shard_row(
    lang: str, shard: int, ngrams: np.ndarray, counts: np.ndarray
) -> dict:
    return {"lang": lang, "shard": shard, **_serialize_counts(ngrams, counts)}


def _deserialize_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return kn.decompress_ngrams(row["ngrams"], row["size"]), kn.decompress(
        row["counts"], row["size"]
    )


def _merge_counts(partial_counts: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Sum serialized partial counts. To bound memory, merge whenever the pending counts outgrow the merged result."""
    buffer = []
    for partial in partial_counts:
        buffer.append(_deserialize_counts(partial))
        if sum(len(counts) for _, counts in buffer) > 2 * len(buffer[0][1]):
            buffer = [kn.aggregate_counts(*map(np.hstack, zip(*buffer)))]
    return kn.aggregate_counts(*map(np.hstack, zip(*buffer)))


def _merge_summaries(
    lang: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one language's shard summaries. The result is bounded by vocabulary size, regardless of shard count."""
    counts_of_counts, unigrams = 0, []
    for batch in batches:
        counts_of_counts += np.sum(batch["seen"].to_pylist(), axis=0)
        unigrams = [
            _serialize_counts(
                *_merge_counts([*unigrams, *batch["unigrams"].to_pylist()])
            )
        ]
    yield pa.record_batch(
        [[lang[0].as_py()], [counts_of_counts.tolist()], unigrams],
        _LANGUAGE_SUMMARY_SCHEMA,
    )


def _all_shards(spark: SparkSession, model: NgramModel) -> DataFrame:
    """Return every (``lang``, ``shard``) pair in the model, including empty shards."""
    shard_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(model.settings.shards - 1))
    return model.summaries(spark).select("lang", F.explode(shard_ids).alias("shard"))


def _estimate_salt_counts(
    texts: DataFrame,
    model: NgramModel,
    encoder: VocabularyEncoder,
    scratch: ScratchSpace,
) -> DataFrame:
    """Estimate each shard's salt count (``lanes``) per pass from a sample. This affects load balance, never scores."""
    fraction = min(1.0, _LOAD_SAMPLE_DOCUMENTS / max(texts.count(), 1))
    sampled_requests = _build_lookup_requests(
        texts.sample(fraction, seed=0), encoder, model.settings
    )
    loads = sampled_requests.groupBy(*_SHARD_KEYS).agg(
        (F.sum("size") / fraction / SCORING_PASSES).alias("load")
    )
    sizes = model.counts(texts.sparkSession).select(*_SHARD_KEYS, "size")
    shards = _all_shards(texts.sparkSession, model).join(sizes, _SHARD_KEYS, "left")
    loads = scratch.store(shards.join(loads, _SHARD_KEYS, "left"))
    load_per_partition = loads.agg(total("load")).first()[0] / get_shuffle_partitions(
        texts.sparkSession
    )
    load_per_salt = F.least(
        F.greatest(F.lit(load_per_partition), _LOAD_PER_REPLICA * F.col("size")),
        F.lit(NGRAMS_PER_SALT),
    )
    salt_count = F.coalesce(F.ceil(F.try_divide("load", load_per_salt)), F.lit(1))
    return loads.select(*_SHARD_KEYS, salt_count.cast("int").alias("lanes"))


def _build_lookup_requests(
    texts: DataFrame, encoder: VocabularyEncoder, settings: NgramSettings
) -> DataFrame:
    """Build one request per batch and shard: compressed ``ngrams`` and their source ``documents``, in the same order."""

    def split_by_shard(batch: EncodedBatch) -> Iterator[pa.RecordBatch]:
        lengths = batch.lengths
        ngrams = kn.extract_ngrams(batch.ids, lengths, settings.order)
        repeats = _count_repeated_trigrams(batch.words, lengths)
        shard_ids = kn.get_shard_ids(ngrams, settings.shards)
        doc_ids = lengths_to_segment_ids(lengths + 1).astype(np.uint32)
        end_shard_ids = shard_ids[lengths_to_offsets(lengths + 1)[1:] - 1]
        for shard, indices in members(shard_ids):
            starts = find_run_starts(doc_ids[indices])
            source_doc_ids = doc_ids[indices[starts]]
            ends = (end_shard_ids[source_doc_ids] == shard).astype(np.int32)
            sizes = np.diff(starts, append=len(indices)).astype(np.int32)
            columns = [
                batch.rows.field("key").take(source_doc_ids),
                ends,
                sizes,
                ends * repeats[source_doc_ids],
            ]
            doc_metadata = pa.StructArray.from_arrays(
                columns, ["key", "ends", "ngrams", "repeats"]
            )
            # Order within a document does not matter, and sorted contexts compress far better.
            sort_indices = np.argsort(
                kn.sort_keys(np.stack([doc_ids[indices], ngrams[0, indices]]))
            )
            request = {"lang": [batch.lang], "shard": [shard], "size": [len(indices)]}
            request["ngrams"] = [
                kn.compress_ngrams(ngrams.take(indices[sort_indices], axis=1))
            ]
            yield pa.record_batch(
                {
                    **request,
                    "documents": pa.ListArray.from_arrays(
                        [0, len(doc_metadata)], doc_metadata
                    ),
                }
            )

    document_type = f"struct<key: {texts.schema['key'].dataType.simpleString()}, ends: int, ngrams: int, repeats: int>"
    schema = f"lang string, shard long, size long, ngrams array<array<binary>>, documents array<{document_type}>"
    return encoder.map(texts, split_by_shard, schema)


def _count_repeated_trigrams(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the word trigrams in each document that repeat an earlier one."""
    doc_ids = lengths_to_segment_ids(lengths)
    trigram_starts = np.flatnonzero(doc_ids[:-2] == doc_ids[2:])
    hashes = np.zeros(len(trigram_starts), np.uint64)
    for offset in range(3):
        hashes = (
            hashes + words[trigram_starts + offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    hash_bits = np.uint64(64 - len(lengths).bit_length())
    keys = np.sort(
        (doc_ids[trigram_starts].astype(np.uint64) << hash_bits)
        | (hashes >> (np.uint64(64) - hash_bits))
    )
    repeat_doc_ids = keys[1:][keys[1:] == keys[:-1]] >> hash_bits
    return np.bincount(repeat_doc_ids.astype(np.int64), minlength=len(lengths)).astype(
        np.int32
    )


def _answer(requests: pa.Table, shard: dict) -> pa.Table:
    """Score one salt's ``requests`` against its ``shard``, summing log probabilities by document (null if no model)."""
    results = pa.Table.from_struct_array(
        pc.list_flatten(requests["documents"]).combine_chunks()
    )
    lang = requests["lang"][0].as_py() if len(requests) else ""
    results = results.append_column("lang", pa.repeat(lang, len(results)))
    if not (shard and len(requests)):
        return results.append_column(
            "log_probability", pa.nulls(len(results), pa.float32())
        )

    unigrams, higher_orders = _estimate_probabilities(shard)
    sums = []
    for planes, size, doc_metadata in zip(
        requests["ngrams"], requests["size"], requests["documents"]
    ):
        ngrams = kn.decompress_ngrams(planes.as_py(), size.as_py())
        log_probs = np.log(
            kn.interpolate_probabilities(ngrams, unigrams, higher_orders)
        ) - math.log(UNSEEN_WORDS) * kn.predicts_unknown(ngrams)
        sums.append(
            np.add.reduceat(
                log_probs,
                lengths_to_offsets(doc_metadata.values.field("ngrams").to_numpy())[:-1],
            )
        )
    return results.append_column(
        "log_probability", pa.array(np.concatenate(sums).astype(np.float32))
    )


def _estimate_probabilities(shard: dict) -> tuple[np.ndarray, list[kn.NgramOrder]]:
    """Return the language's unigram probabilities and the shard's higher orders, from bigrams up."""
    (words,), counts = _deserialize_counts(shard["unigrams"])
    continuation_counts = np.zeros(int(words[-1]) + 1, np.int64)
    continuation_counts[words] = counts
    order_stats = (
        zip(shard["seen"], kn.orders(*_deserialize_counts(shard)))
        if shard.get("size")
        else ()
    )
    higher_orders = [
        kn.NgramOrder(ngrams, counts, kn.discounts(histogram))
        for histogram, (ngrams, counts) in order_stats
    ]
    return kn.unigram_probabilities(continuation_counts), higher_orders[::-1]
