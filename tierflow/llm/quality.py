"""Filter low-quality text by its perplexity under a language model trained on trusted documents.

The trusted documents are split into a training set and a held-out set. The held-out set calibrates a perplexity
threshold per language, so the threshold depends on the language and the model, not on how noisy the corpus is.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.language_model import NgramSettings, language_or_default, score, train
from tierflow.llm.rows import join_results, row_key, uniform
from tierflow.operators.skew import join_lookup
from tierflow.sources.files import owned_paths
from tierflow.sources.scratch import ScratchSpace, materialize, new_scratch_path


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for rejecting a document.

    The ``held_out`` fraction of trusted texts is used to compute the median and the ``quantile`` of log perplexity per
    language. The threshold is the median plus a margin of ``reach`` times the gap between the two. Short texts have
    noisier scores, so below ``steady_words`` words the margin is scaled by ``sqrt(steady_words / (words + 1))``. That
    factor is capped at ``max_widening``, otherwise even gibberish would pass if it is only a few words long. Languages
    with fewer than ``min_held_out`` held-out documents have no threshold.

    A text that repeats a few common words has low perplexity, so ``max_repetition`` caps the fraction of repeated word
    trigrams. Set it to 1 to filter on perplexity only.
    """

    held_out: float = 0.25
    quantile: float = 0.95
    reach: float = 2.5
    steady_words: int = 100
    min_held_out: int = 5
    max_repetition: float = 0.5
    max_widening: float = 2.0


def mark_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    rule: QualityRule = QualityRule(),
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Add ``words``, ``perplexity``, ``max_perplexity``, ``repetition`` and ``kept`` to documents with a ``lang``.

    ``trusted_ids`` lists the ``doc_id`` of known-good documents. All of them are used, either for training or for
    calibrating the thresholds, and every document is scored without truncation.

    Texts with no words are rejected. A null ``lang`` is treated as a separate language. If a language has no model or
    no threshold, the corresponding column is null and the perplexity check is skipped. Identical texts in the same
    language always get the same result.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    # Split on the content hash so duplicates of a training document cannot leak into the held-out set.
    is_held_out = uniform("key.content") < rule.held_out

    with ScratchSpace(spark, "quality") as scratch:
        distinct_ids = scratch.store(trusted_ids.select(doc_id).dropna().distinct())
        trusted = join_lookup(
            documents.select(doc_id, "lang", "text"),
            distinct_ids,
            ["doc_id"],
            "left_semi",
            sieve=True,
        )
        training = trusted.withColumn("key", row_key(language_or_default())).filter(
            ~is_held_out
        )
        model = train(training, new_scratch_path(spark, "ngram-model"), settings)
        scores = score(documents, model)
        owned_paths.remove(spark, [model.path])

        held_out = scores.filter(is_held_out & (F.col("words") > 0)).withColumn(
            "doc_id", F.col("key.doc_id")
        )
        quantiles = scratch.store(
            _compute_quantiles(held_out.join(distinct_ids, "doc_id", "left_semi"), rule)
        )
        results = _apply_quality_rule(join_lookup(scores, quantiles, ["lang"]), rule)
        return join_results(
            documents, row_key(language_or_default()), materialize(results, "quality")
        )


def _compute_quantiles(held_out: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute each language's ``median`` and ``upper`` quantile over distinct texts, so duplicates cannot bias them."""
    distinct_texts = held_out.groupBy("lang", "key.content").agg(
        F.min("log_perplexity").alias("log_perplexity")
    )
    # Rounding leaves a few thousand distinct values, which bounds the memory needed for exact quantiles.
    quantiles = F.percentile(F.round("log_perplexity", 3), [0.5, rule.quantile])
    stats = distinct_texts.groupBy("lang").agg(
        quantiles.alias("both"), F.count("log_perplexity").alias("documents")
    )
    eligible = stats.filter(F.col("documents") >= rule.min_held_out)
    return eligible.select(
        "lang", F.col("both")[0].alias("median"), F.col("both")[1].alias("upper")
    )


def _apply_quality_rule(scores: DataFrame, rule: QualityRule) -> DataFrame:
    noise_factor = F.sqrt(
        F.greatest(rule.steady_words / (F.col("words") + 1), F.lit(1.0))
    )
    margin_scale = F.least(noise_factor, F.lit(rule.max_widening))
    threshold = F.col("median") + rule.reach * margin_scale * (
        F.col("upper") - F.col("median")
    )
    within_threshold = F.coalesce(
        F.round("log_perplexity", 3) <= threshold, F.lit(True)
    )
    return scores.select(
        "key",
        "words",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(threshold).alias("max_perplexity"),
        "repetition",
        (
            within_threshold
            & (F.col("words") > 0)
            & (F.col("repetition") <= rule.max_repetition)
        ).alias("kept"),
    )
