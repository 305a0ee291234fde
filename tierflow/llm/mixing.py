"""Mixing a corpus to target weights when a document's domain is a matter of degree.

A classifier that was trained on a labelled table gives every document a posterior over the domains. A document with
``t`` tokens, sampled at rate ``r``, is expected to bring ``r * t * posterior`` tokens to each domain. The rates are
fitted by accelerated projected gradient descent on the squared error of those totals: one aggregation over all
documents per step, with only one residual per domain leaving the cluster. Everything is a built-in expression.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import total, weighted_sum
from tierflow.llm.rows import join_results, row_key, text_or_empty, uniform
from tierflow.operators.bounded import collect_bounded
from tierflow.sources.scratch import ScratchSpace, materialize

logger = logging.getLogger(__name__)

# The classifier has a weight for each domain and word bucket, so it is broadcast at 32 MB at most.
MAX_DOMAINS = 64
WORD_BUCKETS = 2**16

_SMOOTHING = 0.1
# A budget that is worked out leaves this much of the scarcest domain unused, since its last tokens are mixed ones.
_HEADROOM = 0.05
_STEPS_PER_TABLE = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words: ``weights`` has each ``bucket``'s log probability in each of the ``domains``."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """The ``weights`` of the domains, in any scale; a domain that is not listed gets none.

    No document is sampled more than ``max_rate`` times. The mixture holds ``token_budget`` tokens: by default as many
    as the corpus, or fewer if the scarcest domain cannot fill its part. Fitting ends when no domain's share moves by
    ``tolerance`` in a step, or after ``max_steps``. Targets out of reach are approached as closely as possible.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    token_budget: float | None = None
    tolerance: float = 1e-5
    max_steps: int = 200

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or not sum(self.weights.values())
            or self.max_rate <= 0
        ):
            raise ValueError(
                "weights must not be negative or all zero, and the highest rate must be positive"
            )


def train_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Learn from every row of a table of ``text`` and ``domain``. Rows without a domain are skipped."""
    examples = labelled.select(
        F.col("domain").cast("string").alias("domain"), "text"
    ).dropna(subset="domain")
    sizes = dict(
        sorted(
            collect_bounded(examples.groupBy("domain").count(), "domains", MAX_DOMAINS)
        )
    )
    numbered = examples.select(
        F.array_position(_string_array_literal(sizes), F.col("domain")).alias("number"),
        "text",
    )
    per_domain = F.array(
        *(F.count_if(F.col("number") == number + 1) for number in range(len(sizes)))
    )
    words = _explode_word_buckets(numbered, "number").dropna(subset="bucket")
    counts = materialize(
        words.groupBy("bucket").agg(per_domain.cast("array<long>").alias("counts")),
        "word-counts",
    )

    totals = counts.agg(
        F.array(*(total(F.col("counts")[index]) for index in range(len(sizes))))
    ).first()[0]
    weights = [
        F.log(
            (F.col("counts")[index] + _SMOOTHING)
            / (words_seen + _SMOOTHING * WORD_BUCKETS)
        ).alias(f"weight_{index}")
        for index, words_seen in enumerate(totals)
    ]
    log_priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
    return DomainClassifier(list(sizes), log_priors, counts.select("bucket", *weights))


def fit_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    *,
    seed: int = 0,
) -> DataFrame:
    """Add ``tokens``, the ``posteriors`` by domain, the fitted ``rate``, and ``copies``: that rate rounded at random.

    Tokens are the words between white space. A text without known words gets the priors, and one without any words
    the rate 0. Repeated rows each count and get the same rate and copies. Weights of domains that the classifier
    does not know are left out; if that leaves none, nothing can be mixed and every text with words has the rate 1.
    """
    with ScratchSpace(documents.sparkSession, "mixing") as scratch:
        members = _compute_posteriors(documents, classifier)
        fitted = _run_gradient_descent(
            scratch.store(members), classifier.domains, mixture, scratch
        )
        rate = F.when(F.col("tokens") > 0, F.round("rate", 9)).otherwise(0.0)
        rates = fitted.select(
            "key",
            "tokens",
            F.map_from_arrays(
                _string_array_literal(classifier.domains), "posteriors"
            ).alias("posteriors"),
            rate.alias("rate"),
            F.floor(rate + uniform(F.lit(seed), "key")).cast("int").alias("copies"),
        )
        return join_results(documents, row_key(), materialize(rates, "rates"))


def sample_mixture(rated: DataFrame) -> DataFrame:
    """Each row of :func:`fit_rates` as often as its ``copies`` say, numbered from 0 in ``copy``."""
    return rated.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _explode_word_buckets(rows: DataFrame, *kept: str) -> DataFrame:
    """The ``position`` and ``bucket`` of each word. Position 0 is always there, with no bucket if it is no word."""
    words = rows.select(
        *kept,
        F.posexplode_outer(F.split(text_or_empty(), r"\s+")).alias("position", "word"),
    )
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words.select(*kept, "position", bucket.alias("bucket"))


def _compute_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """For each distinct row's ``key``: its ``tokens``, their ``mass`` over its repeats, and its ``posteriors``."""
    keyed = documents.select(row_key().alias("key"), "text").select("key.*", "text")
    words = _explode_word_buckets(keyed, "doc_id", "content").join(
        F.broadcast(classifier.weights), "bucket", "left"
    )
    indices = range(len(classifier.domains))
    sums = words.groupBy("doc_id", "content").agg(
        F.count_if(F.col("position") == 0).alias("repeats"),
        F.count("bucket").alias("mass"),
        *(total(f"weight_{index}").alias(f"evidence_{index}") for index in indices),
    )
    tokens = (F.col("mass") / F.col("repeats")).cast("bigint")
    # Words are far from independent, so their evidence is let grow only with the root of their number.
    damping = F.col("repeats") * F.sqrt(F.greatest(tokens, F.lit(1)))
    logits = F.array(
        *(
            classifier.log_priors[index] + F.col(f"evidence_{index}") / damping
            for index in indices
        )
    )
    return (
        sums.withColumn("logits", logits.cast("array<double>"))
        .withColumn(
            "odds",
            F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
        )
        .withColumn(
            "all_odds",
            F.aggregate("odds", F.lit(0.0), lambda so_far, odds: so_far + odds),
        )
        .withColumn(
            "posteriors", F.transform("odds", lambda odds: odds / F.col("all_odds"))
        )
        .select(
            F.struct("doc_id", "content").alias("key"),
            tokens.alias("tokens"),
            "mass",
            "posteriors",
        )
    )


def _compute_token_targets(
    available: Sequence[float], weights: Sequence[float], mixture: Mixture
) -> list[float]:
    """How many tokens each domain should have."""
    shares = [weight / sum(weights) for weight in weights]
    reachable = min(
        mixture.max_rate * tokens / share
        for tokens, share in zip(available, shares)
        if share
    )
    budget = (
        min(sum(available), (1 - _HEADROOM) * reachable)
        if mixture.token_budget is None
        else mixture.token_budget
    )
    return [share * budget for share in shares]


def _run_gradient_descent(
    members: DataFrame, domains: Sequence[str], mixture: Mixture, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``rate`` that minimises the sum over the domains of (expected - target)² / available.

    Dividing by a domain's available tokens, and each document's gradient by its own, bounds the curvature by 1. So a
    step of 1 is safe, and it lands on the solution at once if no document is mixed.
    """
    posteriors = [F.col("posteriors")[index] for index in range(len(domains))]

    def expected_tokens(rows: DataFrame) -> list[float]:
        return rows.agg(
            F.array(
                *(total(F.col("rate") * F.col("mass") * share) for share in posteriors)
            )
        ).first()[0]

    rows = members.withColumns({"rate": F.lit(1.0), "previous": F.lit(1.0)})
    available = now = before = expected_tokens(rows)
    weights = [
        mixture.weights.get(domain, 0.0) * (tokens > 0)
        for domain, tokens in zip(domains, available)
    ]
    if not any(weights):
        return rows
    targets = _compute_token_targets(available, weights, mixture)

    for step in range(mixture.max_steps):
        # Totals are linear in the rates, so those at the point that momentum leads to need no pass of their own.
        momentum = step / (step + 3)
        ahead = [
            tokens + momentum * (tokens - earlier)
            for tokens, earlier in zip(now, before)
        ]
        errors = [
            (tokens - target) / (size or 1)
            for tokens, target, size in zip(ahead, targets, available)
        ]
        moved = (
            (1 + momentum) * F.col("rate")
            - momentum * F.col("previous")
            - weighted_sum(posteriors, errors)
        )
        projected = F.least(
            F.greatest(moved, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )
        rows = rows.withColumns({"rate": projected, "previous": F.col("rate")})
        if (step + 1) % _STEPS_PER_TABLE == 0:
            rows = scratch.store(rows)
        before, now = now, expected_tokens(rows)
        if max(
            abs(tokens - earlier)
            for pair in (before, ahead)
            for tokens, earlier in zip(now, pair)
        ) <= (mixture.tolerance * sum(targets)):
            break

    miss = max(abs(tokens - target) for tokens, target in zip(now, targets)) / (
        sum(targets) or 1
    )
    report = logger.warning if miss > 0.01 else logger.info
    report(
        "after %d steps, no domain is further from its target than %.4f%% of the budget",
        step + 1,
        100 * miss,
    )
    return rows
