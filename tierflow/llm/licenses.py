"""Detect license notices by classifying every paragraph and confirming candidates by template similarity.

The classifier is a multinomial logistic regression on binary word 1- to 3-gram features. It is trained on augmented
templates embedded in background text, against an ``unknown`` class of corpus paragraphs and hard negatives.
A temperature and a bias for that class are then calibrated on held-out examples.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierflow.llm.batches import (
    from_utf8_buffers,
    lengths_to_segment_ids,
    find_run_starts,
    iter_slices,
    to_utf8_buffers,
)
from tierflow.llm.license_templates import negative_examples, default_templates
from tierflow.llm.rows import text_or_empty, uniform

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2_000
MAX_BACKGROUND_CHARACTERS = 2_000

_NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
# Lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
    + [*range(128, 256)],
    np.uint8,
)
_ENDS_PARAGRAPH = np.isin(np.arange(256), list(b".!?\n"))
_MAX_NGRAM_ORDER = 3
_EXAMPLES_PER_FAMILY = 300
_WORD_DROPOUT = 0.05
_TRAINING_STEPS = 80
_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 2e-5

# A binary matrix in coordinate (COO) format: (paragraph indices, feature indices), sorted by paragraph.
_SparseMatrix = tuple[np.ndarray, np.ndarray]


class NgramVectorizer:
    """Maps the word n-grams that occur in ``phrases`` to feature indices. All other n-grams are ignored."""

    def __init__(self, phrases: Sequence[str]) -> None:
        self._words = pc.unique(_words(pa.array(phrases))[0])
        self._codes = np.unique(self._encode(pa.array(phrases))[1])
        self.count = len(self._codes)
        self.is_single_word = self._codes <= len(self._words)

    def find(self, paragraphs: pa.Array) -> _SparseMatrix:
        rows, codes = self._encode(paragraphs)
        features = np.minimum(np.searchsorted(self._codes, codes), self.count - 1)
        is_known = self._codes[features] == codes
        flat_indices = np.sort(rows[is_known] * self.count + features[is_known])
        return np.divmod(flat_indices[find_run_starts(flat_indices)], self.count)

    def _encode(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and integer code of every n-gram of in-vocabulary words."""
        words, rows = _words(paragraphs)
        ids = np.append(
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
            + 1,
            0,
        )
        rows = np.append(rows, -1)
        ends = np.flatnonzero(ids)
        encoded = [(rows[ends], ids[ends])]
        for _ in range(_MAX_NGRAM_ORDER - 1):
            can_extend = (ids[ends + 1] > 0) & (rows[ends + 1] == rows[ends])
            ends = ends[can_extend] + 1
            encoded.append(
                (
                    rows[ends],
                    encoded[-1][1][can_extend] * (len(self._words) + 1) + ids[ends],
                )
            )
        return tuple(map(np.concatenate, zip(*encoded)))


@dataclass(frozen=True)
class LicenseClassifier:
    """A linear classifier whose ``weights`` and ``bias`` have one column per family and a final one for unknown.

    ``templates`` holds one matrix per family, with the feature weights of each of its templates.
    """

    families: Sequence[str]
    ngrams: NgramVectorizer
    weights: np.ndarray
    bias: np.ndarray
    templates: Sequence[np.ndarray]

    def notices(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> list[list[dict]]:
        """Return the notices in each text that meet both thresholds, in order of appearance."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_paragraph_boundaries(data, offsets)
        rows, features = sparse = self.ngrams.find(
            paragraphs := from_utf8_buffers(data, boundaries)
        )
        probabilities = _softmax(
            _sparse_matmul(sparse, self.weights, len(paragraphs)) + self.bias
        )
        char_offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(paragraphs))])

        notices_by_text = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(probabilities[:, :-1].max(axis=1) >= min_probability):
            family = probabilities[row, :-1].argmax()
            row_features = features[slice(*np.searchsorted(rows, [row, row + 1]))]
            similarity = round(
                float(self.templates[family][:, row_features].sum(axis=1).max()), 4
            )
            if similarity >= min_similarity:
                text_index = np.searchsorted(offsets, boundaries[row], side="right") - 1
                start = (
                    char_offsets[row]
                    - char_offsets[np.searchsorted(boundaries, offsets[text_index])]
                )
                length = len(paragraphs[row].as_py().rstrip())
                values = (
                    self.families[family],
                    start,
                    length,
                    probabilities[row, family],
                    similarity,
                )
                notices_by_text[text_index].append(
                    dict(zip(_NOTICE_TYPE.names, values))
                )
        return notices_by_text


def train_license_classifier(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    seed: int = 0,
) -> LicenseClassifier:
    """Fit a classifier on ``templates``, a mapping of license family to notice texts. Defaults to common licenses.

    Background text is sampled from ``documents``: at most ``background_paragraphs`` lines of up to
    MAX_BACKGROUND_CHARACTERS each, so fitting time and memory are bounded for any corpus. The corpus may be empty.
    """
    templates = templates or default_templates()
    vectorizer = NgramVectorizer([*chain(*templates.values()), *negative_examples()])
    template_weights = _compute_template_weights(templates, vectorizer)

    sample = _sample_lines(documents, background_paragraphs, seed)
    sparse = vectorizer.find(pa.array(sample, pa.string()))
    similarities = _sparse_matmul(
        sparse, np.concatenate(template_weights).T, len(sample)
    ).max(axis=1)
    background = [
        line for line, similarity in zip(sample, similarities) if similarity < 0.5
    ]

    examples = _generate_examples(templates, background, random.Random(seed))
    held_out = examples[: len(examples) // 5]
    training = examples[len(examples) // 5 :]
    weights, bias = _fit(training, vectorizer, len(templates) + 1)
    weights, bias = _calibrate(held_out, vectorizer, weights, bias)
    return LicenseClassifier(
        list(templates), vectorizer, weights, bias, template_weights
    )


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the ``notices`` found in each full text, and ``license``: the most probable notice's family, or "unknown".

    Each notice is a paragraph, with its zero-based ``start`` and ``length`` in characters, predicted ``family`` and
    ``probability``, and ``similarity``: the weighted fraction of the family's closest template that it contains.
    A paragraph ends at a blank line, or at a line break after the end of a sentence. Null and empty texts have no
    notices. Rows are processed independently, without a shuffle, so document ids are not used.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_NOTICE_TYPE)))
    def find_notices(texts: pa.Array) -> pa.Array:
        notice_batches = (
            classifier.notices(texts[rows], min_probability, min_similarity)
            for rows in iter_slices(texts)
        )
        return pa.array(
            list(chain.from_iterable(notice_batches)), pa.list_(_NOTICE_TYPE)
        )

    top_notice = F.array_max(
        F.transform(
            "notices", lambda notice: F.struct(notice["probability"], notice["family"])
        )
    )
    scanned = documents.withColumn("notices", find_notices(text_or_empty()))
    return scanned.withColumn(
        "license", F.coalesce(top_notice["family"], F.lit(UNKNOWN))
    )


def _words(paragraphs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``paragraphs`` into lowercase words without punctuation. Return the words and their paragraph indices."""
    data, offsets = to_utf8_buffers(paragraphs)
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring(
            from_utf8_buffers(_CASE_FOLD_TABLE[data], offsets), "licence", "license"
        )
    )
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_segment_ids(pc.list_value_length(word_lists).to_numpy())[non_empty],
    )


def _find_paragraph_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    newlines = np.flatnonzero(data == ord("\n"))
    prev_positions = np.maximum(newlines - 1 - (data[newlines - 1] == ord("\r")), 0)
    return np.union1d(offsets, newlines[_ENDS_PARAGRAPH[data[prev_positions]]] + 1)


def _sparse_matmul(
    sparse: _SparseMatrix, weights: np.ndarray, row_count: int
) -> np.ndarray:
    """Multiply a sparse binary matrix by ``weights``."""
    rows, columns = sparse
    sums = np.zeros((row_count, weights.shape[1]))
    if len(starts := find_run_starts(rows)):
        for index, column in enumerate(np.ascontiguousarray(weights.T)):
            sums[rows[starts], index] = np.add.reduceat(column[columns], starts)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_template_weights(
    templates: Mapping[str, Sequence[str]], vectorizer: NgramVectorizer
) -> list[np.ndarray]:
    """Compute feature weights that sum to 1 per template, down-weighting features shared by many families."""
    presence = []
    for family_templates in templates.values():
        presence.append(np.zeros((len(family_templates), vectorizer.count), np.float32))
        presence[-1][vectorizer.find(pa.array(family_templates))] = 1
    family_counts = np.maximum(sum(matrix.max(axis=0) for matrix in presence), 1)
    weighted = [
        matrix * np.where(vectorizer.is_single_word, 0.5, 1) / np.sqrt(family_counts)
        for matrix in presence
    ]
    return [
        (matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32)
        for matrix in weighted
    ]


def _sample_lines(documents: DataFrame, size: int, seed: int) -> list[str]:
    fraction = 2 * size / max(documents.count(), 1)
    sampled = documents.select("text").where(uniform(F.lit(seed), "text") < fraction)
    lines = sampled.select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(
        F.length("line").between(1, MAX_BACKGROUND_CHARACTERS)
    ).distinct()
    return [
        line for (line,) in lines.orderBy(F.xxhash64(F.lit(seed), "line")).take(size)
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    rng: random.Random,
) -> list[tuple[str, int]]:
    """Generate (paragraph, class label) pairs in random order."""

    def add_context(sentence: str) -> str:
        before, after = (
            rng.choice(background) if background and rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return f"{before} {sentence} {after}"

    def augment(template: str) -> str:
        words = " ".join(
            word for word in template.split() if rng.random() > _WORD_DROPOUT
        )
        # A license grant often follows "All rights reserved", in which case the grant takes precedence.
        return (
            f"Copyright the authors. All rights reserved. {words}"
            if rng.random() < 0.2
            else words
        )

    examples = [(line, len(templates)) for line in background]
    examples += [
        (add_context(sentence), len(templates)) for sentence in 3 * negative_examples()
    ]
    for label, family_templates in enumerate(templates.values()):
        oversampled = (
            family_templates[index % len(family_templates)]
            for index in range(max(_EXAMPLES_PER_FAMILY, 5 * len(family_templates)))
        )
        examples += [
            (add_context(augment(template)), label) for template in oversampled
        ]
    rng.shuffle(examples)
    return examples


def _fit(
    examples: Sequence[tuple[str, int]], vectorizer: NgramVectorizer, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the regularised cross-entropy with AdaGrad, which lets rare features learn as fast as common ones."""
    paragraphs, labels = zip(*examples)
    rows, features = sparse = vectorizer.find(pa.array(paragraphs))
    sort_indices = np.argsort(features, kind="stable")
    transposed = (features[sort_indices], rows[sort_indices])
    targets = np.eye(num_classes)[list(labels)]

    # The last row is the bias.
    parameters = np.zeros((vectorizer.count + 1, num_classes))
    squared_gradient_sum = 1e-8
    for _ in range(_TRAINING_STEPS):
        errors = (
            _softmax(_sparse_matmul(sparse, parameters, len(labels)) + parameters[-1])
            - targets
        ) / len(labels)
        gradient = np.vstack(
            [_sparse_matmul(transposed, errors, vectorizer.count), errors.sum(axis=0)]
        )
        gradient[:-1] += _WEIGHT_DECAY * parameters[:-1]
        squared_gradient_sum = squared_gradient_sum + gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return parameters[:-1], parameters[-1]


def _calibrate(
    examples: Sequence[tuple[str, int]],
    vectorizer: NgramVectorizer,
    weights: np.ndarray,
    bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Grid-search and apply the temperature and unknown-class bias shift that maximise the likelihood of ``examples``."""
    paragraphs, labels = zip(*examples)
    logits = (
        _sparse_matmul(vectorizer.find(pa.array(paragraphs)), weights, len(labels))
        + bias
    )
    is_unknown = np.arange(len(bias)) == len(bias) - 1

    def log_likelihood(candidate: tuple[float, float]) -> float:
        temperature, shift = candidate
        return np.log(
            _softmax(logits / temperature + shift * is_unknown)[
                np.arange(len(labels)), labels
            ]
        ).sum()

    temperature, shift = max(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    return weights / temperature, bias / temperature + shift * is_unknown
