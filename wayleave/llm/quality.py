"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Its L1 penalty leaves most weights at exactly zero, so the model sent to the executors is sparse.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayleave.kernels.arrays import expand_counts, run_starts
from wayleave.llm.classifiers import Sample, draw_sample, predict_probability, sigmoid
from wayleave.llm.tables import iter_batch_slices
from wayleave.llm.words import LETTERS_DIGITS_MARKS, Words, mix64

_LENGTH_TOKENS = 16
_DOUBLED, _REPEATED = mix64(np.array([-1, -2]))


@dataclass(frozen=True)
class NgramHasher:
    """Hashes texts into sparse vectors. Tokens are case-sensitive and include numbers, punctuation and newlines."""

    bits: int = 22
    longest: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, feature, value) entries, sorted by text and unique per text and feature.

        Each value is the square root of the n-gram's relative frequency, so vectors have unit L2 norm.
        Three kinds of synthetic token capture signals that individual n-grams miss: one for each word that
        repeats the previous word, one for each n-gram already seen in the text, and a few for the text's
        length bucket, which carry significant weight only in short texts.
        """

        def encode_entries(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            return text_indices << self.bits | (
                hashes >> np.uint64(64 - self.bits)
            ).astype(np.int64)

        words = Words.split(texts, LETTERS_DIGITS_MARKS)
        parts = [
            encode_entries(
                np.arange(len(texts)), mix64(np.log2(words.counts + 1))
            ).repeat(_LENGTH_TOKENS),
            encode_entries(words.text_of, words.hashes),
            encode_entries(
                words.text_of[~run_starts(words.text_of, words.hashes)], _DOUBLED
            ),
        ]
        for length in range(2, self.longest + 1):
            text_indices, offsets = expand_counts(
                np.maximum(words.counts - length + 1, 0)
            )
            ngrams = np.sort(
                encode_entries(
                    text_indices,
                    words.phrase_hashes(words.first[text_indices] + offsets, length),
                )
            )
            parts += [
                ngrams,
                encode_entries(text_indices[~run_starts(ngrams)], _REPEATED),
            ]
        entries = np.sort(np.concatenate(parts))
        starts = np.flatnonzero(run_starts(entries))
        text_ids = entries[starts] >> self.bits
        feature_ids = entries[starts] & ((1 << self.bits) - 1)
        frequencies = (
            np.diff(starts, append=len(entries))
            / np.bincount(entries >> self.bits)[text_ids]
        )
        return (
            text_ids,
            feature_ids.astype(np.int32),
            np.sqrt(frequencies).astype(np.float32),
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 8.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.001
    passes: int = 5

    def weights(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the regularised, linearised losses seen so far."""
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def fit(
        self,
        rows: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_features: int,
    ) -> np.ndarray:
        """Fit `num_features` weights on sparse (features, values) rows, updating after each row."""
        linear_terms = np.zeros(num_features, np.float32)
        squared_grads = np.zeros(num_features, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for row_index in rng.permutation(len(rows)):
                features, values = rows[row_index]
                old_linear = linear_terms[features]
                old_squared = squared_grads[features]
                weights = self.weights(old_linear, old_squared)
                gradient = (
                    np.float32(sigmoid(weights @ values) - labels[row_index]) * values
                )
                squared_grads[features] = new_squared = old_squared + gradient**2
                linear_terms[features] = (
                    old_linear
                    + gradient
                    - weights
                    * (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                )
        return self.weights(linear_terms, squared_grads)


@dataclass
class QualityModel:
    """A sparse linear model that stores only features with non-zero weights (at most `2 ** hasher.bits`)."""

    hasher: NgramHasher
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        text_ids, feature_ids, feature_values = self.hasher.vectors(texts)
        return self.bias + np.bincount(
            text_ids, self._weight_of[feature_ids] * feature_values, len(texts)
        )

    @cached_property
    def _weight_of(self) -> np.ndarray:
        dense_weights = np.zeros(1 << self.hasher.bits, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_label: int = 5000,
    bytes_per_label: int = 12 << 20,
    hasher: NgramHasher = NgramHasher(),
    learner: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model to predict `label_col` of `labels` (doc_id, label) from `docs` (doc_id, text).

    Training uses at most `rows_per_label` documents and `bytes_per_label` bytes of text per label.
    See `draw_sample` for how null, duplicate and conflicting labels are handled. With no labels,
    every text scores 0.25.
    """
    return train(
        draw_sample(docs, labels, label_col, rows_per_label, bytes_per_label),
        hasher,
        learner,
    )


def train(
    sample: Sample,
    hasher: NgramHasher = NgramHasher(),
    learner: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit a model on the sample, then correct its bias to match the class prior of all labelled documents."""
    intercept_index = np.int32(1 << hasher.bits)
    rows = []
    for batch_slice in iter_batch_slices(sample.texts):
        text_ids, feature_ids, feature_values = hasher.vectors(
            sample.texts[batch_slice]
        )
        split_points = np.flatnonzero(run_starts(text_ids))[1:]
        for features, values in zip(
            np.split(feature_ids, split_points), np.split(feature_values, split_points)
        ):
            rows.append(
                (np.append(features, intercept_index), np.append(values, np.float32(1)))
            )
    weights = learner.fit(rows, sample.labels, intercept_index + 1)
    class_counts = np.bincount(sample.labels, minlength=2) + 1
    bias = (
        float(weights[intercept_index])
        + sample.log_odds
        - np.log(class_counts[1] / class_counts[0])
    )
    nonzero_features = np.flatnonzero(weights[:intercept_index]).astype(np.int32)
    return QualityModel(hasher, nonzero_features, weights[nonzero_features], bias)


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add an `output` column with the probability (0 to 1) that each row's full `text` is of good quality.

    Null text is scored as an empty string. Rows are scored independently, so duplicates get the same score
    and empty input returns no rows. Other columns pass through; an existing `output` column is replaced.
    """
    return docs.withColumn(
        output, predict_probability(docs.sparkSession, model, col("text"))
    )
