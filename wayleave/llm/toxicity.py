"""Toxicity: a bidirectional gated recurrent network reads every overlapping window of a text.

A word enters as two vectors: one for the word itself and one pooled from its character n-grams, which
lets the network recognise forms that it never saw. Attention pools each window into a logit. A text's
odds are the mean of its windows' odds, so one abusive passage anywhere in a long text decides, while
faint false alarms don't add up with length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayleave.kernels.arrays import expand_counts, run_starts
from wayleave.llm.classifiers import Sample, draw_sample, predict_probability, sigmoid
from wayleave.llm.recurrent import Adam, ForwardPass, Weights, init_weights
from wayleave.llm.tables import iter_batch_slices
from wayleave.llm.words import LETTERS, Words, load_bytes, mix64

_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOWS_PER_TEXT = 4
# The likelihood-ratio statistic from which a feature counts as telling: chance reaches it about once in 10^5.
_SIGNIFICANCE_THRESHOLD = 20


@dataclass(frozen=True)
class ToxicityConfig:
    """The network's shape and training. Windows and strides are in words, n-gram lengths in bytes."""

    window: int = 32
    stride: int = 24
    gram_lengths: tuple[int, ...] = (4, 7)
    table_bits: int = 18
    dimensions: int = 4
    hidden: int = 8
    updates: int = 250
    texts_per_label: int = 8
    rate: float = 0.02
    embedding_rate: float = 0.5


class EncodedTexts(NamedTuple):
    """Texts as table rows. Each word is one of the lot's distinct terms, and each term has some n-grams."""

    words: Words
    term_of_word: np.ndarray
    term_rows: np.ndarray
    term_of_gram: np.ndarray
    gram_rows: np.ndarray


class TextWindows(NamedTuple):
    """The text, first word and length of each window."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


def encode(texts: pa.Array, settings: ToxicityConfig) -> EncodedTexts:
    """Hash each distinct word, and its n-grams with a mark on those that open it."""
    words = Words.split(texts, LETTERS, lower=True)
    terms = pc.dictionary_encode(pa.array(words.hashes))
    term_of_word = terms.indices.to_numpy()
    example = np.empty(len(terms.dictionary), np.int64)
    example[term_of_word] = np.arange(len(term_of_word))
    start = words.start[example]
    length = words.end[example] - words.start[example]
    owners, grams = [], []
    for size in settings.gram_lengths:
        term, place = expand_counts(np.maximum(length - size + 1, 0))
        owners.append(term)
        grams.append(
            mix64(
                mix64(load_bytes(words.data, start[term] + place, size)) + (place == 0)
            )
        )
    shift = np.uint64(64 - settings.table_bits)
    term_rows, gram_rows = (
        (hashes >> shift).astype(np.int64)
        for hashes in (words.hashes[example], np.hstack(grams))
    )
    return EncodedTexts(
        words, term_of_word, term_rows, np.concatenate(owners), gram_rows
    )


def split_into_windows(words: Words, settings: ToxicityConfig) -> TextWindows:
    """Windows that cover every word. A text without words has one empty window."""
    text, place = expand_counts(
        1 + np.maximum(-((settings.window - words.counts) // settings.stride), 0)
    )
    offset = place * settings.stride
    return TextWindows(
        text,
        words.first[text] + offset,
        np.minimum(words.counts[text] - offset, settings.window),
    )


@dataclass
class ToxicityModel:
    """Two embedding tables (dimension, row) and the network's weights; 8 MB with the default settings."""

    settings: ToxicityConfig
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights
    log_odds: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        inputs = encode(texts, self.settings)
        windows = split_into_windows(inputs.words, self.settings)
        pooled, _ = _log_mean_odds(
            self._window_logits(inputs, self._embed(inputs), windows), windows.text
        )
        return np.where(inputs.words.counts > 0, pooled + self.log_odds, -np.inf)

    def learn(
        self, texts: pa.Array, labels: np.ndarray, optimiser: Adam, pace: float
    ) -> None:
        """One gradient step on the texts' cross-entropy, through the windows that weigh most in each text."""
        inputs = encode(texts, self.settings)
        windows = split_into_windows(inputs.words, self.settings)
        terms = self._embed(inputs)
        pooled, share = _log_mean_odds(
            self._window_logits(inputs, terms, windows), windows.text
        )
        place = expand_counts(np.bincount(windows.text))[1]
        chosen = np.lexsort((-share, windows.text))[place < _TRAINING_WINDOWS_PER_TEXT]
        text, share = windows.text[chosen], share[chosen]
        by_logit = (
            (sigmoid(pooled) - labels)[text]
            * share
            / np.bincount(text, share)[text]
            / len(texts)
        )

        reading, term = self._read(inputs, terms, windows, chosen)
        by_weights, by_inputs = reading.gradients(by_logit.astype(np.float32))
        optimiser.step(by_weights, pace * self.settings.rate)
        step = -pace * self.settings.embedding_rate
        moves = [
            step * np.bincount(term.ravel(), row.ravel(), terms.shape[1])
            for row in by_inputs.swapaxes(0, 1)
        ]
        size = self.settings.dimensions
        for row, move in zip(self.word_table, moves[:size]):
            np.add.at(row, inputs.term_rows, move[:-1].astype(np.float32))
        for row, move, value in zip(self.gram_table, moves[size:], terms[size:]):
            np.add.at(
                row,
                inputs.gram_rows,
                (move * (1 - value**2)).astype(np.float32)[inputs.term_of_gram],
            )

    def _embed(self, inputs: EncodedTexts) -> np.ndarray:
        """The input vector (feature, term) of each term, and a last one of zeros for padding."""
        size = len(inputs.term_rows) + 1
        own = np.pad(self.word_table.take(inputs.term_rows, axis=1), ((0, 0), (0, 1)))
        spelt = [
            np.bincount(inputs.term_of_gram, row[inputs.gram_rows], size)
            for row in self.gram_table
        ]
        return np.vstack([own, np.tanh(np.array(spelt, np.float32))])

    def _read(
        self, inputs: EncodedTexts, terms: np.ndarray, windows: TextWindows, chosen
    ) -> tuple[ForwardPass, np.ndarray]:
        steps = np.arange(self.settings.window)[:, None]
        present = steps < windows.length[chosen]
        term = np.full(present.shape, terms.shape[1] - 1)
        term[present] = inputs.term_of_word[(windows.start[chosen] + steps)[present]]
        return (
            ForwardPass(self.weights, terms.take(term, axis=1).swapaxes(0, 1), present),
            term,
        )

    def _window_logits(
        self, inputs: EncodedTexts, terms: np.ndarray, windows: TextWindows
    ) -> np.ndarray:
        parts = (
            slice(at, at + _WINDOWS_PER_BATCH)
            for at in range(0, len(windows.text), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self._read(inputs, terms, windows, part)[0].logits for part in parts]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_label: int = 5000,
    bytes_per_label: int = 10 << 20,
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Learn the column `label` of `labels` (doc_id, label) from the texts of `docs` (doc_id, text).

    Training sees at most `rows_per_label` documents and `bytes_per_label` of text for each label;
    `draw_sample` says how null, repeated and conflicting labels count. Unless both labels occur,
    every text with words scores the smoothed share of label 1, which is 0.25 without any label.
    """
    return train(
        draw_sample(docs, labels, label, rows_per_label, bytes_per_label), settings
    )


def train(
    sample: Sample, settings: ToxicityConfig = ToxicityConfig(), seed: int = 0
) -> ToxicityModel:
    """Train on batches with both labels in equal numbers; the odds of the labels are added afterwards."""
    random = np.random.default_rng(seed)
    weights = init_weights(random, 2 * settings.dimensions, settings.hidden)
    model = ToxicityModel(
        settings, *_init_embedding_tables(sample, settings), weights, sample.log_odds
    )
    by_label = [np.flatnonzero(sample.labels == value) for value in (0, 1)]
    if not all(map(len, by_label)):
        weights["output"][:] = 0
        return model
    optimiser = Adam(weights)
    for update in range(settings.updates):
        rows = np.concatenate(
            [random.choice(rows, settings.texts_per_label) for rows in by_label]
        )
        model.learn(
            sample.texts.take(rows),
            sample.labels[rows],
            optimiser,
            1 - update / settings.updates,
        )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability, from 0 to 1, that each row's whole `text` is toxic.

    A text that is null or has no words scores 0. Every row is scored alone, so repeated rows score
    alike and an empty table stays empty. Other columns pass through; one named `output` is replaced.
    """
    return docs.withColumn(
        output, predict_probability(docs.sparkSession, model, col("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, that `score_toxicity` scores below the threshold."""
    return docs.where(
        predict_probability(docs.sparkSession, model, col("text")) < threshold
    )


def _log_mean_odds(
    logits: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each text's mean odds, and each window's share in them."""
    starts = np.flatnonzero(run_starts(text))
    highest = np.maximum.reduceat(logits, starts).astype(np.float64)
    odds = np.exp(logits - highest[text])
    total = np.add.reduceat(odds, starts)
    return highest + np.log(total / np.bincount(text)), odds / total[text]


def _init_embedding_tables(sample: Sample, settings: ToxicityConfig) -> np.ndarray:
    """Zero embeddings, but for a first dimension that holds the evidence of each word or n-gram for label 1.

    A label speaks of a whole text, in which few words matter. This start shows attention where to look.
    """
    size = 1 << settings.table_bits
    texts_with = np.zeros((2, 2, size))
    for bounds in iter_batch_slices(sample.texts):
        inputs = encode(sample.texts[bounds], settings)
        text, term = _distinct_pairs(inputs.words.text_of, inputs.term_of_word)
        grams = np.bincount(inputs.term_of_gram, minlength=len(inputs.term_rows))
        use, place = expand_counts(grams[term])
        gram = np.argsort(inputs.term_of_gram, kind="stable")[
            (np.cumsum(grams) - grams)[term[use]] + place
        ]
        for counts, pairs in zip(
            texts_with,
            [(text, inputs.term_rows[term]), (text[use], inputs.gram_rows[gram])],
        ):
            owner, row = _distinct_pairs(*pairs)
            np.add.at(
                counts.reshape(-1), sample.labels[bounds][owner] * size + row, 1.0
            )

    totals = np.maximum(np.bincount(sample.labels, minlength=2), 1)[:, None]
    expected = texts_with.sum(axis=1, keepdims=True) * totals / totals.sum()
    surprise = 2 * (texts_with * np.log((texts_with + 1e-9) / (expected + 1e-9))).sum(
        axis=1
    )
    rates = texts_with / totals + 1 / totals.sum()
    tables = np.zeros((2, settings.dimensions, size), np.float32)
    tables[:, 0] = np.where(
        surprise > _SIGNIFICANCE_THRESHOLD,
        np.maximum(np.log(rates[:, 1] / rates[:, 0]), 0) / 4,
        0,
    )
    return tables


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left << 32 | right)
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF
