"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Good and poor documents are each modelled as a Gaussian over transformed text statistics. Good
documents cluster tightly while poor ones vary in many directions, which per-class covariances
capture and a linear decision boundary cannot. Both covariances are shrunk towards the pooled
covariance and a diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989).
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, combinations_with_replacement, count
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.llm.batches import iter_word_chunks
from tradevet.llm.corpus import text_or_empty, use_small_batches
from tradevet.operators.joins import lookup

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)

_SENTENCE_MARKS = ".,"
_SYMBOLS = "".join(char for char in punctuation if char not in ".,'-")
_CHARACTER_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (ascii_uppercase, digits, _SENTENCE_MARKS, _SYMBOLS, "\n")
    ],
    np.float64,
)
# Smoothing terms added to denominators, so one capital letter in a short text has little effect.
_PRIOR_WORDS, _PRIOR_BYTES = 5, 30


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` vector for the full text, in ``STATISTICS`` order.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to make them more
    Gaussian. Null text is treated as empty. Returns one row per input row and drops other columns.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    use_small_batches(documents.sparkSession)
    features = statistics_udf(text_or_empty().cast("binary"))
    return documents.select("doc_id", features.alias("statistics"))


def _compute_statistics(text: bytes) -> np.ndarray:
    n_words, word_bytes, *word_counts = _word_counts(text.lower())
    char_counts = _CHARACTER_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    lines = text.splitlines()
    repeated_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    ratios = np.concatenate(
        [
            char_counts / (len(text) + _PRIOR_BYTES),
            np.divide(word_counts, n_words + _PRIOR_WORDS),
            [repeated_line_bytes / (len(text) + _PRIOR_BYTES)],
        ]
    )
    sizes = [
        n_words + _PRIOR_WORDS,
        (word_bytes + _PRIOR_BYTES) / (n_words + _PRIOR_WORDS),
    ]
    return np.concatenate([np.log(sizes), np.arcsin(np.sqrt(ratios))])


def _word_counts(text: bytes) -> tuple[int, ...]:
    """Compute word-level counts over the full text.

    Words are dictionary-encoded chunk by chunk, so each distinct word is stored only once.
    """
    vocab = defaultdict(count().__next__)
    words = chain.from_iterable(chunk for _, chunk in iter_word_chunks(text))
    word_ids = np.fromiter(map(vocab.__getitem__, words), np.int64)
    frequencies = np.bincount(word_ids)
    lengths = np.fromiter(map(len, vocab), np.int64, len(vocab))
    # Give bigrams dense ids first, since combining three word ids could overflow 64 bits.
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(vocab) + word_ids[1:-1], return_inverse=True
    )
    trigram_ids = np.sort(bigram_ids * len(vocab) + word_ids[2:])
    return (
        len(word_ids),
        frequencies @ lengths,
        frequencies[lengths <= 3].sum(),
        len(word_ids) - len(vocab),
        frequencies.max(initial=1) - 1,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        np.count_nonzero(trigram_ids[1:] == trigram_ids[:-1]),
    )


@dataclass(frozen=True, eq=False)
class Gaussian:
    """Parameters of one class: mean, Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        half_log_determinant = np.log(np.diag(self.cholesky)).sum()
        return (
            self.log_prior
            - half_log_determinant
            - 0.5 * np.square(whitened).sum(axis=0)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted two-class QDA model with pre-factorised covariances."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    stats_df: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.05
) -> QualityModel:
    """Fit the model on all :func:`text_statistics` rows with a ``quality`` label of 0 or 1.

    ``pooling`` is the shrinkage weight of the pooled covariance, and ``ridge`` is the weight of the
    overall variances. Only per-class sums and cross-products are collected to the driver.

    Null ids and other label values are ignored. Multiple labels for a document are resolved by
    majority vote, and ties are dropped. If either class has no examples, the model scores every
    text as the smoothed fraction of good documents, which is 0.5 when there are no labels.
    """
    n_features = len(STATISTICS)
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("approval"))
        .filter(F.col("approval") != 0.5)
        .select("doc_id", (F.col("approval") > 0.5).cast("int").alias("label"))
    )
    terms = [F.lit(1.0), *(F.col("statistics")[i] for i in range(n_features))]
    products = [
        F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)
    ]
    train_df = lookup(
        stats_df.select("doc_id", "statistics"), doc_labels, ["doc_id"], "inner"
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for label, sums in train_df.groupBy("label").agg(F.array(*products)).collect():
        upper = np.triu_indices(n_features + 1)
        moments[label][upper] = moments[label].T[upper] = sums
    return _model_from_moments(moments, pooling, ridge)


def _model_from_moments(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian(zero_mean, identity, log_prior) for log_prior in log_priors)
        )

    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    weights = counts / counts.sum()
    pooled = np.tensordot(weights, covariances, 1)
    variances = np.diag(pooled) + weights @ np.square(means - weights @ means)
    # The variance floor stops a feature that was constant in training from dominating the score.
    diagonal = np.diag(np.maximum(variances, 1e-2))
    shrunk = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * diagonal
    return QualityModel(*map(Gaussian, means, np.linalg.cholesky(shrunk), log_priors))


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to the output of :func:`text_statistics`."""

    @F.arrow_udf("double")
    def score_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(batch.flatten().to_numpy().reshape(-1, len(STATISTICS)))
        )

    return stats_df.withColumn("score", score_udf("statistics"))
