"""Language identification with support for multilingual documents.

The model stores byte n-gram likelihoods per language. Each document is split into short segments
that are assumed to be monolingual, and expectation-maximisation (EM) estimates each language's
share. The top-k languages are then selected, with k chosen to maximise the penalised likelihood
(following Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents", 2014). A uniform background component absorbs text that matches none of the trained
languages.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.errors import InvalidFeedError
from tradevet.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from tradevet.llm.corpus import text_or_empty, use_small_batches

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
HASH_BITS = 18
SEGMENT_BYTES = 32
# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256
EM_STEPS = 8
# Each additional language must improve the log-likelihood by PENALTY * log(1 + segment count).
PENALTY = 4.0

_RESULT_COLUMNS = ["lang_pred", "score", "languages"]
_NUM_BUCKETS = 1 << HASH_BITS
_CHUNK_BYTES = 1 << 17
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed n-gram log-likelihood ratios against a uniform background, sorted by language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from per-``lang`` n-gram counts over the full ``text`` of all examples.

    Rows with null text, or a null or undetermined language, are ignored. Duplicate rows are counted
    each time. Raises ``InvalidFeedError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    use_small_batches(examples.sparkSession)
    labelled = examples.filter(F.col("lang") != UNDETERMINED).select(
        "lang", _folded("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InvalidFeedError(f"the examples name more than {MAX_LANGUAGES} languages")
    totals = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    lang_idx = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()

    # Witten-Bell smoothing: the probability mass for unseen n-grams grows with the type/token ratio.
    n_tokens = counts.sum(axis=1, keepdims=True)
    n_types = (counts > 0).sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(n_types / (n_tokens + n_types), 0.02).astype(np.float32)
    log_ratios = np.log(
        (1 - unseen_mass) * counts / n_tokens * _NUM_BUCKETS + unseen_mass
    )
    log_ratios[:, 0] = 0
    return LanguageModel(tuple(languages), log_ratios)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, overwriting them if present.

    ``languages`` maps each language detected in the full text to its share. ``lang_pred`` is the
    language with the largest share, with ties broken alphabetically. ``score`` is that share times
    the probability that the text assigned to the language is actually in it. Text that matches no
    trained language gets the closest one with a score of 0. Text that is null or has no letters
    gets ``und`` with a score of 0, as does all text if the model is empty.
    """
    prediction = _language_mixture_column(documents, model)
    return documents.withColumns({name: prediction[name] for name in _RESULT_COLUMNS})


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep documents whose combined share of ``wanted`` languages is at least ``min_share``.

    ``wanted`` defaults to all languages in the model. Texts that are null, have no letters or are
    mostly in an unknown language are dropped. Duplicate rows and all other columns are preserved.
    """
    shares = _language_mixture_column(documents, model)["languages"]
    if wanted is not None:
        shares = F.map_filter(shares, lambda language, _: language.isin(list(wanted)))
    total_share = F.aggregate(
        F.map_values(shares), F.lit(0.0), lambda acc, share: acc + share
    )
    return documents.filter(total_share >= min_share)


def _folded(text: str) -> Column:
    """Lowercase the text and pad it so that n-grams never span two documents."""
    padding = F.lit(" " * max(NGRAM_BYTES))
    return F.concat(padding, F.lower(F.make_valid_utf8(text_or_empty(text)))).alias(
        "text"
    )


def _language_mixture_column(documents: DataFrame, model: LanguageModel) -> Column:
    use_small_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, languages map<string, double>")
    def language_mixture(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        chunks = iter_batch_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_identify_batch(texts[chunk], local_model) for chunk in chunks]
        )

    return language_mixture(_folded("text"))


def _hash_ngrams(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the hash bucket of the n-gram at each position, with one row per n-gram size.

    Digits and punctuation are treated as spaces. N-grams with two consecutive spaces carry no
    language signal and map to bucket 0, which is ignored.
    """
    size, max_length = end - start, max(NGRAM_BYTES)
    text = data[start : end + max_length].tobytes().ljust(size + max_length)
    cleaned_bytes = np.frombuffer(text.translate(_ASCII_NON_LETTERS_TO_SPACE), np.uint8)
    fourgrams = np.ndarray(size, "<u4", cleaned_bytes, strides=1).copy()
    is_letter = cleaned_bytes != ord(" ")
    pair_has_letter = is_letter[:-1] | is_letter[1:]
    buckets = np.empty((len(NGRAM_BYTES), size), np.intp)
    for row, length in enumerate(NGRAM_BYTES):
        ngram = fourgrams << np.uint32(32 - 8 * length)
        hashed = (ngram ^ (ngram >> 15)) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - HASH_BITS
        )
        is_valid = reduce(
            and_, (pair_has_letter[shift:][:size] for shift in range(length - 1))
        )
        buckets[row] = hashed * is_valid
    return buckets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            data, _ = to_flat_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for start in range(0, len(data), _CHUNK_BYTES):
                buckets = _hash_ngrams(
                    data, start, min(start + _CHUNK_BYTES, len(data))
                )
                counts[language.as_py()] += np.bincount(
                    buckets.ravel(), minlength=_NUM_BUCKETS
                )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": totals[nonzero],
            }
        )


@dataclass(frozen=True, eq=False)
class _Segments:
    """Segment-level language scores for a batch of documents, with one column per segment.

    ``evidence`` holds log-likelihoods minus the column maximum, with one row per language and a
    final row for the background. ``weights`` approximates each segment's fraction of letters.
    ``counts`` is the number of segments in each document.
    """

    evidence: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: LanguageModel) -> "_Segments":
        data, offsets = to_flat_bytes(texts)
        counts = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
        segment_offsets = concat_ranges(np.zeros_like(counts), counts) * SEGMENT_BYTES
        bounds = np.r_[np.repeat(offsets[:-1], counts) + segment_offsets, len(data)]
        evidence = np.zeros(
            (len(model.languages) + 1, len(segment_offsets)), np.float32
        )
        ngram_counts = np.zeros(len(segment_offsets), np.float32)
        chunk_size = _CHUNK_BYTES // SEGMENT_BYTES
        for i in range(0, len(segment_offsets), chunk_size):
            chunk_bounds = bounds[i : i + chunk_size + 1]
            columns = slice(i, i + chunk_size)
            buckets = _hash_ngrams(data, chunk_bounds[0], chunk_bounds[-1])
            starts = chunk_bounds[:-1] - chunk_bounds[0]
            valid_counts = (buckets > 0).sum(axis=0, dtype=np.uint8)
            ngram_counts[columns] = np.add.reduceat(
                valid_counts, starts, dtype=np.float32
            )
            for row, log_ratios in enumerate(model.log_ratios):
                evidence[row, columns] = np.add.reduceat(
                    log_ratios.take(buckets).sum(axis=0), starts
                )
        # Rescale because overlapping n-grams count each byte multiple times.
        evidence = (evidence - evidence.max(axis=0)) / sum(NGRAM_BYTES)
        weights = np.maximum(ngram_counts / (len(NGRAM_BYTES) * SEGMENT_BYTES), 1e-6)
        return cls(evidence, weights, counts)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum segment-level values by document."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def fit(self, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return each document's updated language shares and log-likelihood."""
        likelihoods = np.exp(np.maximum(self.evidence, -60))
        for _ in range(steps):
            joint = likelihoods * np.repeat(
                shares / shares.sum(axis=0), self.counts, axis=1
            )
            marginal = joint.sum(axis=0)
            shares = self.per_document(joint * (self.weights / marginal))
            shares[shares < 1e-9] = 0
        return shares / shares.sum(axis=0), self.per_document(np.log(marginal))

    def choose(self) -> np.ndarray:
        """Return each document's shares for the language set with the best penalised likelihood."""
        monolingual_scores = self.per_document(self.evidence)
        best_shares = np.eye(len(monolingual_scores), dtype=np.float32)[
            :, monolingual_scores.argmax(axis=0)
        ]
        best_score = monolingual_scores.max(axis=0)
        shares, _ = self.fit(np.ones_like(monolingual_scores), EM_STEPS)
        rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
        for k in range(2, np.count_nonzero(shares, axis=0).max() + 1):
            penalty = (k - 1) * PENALTY * np.log1p(self.counts)
            # Log-likelihoods are at most 0, so stop once the penalty alone rules out larger sets.
            if np.all(-penalty <= best_score):
                break
            mixture, log_likelihood = self.fit(shares * (rank < k), 2)
            penalised_score = log_likelihood - penalty
            best_shares = np.where(penalised_score > best_score, mixture, best_shares)
            best_score = np.maximum(best_score, penalised_score)
        return best_shares

    def certainty(self, shares: np.ndarray, top_lang: np.ndarray) -> np.ndarray:
        """Return the probability that segments assigned to ``top_lang`` are in that language."""
        candidate_scores = np.where(
            np.repeat(shares > 0, self.counts, axis=1), self.evidence, -np.inf
        )
        is_top_lang = candidate_scores.argmax(axis=0) == np.repeat(
            top_lang, self.counts
        )
        log_likelihoods = self.per_document(self.evidence * is_top_lang).astype(
            np.float64
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return likelihoods[top_lang, np.arange(len(top_lang))] / likelihoods.sum(axis=0)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    top_lang = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    shares = np.zeros((0, len(texts)))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        segments = _Segments.of(texts, model)
        mixture = segments.choose()
        shares = np.minimum(mixture[:-1] * has_letter, 1, dtype=np.float64)
        fallback_lang = segments.per_document(segments.evidence[:-1]).argmax(axis=0)
        top_lang = np.where(shares.any(axis=0), shares.argmax(axis=0), fallback_lang)
        scores = shares.max(axis=0) * segments.certainty(mixture, top_lang)
        top_lang[~has_letter] = len(model.languages)

    labels = pa.array([*model.languages, UNDETERMINED])
    doc_idx, lang_idx = np.nonzero(shares.T)
    languages = pa.MapArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(shares, axis=0)).astype(np.int32),
        labels.take(lang_idx),
        pa.array(shares[lang_idx, doc_idx]),
    )
    return pa.StructArray.from_arrays(
        [labels.take(top_lang), pa.array(scores), languages], _RESULT_COLUMNS
    )
