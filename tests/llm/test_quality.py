"""Test the quality classifier against the closed-form Gaussian posterior and held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tests.builders import to_multiset, make_df
from tests.llm.corpora import make_corpus, random_text
from tradevet.llm import queries
from tradevet.llm.batches import RUN_BYTES
from tradevet.llm.quality import STATISTICS, fit_quality, score_quality, text_statistics

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_scores_match_two_class_gaussian_posterior(cluster_like):
    # Both classes have the same mean, so separating them requires a quadratic decision boundary.
    labels = np.arange(600) % 3 > 0
    features = np.random.default_rng(0).normal(size=(600, len(STATISTICS))) * (
        2 - labels[:, None]
    )
    stats_df = make_df(
        cluster_like,
        enumerate(features.tolist()),
        "doc_id LONG, statistics ARRAY<DOUBLE>",
    )
    labels_df = make_df(
        cluster_like, enumerate(labels.astype(int).tolist()), LABELS_SCHEMA
    )
    scored_df = score_quality(
        stats_df, fit_quality(stats_df, labels_df, pooling=0, ridge=0)
    )

    def compute_joint_density(samples):
        centred = features - samples.mean(axis=0)
        covariance = np.cov(samples.T, bias=True)
        sq_distances = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    pos_density = compute_joint_density(features[labels])
    neg_density = compute_joint_density(features[~labels])
    scores = np.array([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert scores == pytest.approx(pos_density / (pos_density + neg_density))
    assert np.mean((scores > 0.5) == labels) > 0.9


def test_scores_edge_cases_and_detects_trailing_spam(spark):
    # The negative examples are deliberately corrupted with spam.
    positives = [(i, random_text(i, 50 * i)) for i in range(1, 30)]
    negatives = [(-i, f"{text} {'SPAM!! ' * 40 * i}") for i, text in positives]
    edge_cases = [
        (None, "no id"),
        (50, None),
        (51, ""),
        (51, ""),
        (52, " \n"),
        (53, "字\x00"),
    ]
    long_docs = [
        (60, random_text(0, 3000)),
        (61, f"{random_text(0, 3000)} {'SPAM!! ' * 300_000}"),
    ]
    stats_df = text_statistics(
        make_corpus(spark, positives + negatives + edge_cases + long_docs)
    )
    labels = [(doc_id, int(doc_id > 0)) for doc_id, _ in positives + negatives]
    model = fit_quality(stats_df, make_corpus(spark, labels, LABELS_SCHEMA))
    rows = score_quality(stats_df, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 66 and all(0 <= row.score <= 1 for row in rows)
    assert scores[50] == scores[51] and scores[60] > 0.9 and scores[61] < 0.1


def test_repetition_statistics_cover_full_text_of_long_document(spark):
    passage = random_text(1, RUN_BYTES // 6)
    texts = [
        f"{passage} {passage}",
        "echo " * (RUN_BYTES // 2),
        "a b a b a",
        "a a",
        "a",
        "",
    ]
    rows = (
        text_statistics(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        words = text.split()
        trigrams = list(zip(words, words[1:], words[2:]))
        expected = {
            "repeated_words": len(words) - len(set(words)),
            "commonest_word": max(Counter(words).values(), default=1) - 1,
            "doubled_words": sum(
                left == right for left, right in zip(words, words[1:])
            ),
            "repeated_phrases": len(trigrams) - len(set(trigrams)),
        }
        actual = dict(zip(STATISTICS, row.statistics))
        length = np.exp(actual["words"])
        assert {
            name: round(np.sin(actual[name]) ** 2 * length) for name in expected
        } == expected


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (3, None), (3, 7), (None, 0)], 2 / 3),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    stats_df = text_statistics(
        make_corpus(spark, [(1, "a b"), (2, "C!"), (3, None), (None, "d")])
    )
    scored_df = score_quality(
        stats_df, fit_quality(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 4)


def test_empty_corpus(spark):
    stats_df = text_statistics(make_corpus(spark, []))
    assert score_quality(
        stats_df, fit_quality(stats_df, make_df(spark, [], LABELS_SCHEMA))
    ).isEmpty()


def test_accuracy_on_held_out_labels(spark, medium_tables):
    held_out_df = queries.quality_scores(spark, medium_tables).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, medium_tables, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df, "quality", "predicted")
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
    )
