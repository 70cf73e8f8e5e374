"""Evaluate the models on held-out trades and on degenerate training data."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import to_multiset, make_booking, bookings, make_df
from tradevet.domain import PERMITTED_INSTRUMENTS
from tradevet.models import booking_errors, instrument_types
from tradevet.models.anomalies import score_anomalies
from tradevet.models.saving import load_model
from tradevet.operators.cleaning import clean, latest_bookings, standardise
from tradevet.queries.investigations import (
    TEST_FROM,
    error_scores,
    instrument_predictions,
)
from tradevet.schemas import SPOT_CHECKS, TRADE_COLUMNS
from tradevet.sources.tables import Tables

BLANK_BOOKING = make_booking(**{**dict.fromkeys(TRADE_COLUMNS), "trade_id": "blank"})


def make_spot_check(check_id, trade_id, is_error, day=1):
    return dict(
        zip(SPOT_CHECKS.names, (check_id, trade_id, datetime(2026, 6, day), is_error))
    )


@pytest.fixture(scope="module")
def scores(spark, medium_tables):
    return error_scores(spark, medium_tables).collect()


def test_error_model_meets_auc_threshold_on_held_out_trades(scores):
    test_rows = [row for row in scores if row.split == "TEST"]
    positive_scores = [row.error_probability for row in test_rows if row.label]
    negative_scores = [row.error_probability for row in test_rows if not row.label]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.70
    assert all(0 <= row.error_probability <= 1 for row in scores)


def test_held_out_labels_do_not_leak_into_scores(spark, store, medium_tables, scores):
    test_ids = {row.trade_id for row in scores if row.split == "TEST"}
    checks = pq.read_table(f"{medium_tables}/spot_checks.parquet").to_pylist()
    for record in checks:
        if record["trade_id"] in test_ids and record["is_error"] is not None:
            record["is_error"] = not record["is_error"]
    trades_df = clean(Tables(spark, medium_tables).bookings)
    flipped_checks_df = make_df(spark, checks, SPOT_CHECKS)
    metrics = booking_errors.train_and_score(
        trades_df, flipped_checks_df, store, TEST_FROM
    )
    assert metrics["test_area_under_roc"] <= 0.30
    retrained_scores = dict(
        store.read(booking_errors.SCORES)
        .select("trade_id", "error_probability")
        .collect()
    )
    assert retrained_scores == pytest.approx(
        {row.trade_id: row.error_probability for row in scores}, abs=1e-9
    )

    unseen_df = standardise(
        bookings(spark, BLANK_BOOKING, make_booking(source_system="NEW"))
    )
    scored_df = booking_errors.score(
        load_model(store), booking_errors.with_features(unseen_df)
    )
    assert all(
        0 < probability < 1
        for probability in to_multiset(scored_df, "error_probability")
    )


def test_latest_non_null_label_is_used_and_single_class_gives_constant_score(
    spark, store
):
    trades_df = clean(
        bookings(
            spark,
            make_booking("A", trade_date=None),
            make_booking("B"),
            make_booking("C"),
        )
    )
    checks = [
        make_spot_check(1, "A", True),
        make_spot_check(2, "A", False),
        make_spot_check(3, "A", None, day=2),
        make_spot_check(4, "B", True),
    ]
    booking_errors.train_and_score(
        trades_df, make_df(spark, checks, SPOT_CHECKS), store, TEST_FROM
    )
    scored_df = store.read(booking_errors.SCORES)
    expected = [("TRAIN", False), ("TEST", True), ("UNLABELLED", None)]
    assert to_multiset(scored_df, "split", "label") == to_multiset(expected)
    assert (
        len(to_multiset(scored_df, "error_probability")) == 1
        and load_model(store) is None
    )


def test_instrument_model_meets_accuracy_threshold_on_held_out_trades(
    spark, medium_tables
):
    rows = instrument_predictions(spark, medium_tables).collect()
    is_correct = [
        row.predicted_type == row.instrument_type for row in rows if row.split == "TEST"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.80
    assert all(
        row.predicted_type in PERMITTED_INSTRUMENTS and 0 < row.confidence <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    ("test_from", "suggestion"), [(TEST_FROM, None), (date.max, "FX_FORWARD")]
)
def test_suggestions_require_at_least_one_training_example(
    spark, store, test_from, suggestion
):
    latest_df = latest_bookings(
        standardise(bookings(spark, make_booking(), BLANK_BOOKING))
    )
    instrument_types.train_and_suggest(latest_df, store, test_from)
    suggestions_df = store.read(instrument_types.SUGGESTIONS)
    assert to_multiset(suggestions_df, "trade_id", "predicted_type") == to_multiset(
        [("blank", suggestion)]
    )


def test_injected_anomalies_rank_highest_with_expected_reason(cluster_like):
    rng = random.Random(12)
    normal_bookings = [
        make_booking(
            f"TRD-{i}",
            notional_amount=str(rng.randint(60, 180)),
            booking_timestamp=f"2026-03-02T{rng.randint(10, 14)}:00:00",
        )
        for i in range(500)
    ]
    anomalies = [
        make_booking("SIZE", notional_amount="9000000"),
        make_booking("TENOR", maturity_date="2099-12-31"),
        make_booking("CURRENCY_PAIR", quote_currency=None),
        make_booking("BOOKING_HOUR", booking_timestamp="2026-03-02T03:00:00"),
        make_booking("SOURCE", source_system="FAX"),
    ]
    rows = score_anomalies(
        clean(bookings(cluster_like, *normal_bookings, *anomalies))
    ).collect()
    top_ranked = sorted(rows, key=lambda row: -row.anomaly_score)[: len(anomalies)]
    assert len(rows) == len(normal_bookings) + len(anomalies)
    assert all(row.main_reason == row.trade_id for row in top_ranked)
