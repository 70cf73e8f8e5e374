"""Analyst reports: suspected errors that pass validation, and suggested fixes for failures."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradevet.models import booking_errors, instrument_types
from tradevet.models.anomalies import score_anomalies
from tradevet.operators import double_bookings, notionals
from tradevet.operators.cleaning import clean, latest_bookings, standardise
from tradevet.operators.sampling import stratified_sample
from tradevet.operators.spelling import suggest_counterparties
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables

# Train/test split: models train on earlier trade dates and are evaluated on the rest.
TEST_FROM = date(2026, 3, 1)

logger = logging.getLogger(__name__)


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that duplicate the terms of one booked shortly before under another id."""
    return double_bookings.find_duplicate_deals(clean(Tables(spark, data_dir).bookings))


def double_booking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of trades that are likely duplicates of the same deal."""
    return double_bookings.cluster_duplicate_deals(
        clean(Tables(spark, data_dir).bookings)
    )


def reused_repository_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository references shared by multiple trades."""
    return double_bookings.find_shared_references(
        clean(Tables(spark, data_dir).bookings)
    )


def counterparty_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching known counterparty for each unknown id."""
    tables = Tables(spark, data_dir)
    return suggest_counterparties(clean(tables.bookings), tables.limits)


def notional_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notionals that are outliers for their counterparty, instrument and currency."""
    return notionals.find_outliers(clean(Tables(spark, data_dir).bookings))


def sample_trades_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample for manual audit, stratified by source and instrument."""
    return stratified_sample(clean(Tables(spark, data_dir).bookings))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trade's anomaly score and what makes it anomalous."""
    return score_anomalies(clean(Tables(spark, data_dir).bookings))


def error_scores(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return each cleaned trade's error probability from a model trained on the spot checks."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    trades = clean(tables.bookings)
    metrics = booking_errors.train_and_score(
        trades, tables.spot_checks, store, test_from
    )
    logger.info("booking error model: %s", metrics)
    return store.read(booking_errors.SCORES)


def instrument_predictions(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict a permitted instrument type from each trade's terms, including rejected trades."""
    store = TableStore.temporary(spark)
    latest = latest_bookings(standardise(Tables(spark, data_dir).bookings))
    metrics = instrument_types.train_and_suggest(latest, store, test_from)
    logger.info("instrument model: %s", metrics)
    return store.read(instrument_types.PREDICTIONS)
