"""Credit limits over time: current records, effective-dated history and point-in-time checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradevet.domain import RATING_SCALE
from tradevet.functions.logic import any_of, first_matching_label, null_to_false
from tradevet.functions.money import null_to_zero
from tradevet.operators.cleaning import with_amount
from tradevet.operators.exposure import gross_exposure
from tradevet.operators.joins import lookup_as_of
from tradevet.operators.ordering import first_per_key
from tradevet.schemas import LIMITS
from tradevet.sources.scratch import materialise

RECORD_COLUMNS = (*LIMITS.names, "update_id", "is_revoked")


def to_limit_records(df: DataFrame) -> DataFrame:
    """Normalise limits or limit updates to a common schema; base limits get a null update id."""
    if "update_id" not in df.columns:
        df = df.withColumns(
            {"update_id": F.lit(None).cast("long"), "is_revoked": F.lit(False)}
        )
    return df.select(*RECORD_COLUMNS)


def precedence() -> Column:
    """Return the record sort key: approval date, then update id. The greatest takes precedence."""
    return F.struct("approved_date", "update_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each counterparty.

    Revocations are kept as tombstones so that they supersede late-arriving older approvals.
    """
    return first_per_key(records, ["counterparty_id"], [precedence().desc()])


def build_limit_history(limits: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each counterparty's limit.

    Each version is valid until the next approval or revocation. Records are deduplicated per day,
    so each window partition has at most one row per calendar day.
    """
    records = (
        to_limit_records(limits)
        .unionByName(to_limit_records(updates))
        .dropna(subset="approved_date")
    )
    daily = first_per_key(
        records, ["counterparty_id", "approved_date"], [precedence().desc()]
    )
    window = Window.partitionBy("counterparty_id").orderBy("approved_date")
    periods = daily.withColumn("valid_to", F.lead("approved_date").over(window))
    return periods.filter(~F.col("is_revoked")).select(
        "counterparty_id",
        F.col("approved_date").alias("valid_from"),
        "valid_to",
        "credit_limit_eur",
        "credit_rating",
    )


def cover_at_trade_date(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Check each trade individually against the limit in effect on its trade date."""
    limit = F.col("credit_limit_eur")
    required_columns = ("counterparty_id", "trade_date", "amount")
    outcome = first_matching_label(
        {
            "UNCHECKABLE": any_of(F.col(name).isNull() for name in required_columns),
            "NO_LIMIT": limit.isNull(),
            "ABOVE_LIMIT": F.col("amount") > limit,
        },
        otherwise="COVERED",
    )
    trade_amounts = materialise(
        with_amount(trades).select("trade_id", *required_columns)
    )
    joined = lookup_as_of(trade_amounts, history, "counterparty_id", "trade_date")
    return joined.withColumn("outcome", outcome).drop("amount", "valid_to")


def reviews_due(
    trades: DataFrame, history: DataFrame, as_of: date, max_age_days: int = 365
) -> DataFrame:
    """Return the limits in effect that are stale or follow a downgrade, with gross exposure."""

    def rating_rank(rating_column: str) -> Column:
        return F.nullifzero(
            F.array_position(F.lit(list(RATING_SCALE)), F.col(rating_column))
        )

    as_of_date = F.lit(as_of)
    age_days = F.datediff(as_of_date, "valid_from")
    window = Window.partitionBy("counterparty_id").orderBy("valid_from")
    due_limits = (
        history.withColumn("previous_rating", F.lag("credit_rating").over(window))
        .filter(
            (F.col("valid_from") <= as_of_date)
            & ~null_to_false(F.col("valid_to") <= as_of_date)
        )
        .select(
            "counterparty_id",
            age_days.alias("age_days"),
            "credit_rating",
            "previous_rating",
            (age_days > max_age_days).alias("is_stale"),
            null_to_false(
                rating_rank("credit_rating") > rating_rank("previous_rating")
            ).alias("is_downgraded"),
        )
        .filter(F.col("is_stale") | F.col("is_downgraded"))
    )
    exposure = null_to_zero("total_exposure_eur").alias("total_exposure_eur")
    with_exposure = due_limits.join(gross_exposure(trades), "counterparty_id", "left")
    return with_exposure.select(*due_limits.columns, exposure)
