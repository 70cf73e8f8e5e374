"""Compare a saved validation report with a baseline before sign-off, without rerunning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import null_to_false
from tradevet.operators.joins import union_all
from tradevet.rules.report import SavedReport

# Key columns that identify a failing record's subject, in priority order. A record with neither
# column applies to the whole portfolio.
_SUBJECTS = ("trade_id", "counterparty_id")


def compare_reports(baseline: SavedReport, current: SavedReport) -> DataFrame:
    """Return both reports' counts per rule, plus counts of newly failing and resolved subjects.

    A rule present in only one report has null counts for the other and is marked as a mismatch.
    """
    is_current = F.col("is_current")
    failure_changes = (
        union_all(
            [
                _get_failing_subjects(baseline, False),
                _get_failing_subjects(current, True),
            ]
        )
        .groupBy("rule_id", "subject")
        .agg(
            F.bool_and(is_current).alias("is_new"),
            F.bool_and(~is_current).alias("is_gone"),
        )
        .groupBy("rule_id")
        .agg(F.count_if("is_new").alias("new"), F.count_if("is_gone").alias("gone"))
    )
    baseline_df, current_df = (
        r.summary().select("rule_id", "passed", "failed") for r in (baseline, current)
    )
    counts = baseline_df.toDF("rule_id", "baseline_passed", "baseline_failed").join(
        current_df, "rule_id", "full"
    )
    counts_match = (F.col("passed") == F.col("baseline_passed")) & (
        F.col("failed") == F.col("baseline_failed")
    )
    return counts.join(failure_changes, "rule_id", "left").select(
        *counts.columns,
        F.zeroifnull("new").alias("newly_failing"),
        F.zeroifnull("gone").alias("no_longer_failing"),
        null_to_false(counts_match).alias("matches_baseline"),
    )


def _get_failing_subjects(report: SavedReport, is_current: bool) -> DataFrame:
    def get_rule_subjects(rule_id: str) -> DataFrame:
        records = report.failing_records(rule_id)
        subject = next(
            (records[c] for c in _SUBJECTS if c in records.columns), F.lit(None)
        )
        return records.select(
            F.lit(rule_id).alias("rule_id"),
            subject.cast("string").alias("subject"),
            F.lit(is_current).alias("is_current"),
        )

    return union_all(map(get_rule_subjects, report.rule_ids))
