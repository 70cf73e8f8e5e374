"""Compute a feed's overall validation status, and write and read the JSON report.

A report is a single small file, ``validation_report.json``. Each rule result references a directory
of JSON Lines files containing all of that rule's failing records. The report is written last and
atomically, so it always describes a complete run.
"""

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradevet.errors import InvalidRuleError, StoreError
from tradevet.functions.times import TIMESTAMP_FORMAT, timestamp_ntz_literal
from tradevet.operators.joins import union_all
from tradevet.parallel import run_concurrently
from tradevet.rules.catalogue import CATEGORIES
from tradevet.rules.rule import Rule, build_result_struct, run_suite, status_column
from tradevet.sources.feeds import Feeds
from tradevet.sources.files import Location

REPORT_FILE = "validation_report.json"
RUNS_DIR = "runs"

_RESULT_SCHEMA = (
    "STRUCT<rule_id STRING, ordinal INT, category STRING, description STRING, "
    "passed BIGINT, failed BIGINT, status STRING, regulatory_note STRING>"
)
_SECTIONS_SCHEMA = (
    f"validation_results STRUCT<by_category MAP<STRING, ARRAY<{_RESULT_SCHEMA}>>, "
    f"failures_only ARRAY<{_RESULT_SCHEMA}>>"
)


def materialise_summary(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate the per-rule summary so it can be reused without rerunning the rules."""
    return summary.sparkSession.createDataFrame(summary.toArrow())


def compute_verdict(summary: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row with the feed's overall status. Any failing record rejects the feed."""
    num_failed = F.count_if(F.col("status") == "FAIL")
    failure_msg = F.format_string(
        "Hold this data back until %d failed rule(s) are fixed.", num_failed
    )
    recommendation = F.when(num_failed > 0, failure_msg).otherwise(
        "The data is fit for use downstream."
    )
    return summary.agg(
        timestamp_ntz_literal(run_time).alias("generated_at"),
        status_column(num_failed > 0).alias("overall_status"),
        F.count("*").alias("total_rules_run"),
        (F.count("*") - num_failed).alias("rules_passed"),
        num_failed.alias("rules_failed"),
        F.sum("failed").alias("failing_records"),
        recommendation.alias("recommendation"),
    )


def failures_only(summary: DataFrame) -> DataFrame:
    """Return the results of failed rules, in suite order."""
    return summary.filter(F.col("status") == "FAIL").orderBy("ordinal")


def by_category(summary: DataFrame) -> DataFrame:
    """Collect ``results`` per category in suite order, including empty standard categories."""
    standard_df = summary.sparkSession.range(1).select(
        F.posexplode(F.lit(list(CATEGORIES))).alias("place", "category")
    )
    return (
        union_all(
            [standard_df, summary.select("category", F.struct("*").alias("result"))]
        )
        .groupBy("category")
        .agg(F.min("place").alias("place"), F.collect_list("result").alias("results"))
        .withColumn(
            "results", F.array_sort("results", lambda a, b: a["ordinal"] - b["ordinal"])
        )
        .orderBy(F.asc_nulls_last("place"), "category")
        .drop("place")
    )


def new_run_folder(run_time: datetime) -> str:
    """Generate a unique output directory path for a run, relative to the report."""
    return f"{RUNS_DIR}/{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def save_report(
    rules: Sequence[Rule],
    feeds: Feeds,
    output: str,
    run_time: datetime,
    run_folder: str | None = None,
    sections: Mapping[str, Any] | None = None,
) -> "SavedReport":
    """Run the rules, save all failing records and overwrite the report in ``output``.

    Any extra ``sections`` are added to the report unchanged.
    """
    spark = feeds.trades.sparkSession
    failures_dir = f"{run_folder or new_run_folder(run_time)}/failures"
    outcomes = run_suite(rules, feeds)
    failures = {rule.rule_id: outcome.records for rule, outcome in zip(rules, outcomes)}
    counts = _save_failures(failures, f"{output}/{failures_dir}")
    summary = _build_summary(
        spark, rules, [outcome.population for outcome in outcomes], counts
    )
    views = (
        compute_verdict(summary, run_time),
        by_category(summary),
        failures_only(summary),
    )
    (verdict,), categories, failed_rules = run_concurrently(
        spark, [view.collect for view in views]
    )
    failure_refs = {
        rule_id: {"path": f"{failures_dir}/rule={rule_id}", "schema": df.schema.toDDL()}
        for rule_id, df in failures.items()
    }

    def build_entries(results: Sequence[Any]) -> list[dict[str, Any]]:
        entries = [
            {k: v for k, v in row.asDict().items() if v is not None} for row in results
        ]
        return [
            {**entry, "failing_records": failure_refs[entry["rule_id"]]}
            for entry in entries
        ]

    metadata = {**verdict.asDict(), "generated_at": run_time.isoformat()}
    recommendation = metadata.pop("recommendation")
    document = {
        "report_metadata": metadata,
        **(sections or {}),
        "validation_results": {
            "by_category": {
                category: build_entries(results) for category, results in categories
            },
            "failures_only": build_entries(failed_rules),
        },
        "recommendation": recommendation,
    }
    Location(spark, f"{output}/{REPORT_FILE}").write_json(document, replace=True)
    return SavedReport(spark, output)


def _save_failures(failures: Mapping[str, DataFrame], path: str) -> list[int]:
    """Write failing records to ``rule=<id>`` partitions in one job and return per-rule counts."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}
    json_lines = union_all(
        df.select(
            F.lit(rule_id).alias("rule"),
            F.to_json(F.struct("*"), options).alias("line"),
        )
        for rule_id, df in failures.items()
    )
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("rule") == rule_id).alias(rule_id) for rule_id in failures
    ]
    json_lines.observe(observation, *count_exprs).write.partitionBy("rule").text(path)
    for rule_id in failures:
        Location(json_lines.sparkSession, f"{path}/rule={rule_id}").make_folder()
    return [observation.get[rule_id] for rule_id in failures]


def _build_summary(
    spark: SparkSession,
    rules: Sequence[Rule],
    populations: list[int],
    failure_counts: list[int],
) -> DataFrame:
    results = [
        build_result_struct(
            rule, ordinal, F.lit(population).cast("long"), F.lit(failed).cast("long")
        )
        for ordinal, (rule, population, failed) in enumerate(
            zip(rules, populations, failure_counts), 1
        )
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*results)))


class SavedReport:
    """Reader for a saved validation report. Does not rerun any rules."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        report_file = Location(spark, f"{output}/{REPORT_FILE}")
        if not report_file.exists():
            raise StoreError(f"{output} holds no validation report")
        self.document: dict[str, Any] = report_file.read_json()
        categories = self.document["validation_results"]["by_category"].values()
        self._records = {
            r["rule_id"]: r["failing_records"] for c in categories for r in c
        }

    @property
    def rule_ids(self) -> list[str]:
        """The IDs of the rules that were run."""
        return list(self._records)

    @property
    def run_folder(self) -> str:
        """The run's output directory, relative to the report."""
        return next(iter(self._records.values()))["path"].rpartition("/failures/")[0]

    @property
    def approved(self) -> bool:
        """Whether every rule passed."""
        return self.document["report_metadata"]["overall_status"] == "PASS"

    def entries(self) -> DataFrame:
        """Return every rule result with its ``section`` and ``list_position`` in the report."""
        reader = self._spark.read.schema(_SECTIONS_SCHEMA).options(
            multiLine=True, mode="FAILFAST"
        )
        report_df = reader.json(f"{self._output}/{REPORT_FILE}").select(
            "validation_results.*"
        )
        results_by_section = {
            "by_category": F.explode(F.map_values("by_category")),
            "failures_only": F.col("failures_only"),
        }
        return union_all(
            report_df.select(results.alias("results"))
            .select(F.posexplode("results"))
            .select(
                F.lit(section).alias("section"),
                (F.col("pos") + 1).alias("list_position"),
                "col.*",
            )
            for section, results in results_by_section.items()
        )

    def summary(self) -> DataFrame:
        """Return one row per rule with its counts and status."""
        category_entries = self.entries().filter(F.col("section") == "by_category")
        return category_entries.drop("section", "list_position")

    def failing_records(self, rule_id: str) -> DataFrame:
        """Read all failing records for a rule, using their original schema."""
        if rule_id not in self._records:
            raise InvalidRuleError(
                f"the report in {self._output} has no rule {rule_id}"
            )
        failure_ref = self._records[rule_id]
        reader = self._spark.read.schema(failure_ref["schema"]).option(
            "mode", "FAILFAST"
        )
        return reader.json(f"{self._output}/{failure_ref['path']}")

    def drill_down(self, rule_ids: Sequence[str]) -> DataFrame:
        """Union the failing records of several rules, filling missing evidence columns with null.

        Columns whose data type differs between rules are cast to string.
        """
        failures = {rule_id: self.failing_records(rule_id) for rule_id in rule_ids}
        type_counts = Counter(
            name for name, _ in {c for df in failures.values() for c in df.dtypes}
        )
        return union_all(
            df.select(
                F.lit(rule_id).alias("rule_id"),
                *[
                    F.col(c).cast("string") if type_counts[c] > 1 else c
                    for c in df.columns
                ],
            )
            for rule_id, df in failures.items()
        )

    def records_saved(self) -> DataFrame:
        """Count the records actually stored in each rule's output files."""
        return union_all(
            self.failing_records(rule_id).agg(
                F.lit(rule_id).alias("rule_id"), F.count("*").alias("records_saved")
            )
            for rule_id in self._records
        )
