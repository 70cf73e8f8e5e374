"""Validation rule definition and suite execution."""

import re
from collections import ChainMap, Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradevet.errors import InvalidRuleError
from tradevet.functions.logic import any_of
from tradevet.operators.joins import union_all
from tradevet.parallel import run_concurrently
from tradevet.sources.feeds import Feeds
from tradevet.sources.scratch import materialise

Subject = Callable[[Feeds], DataFrame]


def get_trades(feeds: Feeds) -> DataFrame:
    """Return the trades unchanged. This is the default rule subject."""
    return feeds.trades


@dataclass(frozen=True, eq=False)
class Rule:
    """A business validation rule.

    ``subject`` builds the DataFrame to validate from the feeds. Rows matching ``scope`` form the
    population, and those that also match ``fails`` are reported with their ``evidence`` columns.
    A row passes if the condition evaluates to null. ``requires`` lists the required trade columns.
    ``marks`` optionally enriches the subject with extra columns; it must not add or drop rows, so
    that the rule can share a scan with other rules.
    """

    rule_id: str
    category: str
    description: str
    requires: Sequence[str]
    fails: Column
    evidence: Sequence[Column | str] = ("trade_id",)
    scope: Column = field(default_factory=lambda: F.lit(True))
    subject: Subject = get_trades
    regulatory_note: str | None = None
    marks: Callable[[DataFrame, Feeds], DataFrame] | None = None

    def __post_init__(self) -> None:
        # The ID must be path-safe: it names the partition directory for the rule's failing records.
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.rule_id):
            raise InvalidRuleError(
                f"rule id {self.rule_id!r} must be letters, digits, _ and -"
            )

    def population(self) -> Column:
        """Return an aggregate expression that counts the subject's in-scope records."""
        return F.count_if(self.scope)

    def failed(self) -> Column:
        """Return an aggregate expression that counts the subject's failing records."""
        return F.count_if(self.scope & self.fails)

    def failing_records(self, feeds: Feeds) -> DataFrame:
        """Return all failing records with their evidence columns."""
        self.check_columns(feeds)
        failures = _build_shared_subject([self], feeds).filter(self.scope & self.fails)
        return self.records(failures.select(*self.evidence), feeds)

    def records(self, evidence: DataFrame, feeds: Feeds) -> DataFrame:
        """Return the records to report, given the evidence columns of the failing rows."""
        return evidence

    def check_columns(self, feeds: Feeds) -> None:
        """Raise ``InvalidRuleError`` if the trades are missing a required column."""
        missing = [name for name in self.requires if name not in feeds.trades.columns]
        if missing:
            raise InvalidRuleError(
                f"rule {self.rule_id} needs the columns {', '.join(missing)}"
            )


def status_column(has_failed: Column) -> Column:
    """Return a column that is FAIL when ``has_failed`` is true and PASS otherwise."""
    return F.when(has_failed, "FAIL").otherwise("PASS")


def validate_suite(rules: Sequence[Rule], feeds: Feeds) -> None:
    """Fail fast on an empty suite, duplicate rule IDs or missing required columns."""
    if not rules:
        raise InvalidRuleError("a suite needs at least one rule")
    duplicate_ids = [
        rule_id for rule_id, n in Counter(r.rule_id for r in rules).items() if n > 1
    ]
    if duplicate_ids:
        raise InvalidRuleError(f"rule ids must be unique: {', '.join(duplicate_ids)}")
    for rule in rules:
        rule.check_columns(feeds)


def build_result_struct(
    rule: Rule, ordinal: int, population: Column, num_failed: Column
) -> Column:
    """Build a rule's summary row as a struct column."""
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(ordinal).alias("ordinal"),
        F.lit(rule.category).alias("category"),
        F.lit(rule.description).alias("description"),
        (population - num_failed).alias("passed"),
        num_failed.alias("failed"),
        status_column(num_failed > 0).alias("status"),
        F.lit(rule.regulatory_note).cast("string").alias("regulatory_note"),
    )


def summarise(rules: Sequence[Rule], feeds: Feeds) -> DataFrame:
    """Return one row of counts and status per rule. Rules with the same subject share one scan."""
    validate_suite(rules, feeds)

    def summarise_group(group: list[Rule]) -> DataFrame:
        results = [
            build_result_struct(r, rules.index(r) + 1, r.population(), r.failed())
            for r in group
        ]
        return (
            _build_shared_subject(group, feeds)
            .agg(F.array(*results).alias("all"))
            .select(F.inline("all"))
        )

    return union_all(map(summarise_group, _group_by_subject(rules)))


@dataclass(frozen=True)
class RuleOutcome:
    """A rule's in-scope record count and failing records."""

    population: int
    records: DataFrame


def run_suite(rules: Sequence[Rule], feeds: Feeds) -> list[RuleOutcome]:
    """Run the rules and return their outcomes in suite order.

    A single scan per subject counts the in-scope records and materialises the failures.
    """
    validate_suite(rules, feeds)
    jobs = [
        partial(_run_rule_group, group, feeds) for group in _group_by_subject(rules)
    ]
    outcomes = ChainMap(*run_concurrently(feeds.trades.sparkSession, jobs))
    return [outcomes[rule] for rule in rules]


def _run_rule_group(rules: list[Rule], feeds: Feeds) -> dict[Rule, RuleOutcome]:
    rules_by_col = {f"rule{index}": rule for index, rule in enumerate(rules)}
    observation = Observation()
    evidence_cols = [
        F.when(rule.scope & rule.fails, F.struct(*rule.evidence)).alias(name)
        for name, rule in rules_by_col.items()
    ]
    failures = materialise(
        _build_shared_subject(rules, feeds)
        .observe(
            observation,
            *[rule.population().alias(name) for name, rule in rules_by_col.items()],
        )
        # The generator blocks predicate pushdown, which would re-evaluate every rule in the filter.
        .select(F.inline(F.array(F.struct(*evidence_cols))))
        .filter(any_of(F.col(name).isNotNull() for name in rules_by_col))
    )
    return {
        rule: RuleOutcome(
            observation.get[name],
            rule.records(failures.dropna(subset=name).select(f"{name}.*"), feeds),
        )
        for name, rule in rules_by_col.items()
    }


def _group_by_subject(rules: Sequence[Rule]) -> list[list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.subject].append(rule)
    return list(groups.values())


def _build_shared_subject(rules: Sequence[Rule], feeds: Feeds) -> DataFrame:
    """Build the rules' shared subject and apply each distinct ``marks`` enrichment once."""
    df = rules[0].subject(feeds)
    for enrich in dict.fromkeys(rule.marks for rule in rules if rule.marks):
        df = enrich(df, feeds)
    return df
