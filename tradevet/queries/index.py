"""Registry of all built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradevet.queries import (
    cleaning,
    credit_limits,
    exception_lists,
    exposure,
    ingestion,
    investigations,
    monitoring,
    profiles,
    reconciliation,
    rule_failures,
    streams,
    validation,
    warehouse,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    profiles,
    cleaning,
    rule_failures,
    exception_lists,
    validation,
    exposure,
    credit_limits,
    reconciliation,
    warehouse,
    monitoring,
    investigations,
    streams,
)

REPORTS: dict[str, Report] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
