"""Track new, ageing and resolved rule failures across validation runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.errors import StoreError
from tradevet.operators.checks import explode_failed_rules, with_failed_rules
from tradevet.operators.joins import union_all
from tradevet.sources.store import TableStore

REGISTER = "exception_register"
_KEY = ("trade_id", "rule_id")


def record_run(
    store: TableStore, trades: DataFrame, limits: DataFrame, run_date: date
) -> bool:
    """Validate the clean trades and open, update, resolve or reopen their exceptions.

    Repeating a recorded run is a no-op that returns ``False``. Runs must be recorded in date order.
    """
    run_id = run_date.isoformat()
    if store.has_applied(run_id):
        return False
    if run_id < store.progress.get("latest_run", run_id):
        raise StoreError(f"the register already holds a later run than {run_id}")

    run_date_col = F.lit(run_date)
    failures = explode_failed_rules(
        with_failed_rules(trades, limits), "trade_id"
    ).withColumns(
        {
            "first_seen": run_date_col,
            "last_seen": run_date_col,
            "runs_failed": F.lit(1),
            "state": F.lit("OPEN"),
        }
    )
    existing = [store.read(REGISTER)] if REGISTER in store else []
    changes = (
        union_all([failures, *existing])
        .groupBy(*_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("runs_failed").alias("runs_failed"),
            F.bool_or(F.col("state") == "OPEN").alias("is_or_was_open"),
        )
        .filter("is_or_was_open")
        .drop("is_or_was_open")
        .withColumn(
            "state",
            F.when(F.col("last_seen") == run_date_col, "OPEN").otherwise("RESOLVED"),
        )
    )
    with store.commit(run_id, latest_run=run_id) as commit:
        commit.upsert(REGISTER, changes, _KEY)
    return True
