"""Identify output paths that a retention policy can delete. Jobs never delete data themselves."""

from tradevet.models.saving import MODELS
from tradevet.rules.report import REPORT_FILE, RUNS_DIR, SavedReport
from tradevet.sources.files import Location
from tradevet.sources.fixed_paths import list_stale_folders
from tradevet.sources.store import TableStore


def list_obsolete_paths(store: TableStore) -> list[str]:
    """List the paths of superseded or incomplete tables, exports, report runs and models.

    Call this only when no job is writing.
    """
    spark, output = store.spark, store.root
    active_folders = {store.progress.get("model")}
    if Location(spark, f"{output}/{REPORT_FILE}").exists():
        active_folders.add(SavedReport(spark, output).run_folder)
    all_folders = [
        f"{parent}/{name}"
        for parent in (RUNS_DIR, MODELS)
        for name in Location(spark, f"{output}/{parent}").names()
    ]
    unused_paths = [
        f"{output}/{folder}" for folder in all_folders if folder not in active_folders
    ]
    return [*store.retired_folders(), *list_stale_folders(spark, output), *unused_paths]
