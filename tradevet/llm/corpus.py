"""Document keys and checkpointing helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.operators.joins import is_simple_scan
from tradevet.session import apply_defaults, temporary_defaults
from tradevet.sources.scratch import materialise

# Identifies a document even if its id is null or duplicated, and sorts by id with nulls last.
DOCUMENT_KEY = ["doc_key", "text_hash"]

_MAX_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Return the non-null column expressions for ``DOCUMENT_KEY``."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_key.alias("doc_key"), F.xxhash64("text").alias("text_hash")]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select the document key and a ``document`` struct containing all input columns.

    Nesting the input columns prevents name collisions with an operator's intermediate columns.
    """
    return documents.select(*document_key(), F.struct("*").alias("document"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def evaluate_once(expr: Column) -> Column:
    """Force an expression to be evaluated only once per row.

    Spark inlines column expressions into the filters and lambdas that use them, where they would
    be re-evaluated for every element. Wrapping the expression in a generator prevents inlining.
    """
    return F.explode(F.array(expr))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session sets another size.

    Several copies of each batch are held off-heap, and Spark's default limit is 64 MB.
    """
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in this context as soon as that write completes."""
    with temporary_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the shared checkpoint directory and delete its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialise(df)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame for repeated reads, unless it is already a simple scan.

    This ensures that every pass and task retry sees the same rows in the same order.
    """
    return df if is_simple_scan(df) else checkpoint(df)
