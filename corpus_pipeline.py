"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the directory containing
the corpus tables. Every stage except the last preserves the ``documents`` schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.llm.corpus import checkpoint
from tradevet.llm.decontamination import decontaminate
from tradevet.llm.language import filter_by_language
from tradevet.llm.packing import pack
from tradevet.llm.queries import END_OF_DOCUMENT, language_model, read_table
from tradevet.llm.simhash import drop_near_duplicates
from tradevet.llm.substrings import remove_duplicate_substrings
from tradevet.llm.tokens import tokenize_into_chunks

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are mostly outside the corpus's known languages."""
    return filter_by_language(docs, language_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed only for documents whose text changed.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("before")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", original_row)
    )
    is_modified = F.col("n_removed") > 0
    updated_row = F.col("before").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("before.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_modified | (F.col("text") != ""))
    return filtered_df.select(updated_row.alias("after")).select("after.*")


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the chunks, with their ``ids``, into 2,048-token sequences."""
    return pack(tokenize_into_chunks(docs, END_OF_DOCUMENT)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
