"""Predefined reports that run each operator on a folder of corpus tables.

The folder contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Reports return checksums instead of texts and tokens, so runs are cheap to
compare. Where a report can be expressed in DuckDB, the equivalent SQL follows it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.llm import warc
from tradevet.llm.corpus import evaluate_once, checkpoint, text_or_empty
from tradevet.llm.decontamination import measure_contamination
from tradevet.llm.language import LanguageModel, identify_languages, fit_language_model
from tradevet.llm.neighbours import build_index, search
from tradevet.llm.packing import pack
from tradevet.llm.quality import fit_quality, score_quality, text_statistics
from tradevet.llm.sharding import assign_shards, link_by_column
from tradevet.llm.simhash import near_duplicate_groups
from tradevet.llm.substrings import remove_duplicate_substrings
from tradevet.llm.tokens import tokenize_into_chunks
from tradevet.sources.scratch import create_scratch_folder

END_OF_DOCUMENT = 1
GOOD_QUALITY = 0.7
NEIGHBOURS = 20
QUERY_ID_INTERVAL = 20
NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Fit the language identification model on all documents outside the holdout set."""
    return fit_language_model(
        read_table(spark, folder, "documents").filter(~is_held_out())
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and which items match."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS n,
        unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ')
                FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
        FROM stretches JOIN windows USING (n, phrase)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id WHERE NOT is_item
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and report each chunk's position."""
    chunks = tokenize_into_chunks(
        read_table(spark, folder, "documents"), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(chunks).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training on non-holdout labels."""
    stats_df = checkpoint(text_statistics(read_table(spark, folder, "documents")))
    model = fit_quality(
        stats_df, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_quality(stats_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarise each record."""
    archive_path = create_scratch_folder(spark, "archive")
    warc.write_archive(
        warc.build_page_records(read_table(spark, folder, "pages")), archive_path
    )
    return warc.read_archive(spark, archive_path).select(
        warc.header_field("head", warc.PAGE_ID).cast("long").alias("page_id"),
        F.length("full_payload").cast("long").alias("payload_bytes"),
        F.sha2("full_payload", 256).alias("payload_digest"),
        warc.header_field("head", "WARC-Type").alias("record_type"),
        warc.header_field("head", warc.REFERS_TO_PAGE_ID)
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), referrals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(original, page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referrals
"""


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language, training on non-holdout documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return identify_languages(documents, language_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th id."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return search(build_index(embeddings), queries, NEIGHBOURS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicate 20-grams per document, and hash the remaining text."""
    df = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    remaining_text = F.col("kept")
    n_spaces = F.octet_length(remaining_text) - F.octet_length(
        F.replace(remaining_text, F.lit(" "))
    )
    n_remaining = F.when(remaining_text == "", 0).otherwise(n_spaces + 1)
    return df.select(
        "doc_id", "n_removed", evaluate_once(normalized_text).alias("kept")
    ).select(
        "doc_id",
        (n_remaining + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM split
), windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, position FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, position) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 20)) AS position, true AS is_removed
    FROM repeats
), totals AS (
    SELECT doc_id, count(*) AS n_words, count(is_removed) AS n_removed,
        string_agg(word, ' ' ORDER BY position) FILTER (is_removed IS NULL) AS kept
    FROM words LEFT JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN totals USING (doc_id)
"""


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards, co-locating identical texts.

    ``law`` names the balancing criterion, which is row count. ``grown_shard`` is always null:
    adding a shard also moves documents between existing shards, so it cannot be precomputed.
    """
    text = text_or_empty()
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.unhex(F.sha2(text, 256)).alias("text_digest"),
    )
    sharded_df = assign_shards(
        manifest, link_by_column("text_digest"), NUM_SHARDS
    ).drop("text_digest")
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))
