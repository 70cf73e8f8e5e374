"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, and a document can contain the window
only if it contains all of them. With shingles ordered by ascending corpus frequency, the prefix
filter therefore needs just one shingle per window: the rarest. That shingle's offset in the window
determines the candidate span in the document, which is then verified by exact word comparison.

The first pass over the corpus counts shingles and the second extracts candidate spans. Neither pass
shuffles any text, and only Spark's built-in functions are used.
"""

import math
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.llm.corpus import (
    DOCUMENT_KEY,
    ensure_materialized,
    document_key,
    with_document_key,
    evaluate_once,
    checkpoint,
    text_or_empty,
)
from tradevet.operators.joins import lookup, union_all

# A run of ASCII letters, digits or any non-ASCII characters.
WORD = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"
SHINGLE_WORDS = 5
SECTION_WORDS = 256
# About 100 MB as a broadcast hash table. Larger benchmarks are joined in multiple blocks.
MAX_BROADCAST_SHINGLES = 2_000_000


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Measure each document's overlap with the ``(item_id, text)`` rows of a benchmark.

    Matching ignores ASCII case and punctuation. A window is ``window`` consecutive words of an
    item, or the entire item if it is shorter. Returns one row per input document with ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by a matching window), ``spans`` (the matches, as word
    offsets ``[start, end)``) and ``item_ids`` (the matched items, as sorted strings).

    Null and empty texts have no words and never match. Duplicate rows and rows with a null or
    non-unique id are each evaluated on their own text. Items that share an id count as one. Items
    with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
    """
    documents = ensure_materialized(documents.select("doc_id", "text"))
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("n_words")
    word_counts = documents.select("doc_id", *document_key(), n_words)
    spans = F.coalesce("spans", F.array())
    return lookup(
        word_counts,
        _find_contaminated_spans(documents, benchmark, window),
        DOCUMENT_KEY,
    ).select(
        "doc_id",
        "n_words",
        _count_covered_words(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which :func:`measure_contamination` finds a match, keeping all columns."""
    documents = ensure_materialized(documents)
    contaminated_keys = _find_contaminated_spans(documents, benchmark, window).select(
        *DOCUMENT_KEY
    )
    return lookup(
        with_document_key(documents), contaminated_keys, DOCUMENT_KEY, "anti"
    ).select("document.*")


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of each contaminated document."""
    windows = checkpoint(_item_windows(benchmark, window))
    shingles = checkpoint(_window_shingles(windows.select("phrase").distinct()))
    widths, n_shingles = shingles.agg(F.collect_set("width"), F.count("*")).first()
    n_blocks = max(math.ceil(n_shingles / MAX_BROADCAST_SHINGLES), 1)
    in_corpus = _corpus_shingles(documents, window, sorted(widths) or [SHINGLE_WORDS])
    counts = _broadcast_join_in_blocks(
        partial(_count_shingles, in_corpus),
        shingles.select("shingle").distinct(),
        n_blocks,
    )
    prefixes = checkpoint(_select_rarest_shingles(shingles, counts))
    candidates = _broadcast_join_in_blocks(
        partial(_find_candidate_spans, in_corpus), prefixes, n_blocks
    )
    return checkpoint(
        lookup(candidates, windows, ["phrase"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _normalize_phrase(words: Column | str) -> Column:
    """Join words with spaces and lowercase ASCII letters for exact comparison."""
    return F.translate(F.array_join(words, " "), ascii_uppercase, ascii_lowercase)


def _hash_words(words: Column | str) -> Column:
    """Hash each word. Full lowercasing is faster than ASCII-only and equally safe here."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _sliding_windows(array_col: str, length: int) -> Column:
    """Return every slice of ``length`` consecutive elements, or the whole array if shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(array_col) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(array_col, start, length))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    item_id = F.col("item_id").cast("string").alias("item_id")
    return (
        benchmark.select(item_id, evaluate_once(_words("text")).alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(_sliding_windows("words", window)).alias("window"))
        .select("item_id", _normalize_phrase("window").alias("phrase"))
        .distinct()
    )


def _window_shingles(phrases: DataFrame) -> DataFrame:
    """Explode windows into shingles, each with its ``offset`` and the window's word ``length``."""
    return (
        phrases.select(
            "phrase", evaluate_once(_hash_words(_words("phrase"))).alias("hashes")
        )
        .select(
            "phrase",
            F.size("hashes").alias("length"),
            F.posexplode(_sliding_windows("hashes", SHINGLE_WORDS)).alias(
                "offset", "part"
            ),
        )
        .withColumns({"shingle": F.xxhash64("part"), "width": F.size("part")})
        .drop("part")
    )


def _corpus_shingles(documents: DataFrame, window: int, widths: list[int]) -> DataFrame:
    """Return a ``shingle`` of each width at every ``position``. These rows are never shuffled.

    Each row carries the ``words`` of its document section, which starts at word offset ``first``.
    Adjacent sections overlap by ``window - 1`` words. Splitting into sections bounds the row size
    regardless of document length.
    """

    def build_section(start: Column) -> Column:
        words = F.slice("words", start + 1, SECTION_WORDS + window - 1)
        return F.struct(start.alias("first"), words.alias("words"))

    section_starts = F.sequence(F.lit(0), F.size("words"), F.lit(SECTION_WORDS))
    word_hashes = [
        F.get("hashes", F.col("position") + offset) for offset in range(SHINGLE_WORDS)
    ]
    return (
        documents.filter(F.col("text").isNotNull())
        .select(*document_key(), "text")
        .select(*DOCUMENT_KEY, evaluate_once(_words("text")).alias("words"))
        .select(*DOCUMENT_KEY, F.inline(F.transform(section_starts, build_section)))
        .withColumn("hashes", evaluate_once(_hash_words("words")))
        .select("*", F.posexplode("hashes").alias("position", "hash"))
        .withColumn(
            "shingle",
            F.explode(F.array(*[F.xxhash64(*word_hashes[:n]) for n in widths])),
        )
    )


def _broadcast_join_in_blocks(
    join_fn: Callable[[DataFrame], DataFrame], table: DataFrame, n_blocks: int
) -> DataFrame:
    """Apply ``join_fn`` to each broadcast block of ``table`` and union the checkpointed results."""
    blocks = (
        table.filter(F.pmod("shingle", F.lit(n_blocks)) == i) for i in range(n_blocks)
    )
    return union_all(checkpoint(join_fn(F.broadcast(block))) for block in blocks)


def _count_shingles(in_corpus: DataFrame, shingles: DataFrame) -> DataFrame:
    without_overlap = in_corpus.filter(F.col("position") < SECTION_WORDS)
    return without_overlap.join(shingles, "shingle").groupBy("shingle").count()


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, deduplicated by shingle, offset and window length."""
    sort_key = F.struct(
        F.zeroifnull("count").alias("count"), "shingle", "offset", "length"
    )
    return (
        lookup(shingles, counts, ["shingle"])
        .groupBy("phrase")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )


def _find_candidate_spans(in_corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``span`` and ``phrase`` of each prefix match whose window fits in its section."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    doc_offset = F.col("first") + start
    return (
        in_corpus.join(prefixes, "shingle")
        .filter((start >= 0) & (start + length <= F.size("words")))
        .select(
            *DOCUMENT_KEY,
            F.struct(
                doc_offset.alias("start"), (doc_offset + length).alias("end")
            ).alias("span"),
            _normalize_phrase(F.slice("words", start + 1, length)).alias("phrase"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start offset."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.cast("long").alias("covered"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["covered"]
