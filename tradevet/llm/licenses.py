"""Detect the licence of every file in a set of repositories.

Whole licence files, and passages from every file, are matched against templates by cosine
similarity of sparse TF-IDF vectors. A prefilter skips only passages that lack the terms needed to
reach the similarity threshold. A file that declares no licence inherits from the nearest licence
file in its own directory or an ancestor. Only Spark's built-in functions are used.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.llm.corpus import ensure_materialized, checkpoint
from tradevet.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tradevet.operators.joins import lookup

# Assigned to licence files that match no template.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying|copyright)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"

# Matches words and version numbers, normalising "2.0" to "2".
_TERM = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0)?"
# Matches the German word "mit" ("with"). It is treated as the MIT licence only near the word
# "licence", or when it is uppercase and not between two other uppercase words.
_GERMAN_MIT = (
    r"(?:[Mm]it|MIT(?<=\p{Lu}[^\p{L}\n]{1,8}MIT)(?=[^\p{L}\n]{1,8}\p{Lu}++(?!\p{L})))"
    r"(?<!\p{L}...)(?!\p{L})(?<!(?i:licen[sc]).{0,80})(?!(?:.{0,80}|\W+)(?i:licen[sc]))"
)
_PASSAGE_BREAKS = (
    r"\n[ \t\r]*\n",
    r"\n[ \t\r#*/;%!=-]*\n",
    r"\n|[.!?;]\s+(?=\D)",
)
_FILE_KEY = ["file_hash", "text_hash"]
_FOLDER_KEY = ["scope", "folder"]
_EPSILON = 1e-9


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Detect the ``license`` of each ``(doc_id, repository, path, text)`` row and drop ``text``.

    ``similarity`` is the cosine similarity of the match. ``inherited_from`` is the path of the
    applicable licence file, or null if the file declares its own licence. All three columns are
    null if no licence applies. ``templates`` holds ``(licence, template text)`` pairs. The full
    text of each file is searched.

    The best match is used for each file, except that a licence grant takes precedence over "All
    rights reserved". Ties are broken by licence name, then path. The same rules apply to multiple
    licence files in one directory. An unmatched licence file is ``UNRECOGNISED`` and still
    overrides those in parent directories. Null text is treated as empty, a null repository is
    treated as a separate repository, and files with a null path inherit nothing. Duplicate rows are
    preserved, and other columns are ignored.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    parsed_files = ensure_materialized(files).select(
        "doc_id",
        "repository",
        "path",
        F.xxhash64("repository", "path").alias("file_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.array("repository").alias("scope"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE)
        .alias("is_license_file"),
        _normalize_text("text").alias("text"),
    )
    declared_licenses = _detect_declared_licenses(
        parsed_files, templates, min_similarity
    )
    fallback_match = F.when(
        F.col("is_license_file"), _match_struct(F.lit(UNRECOGNISED), F.lit(0.0))
    )
    file_matches = checkpoint(
        lookup(parsed_files.drop("text"), declared_licenses, _FILE_KEY)
        .withColumn("finding", F.coalesce("finding", fallback_match))
        .drop(*_FILE_KEY)
    )
    effective_match = F.coalesce("finding", "above.finding")
    return lookup(
        file_matches, _find_nearest_license_files(file_matches), _FOLDER_KEY
    ).select(
        "doc_id",
        "repository",
        "path",
        effective_match["license"].alias("license"),
        F.abs(effective_match["negated_similarity"]).alias("similarity"),
        F.when(F.col("finding").isNull(), F.col("above.path")).alias("inherited_from"),
    )


def _match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the preferred match first."""
    priority = F.when(license_id == UNRECOGNISED, 2).when(
        license_id == ALL_RIGHTS_RESERVED, 1
    )
    return F.struct(
        priority.otherwise(0).alias("standing"),
        (-F.round(similarity, 6)).alias("negated_similarity"),
        license_id.alias("license"),
    )


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``finding`` per matched file, deduplicating passages before scoring."""
    template_terms = checkpoint(
        _count_terms(
            _build_template_table(files.sparkSession, templates),
            ["template", "license"],
        )
    )
    idf = checkpoint(_compute_idf(files, template_terms))
    postings = checkpoint(_build_tfidf_vectors(template_terms, idf, "template")).select(
        "term", "template", "license", F.col("weight").alias("template_weight")
    )

    passages = checkpoint(
        _extract_passages(files, _build_prefilter(postings, min_similarity))
    )
    unique_passages = passages.select("passage", "text").dropDuplicates(["passage"])
    passage_terms = checkpoint(_count_terms(unique_passages, ["passage"]))
    passage_matches = (
        lookup(
            checkpoint(_build_tfidf_vectors(passage_terms, idf, "passage")),
            postings,
            ["term"],
            "inner",
        )
        .groupBy("passage", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(
            F.min(_match_struct(F.col("license"), F.col("similarity"))).alias("finding")
        )
    )
    file_matches = lookup(passages.drop("text"), passage_matches, ["passage"], "inner")
    return checkpoint(
        file_matches.groupBy(*_FILE_KEY).agg(F.min("finding").alias("finding"))
    )


def _build_prefilter(
    postings: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate that rejects a text only if no part of it can reach ``min_similarity``.

    Cosine similarity is bounded above by the norm of the template's weights over the shared terms.
    """
    squared_weights = defaultdict(dict)
    max_squared_weights = defaultdict(float)
    for term, template, weight in postings.select(
        "term", "template", "template_weight"
    ).collect():
        squared_weights[template][term] = weight**2
        max_squared_weights[term] = max(max_squared_weights[term], weight**2)
    template_maps = F.from_json(
        F.lit(json.dumps(list(squared_weights.values()))), "array<map<string, double>>"
    )
    max_weight_map = F.from_json(
        F.lit(json.dumps(max_squared_weights)), "map<string, double>"
    )
    min_squared_norm = max(min_similarity, 0) ** 2 - _EPSILON

    def meets_threshold(shared_terms: Column, weights: Column) -> Column:
        def add_weight(acc: Column, term: Column) -> Column:
            return acc + F.coalesce(F.try_element_at(weights, term), F.lit(0.0))

        return F.aggregate(shared_terms, F.lit(0.0), add_weight) >= min_squared_norm

    def any_template_meets_threshold(shared_terms: Column) -> Column:
        # The per-term maximum weights reject most texts without checking every template.
        return meets_threshold(shared_terms, max_weight_map) & F.exists(
            template_maps, lambda weights: meets_threshold(shared_terms, weights)
        )

    def may_match(text: Column) -> Column:
        # Wrap the shared terms in an array so they are evaluated once rather than per template.
        shared_terms = F.array_intersect(
            _extract_terms(text), F.map_keys(max_weight_map)
        )
        return F.exists(F.array(shared_terms), any_template_meets_threshold)

    return may_match


def _extract_passages(
    files: DataFrame, may_match: Callable[[Column], Column]
) -> DataFrame:
    """Extract candidate blocks, paragraphs and sentences, plus each licence file's full text."""
    full_text = F.array(F.when(F.col("is_license_file"), F.col("text")))
    passages = F.array_distinct(
        F.concat(*[F.split("text", pattern) for pattern in _PASSAGE_BREAKS])
    )
    candidates = F.array_union(full_text, F.filter(passages, may_match))
    return (
        files.filter(F.col("is_license_file") | may_match(F.col("text")))
        .select(*_FILE_KEY, F.explode(F.array_compact(candidates)).alias("text"))
        .withColumn("passage", F.unhex(F.md5("text")))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = (F.lit(list(column)) for column in zip(*templates))
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    return indexed.withColumns(
        {"license": F.get(licenses, "template"), "text": _normalize_text("text")}
    )


def _normalize_text(text: str) -> Column:
    """Replace the German word "mit" to avoid false MIT matches, then lowercase the text."""
    return F.lower(F.regexp_replace(text, _GERMAN_MIT, "with"))


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM), 1)


def _count_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms = texts.select(*keys, F.explode(_extract_terms("text")).alias("term"))
    return terms.groupBy(*keys, "term").count()


def _compute_idf(files: DataFrame, template_terms: DataFrame) -> DataFrame:
    """Compute the ``idf`` of every term that appears in a file or template.

    This is the inverse document frequency across files, multiplied for template terms by the IDF
    across licences. The second factor weights licence names above boilerplate common to all notices.
    """
    license_counts = template_terms.groupBy("term").agg(
        F.count_distinct("license").alias("licenses")
    )
    file_terms = files.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    file_counts = file_terms.groupBy("term").count()

    def smoothed_idf(count: Column, total: int) -> Column:
        return 1 + F.log((total + 1) / (count + 1))

    n_licenses = template_terms.select("license").distinct().count()
    file_idf = smoothed_idf(F.zeroifnull("count"), files.count())
    license_idf = F.when(
        F.col("licenses") > 0, smoothed_idf(F.col("licenses"), n_licenses)
    )
    return file_counts.join(license_counts, "term", "full").select(
        "term", (file_idf * license_idf.otherwise(1.0)).alias("idf")
    )


def _build_tfidf_vectors(term_counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    weighted = lookup(term_counts, idf, ["term"], "inner").withColumn(
        "weight", (1 + F.log("count")) * F.col("idf")
    )
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, key).select(
        *term_counts.drop("count").columns,
        (F.col("weight") / F.col("norm")).alias("weight")
    )


def _find_nearest_license_files(file_matches: DataFrame) -> DataFrame:
    """Return each directory's nearest licence file (``finding`` and ``path``) as ``above``."""
    folder_licenses = (
        file_matches.filter("is_license_file")
        .groupBy("scope", F.col("folder").alias("ancestor"))
        .agg(F.min(F.struct("finding", "path")).alias("above"))
    )
    depths = F.sequence(F.lit(0), F.size("folder"))
    ancestors = F.transform(depths, lambda depth: F.slice("folder", 1, depth))
    folder_ancestors = (
        file_matches.select(*_FOLDER_KEY)
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        lookup(folder_ancestors, folder_licenses, ["scope", "ancestor"], "inner")
        .groupBy(*_FOLDER_KEY)
        .agg(F.max_by("above", F.size("ancestor")).alias("above"))
    )
