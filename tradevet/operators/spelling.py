"""Fuzzy matching of unknown ids to known ids within edit distance 1, with no false negatives.

Ids are joined on edit patterns to avoid pairwise comparison. A pattern is an id with a wildcard at
one position. Two different ids are one edit apart if and only if replacing a character of one with
a wildcard gives the same pattern as replacing a character of the other or inserting a wildcard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.parsing import ascii_upper
from tradevet.operators.joins import lookup
from tradevet.sources.scratch import materialise

_PATTERN_COLUMNS = ("edit", "place", "rest")


def _edit_pattern(edit_type: str, pos: Column, remainder: Column) -> Column:
    return F.struct(
        F.lit(edit_type).alias("edit"), pos.alias("place"), remainder.alias("rest")
    )


def _explode_edit_patterns(
    ids: DataFrame, id_col: str, whole: str, shortened: str
) -> DataFrame:
    """Explode each id into one row per edit pattern.

    ``whole`` is the edit label for matches where this side has the shorter id, and ``shortened``
    the label where it has the longer. Any two ids one edit apart share exactly one pattern.
    """
    text = F.col("_folded")
    pos = F.col("_place")
    zero_pos = F.lit(0)
    remainder = F.overlay(text, F.lit(""), pos, 1)
    substitution = _edit_pattern("replaced", pos, remainder)
    deletion = _edit_pattern(shortened, zero_pos, remainder)
    # Deleting either of two identical adjacent characters gives the same string, so emit it once.
    is_repeat = (pos > 1) & (F.substring(text, pos, 1) == F.substring(text, pos - 1, 1))
    patterns = (
        F.when(
            pos == 0,
            F.array(_edit_pattern("none", pos, text), _edit_pattern(whole, pos, text)),
        )
        .when(is_repeat, F.array(substitution))
        .otherwise(F.array(substitution, deletion))
    )
    # Repartition first: even a single file of ids explodes into too many patterns for one task.
    num_partitions = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ids.repartition(num_partitions, id_col)
        .withColumn("_folded", ascii_upper(id_col))
        .withColumn("_place", F.explode(F.sequence(zero_pos, F.length(text))))
        .select(id_col, F.inline(patterns))
    )


def find_closest_ids(unknown: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """Match each unknown id to the closest known id within one edit, if any, ignoring ASCII case.

    Both inputs must hold distinct ids in ``id_col``. ``candidates`` counts the known ids at the
    minimum ``distance``, and ``suggested_id`` is the first in sort order. Known ids are aggregated
    per pattern before the join, so a dense range of ids does not cause join fan-out.
    """

    def filter_by_length(ids: DataFrame, other_ids: DataFrame) -> DataFrame:
        return ids.filter(
            F.length(id_col) <= other_ids.agg(F.max(F.length(id_col)) + 1).scalar()
        )

    known_patterns = (
        _explode_edit_patterns(
            filter_by_length(known, unknown), id_col, whole="added", shortened="dropped"
        )
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.count("*").alias("candidates"), F.min(id_col).alias("suggested_id"))
    )
    unknown_patterns = _explode_edit_patterns(
        filter_by_length(unknown, known), id_col, whole="dropped", shortened="added"
    )
    distance = (F.col("edit") != "none").cast("int")
    best_match = F.min(F.struct(distance.alias("distance"), "suggested_id"))
    exact_match_count = F.sum(F.when(distance == 0, F.col("candidates")))
    return (
        lookup(unknown_patterns, known_patterns, _PATTERN_COLUMNS, "inner")
        .groupBy(id_col)
        .agg(
            best_match["suggested_id"].alias("suggested_id"),
            best_match["distance"].alias("distance"),
            F.coalesce(exact_match_count, F.sum("candidates")).alias("candidates"),
        )
    )


def suggest_counterparties(trades: DataFrame, limits: DataFrame) -> DataFrame:
    """Return counterparty ids missing from ``limits``, with trade counts and any suggested match."""
    known = limits.select("counterparty_id")
    trade_counts = (
        trades.groupBy("counterparty_id").agg(F.count("*").alias("trades")).dropna()
    )
    # Materialise first, or Spark would push the anti join below the aggregation, onto the hot keys.
    unknown = materialise(trade_counts).join(known, "counterparty_id", "left_anti")
    suggestions = find_closest_ids(unknown, known, "counterparty_id")
    return unknown.join(suggestions, "counterparty_id", "left").fillna(
        {"candidates": 0}
    )
