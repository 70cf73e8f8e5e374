"""Helpers for combining and labelling boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def _label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in conditions.items()]


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(*_label_columns(conditions), F.lit(otherwise))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(",", *_label_columns(conditions))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode the labels of all true conditions into one row per label."""
    return F.explode(F.array_compact(F.array(*_label_columns(conditions))))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    exponents = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.pow(2, exponent).cast("int")
        return F.when(
            F.try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(count)

    return F.aggregate(exponents, F.lit(0), search_step)
