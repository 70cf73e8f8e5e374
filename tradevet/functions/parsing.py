"""Strict, non-throwing parsers for a feed's string columns.

Each function takes a column name. Values that do not match the documented format are parsed as
null, so malformed data cannot fail a job, whether or not ANSI mode is enabled. Columns that are
already typed are accepted too. The expressions are written as SQL because they are applied to
many columns at once, and one string is far cheaper to send to the JVM than nested Column calls.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    TimestampNTZType,
)

from tradevet.schemas import AMOUNT, TEXT

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_SIMPLE_NUMBER = r"-?\d{1,18}+(?:\.\d{1,6}+)?"
_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
_ZEROS = r"(?:0++\.?+0*+|\.0++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
_WHITE_SPACE_SQL = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)


def _cast_string_sql(name: str) -> str:
    return f"CAST(`{name}` AS STRING)"


def _trim_sql(name: str) -> str:
    """Build SQL that always trims. Trimming is expensive, so parsers try the raw value first."""
    return f"btrim({_cast_string_sql(name)}, '{_WHITE_SPACE_SQL}')"


def _trim_if_needed_sql(name: str) -> str:
    """Build SQL that trims only values whose first or last byte may be whitespace."""
    text = _cast_string_sql(name)
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    may_be_padded = (
        f"{text} < '!' OR {text} > '~' OR {last_byte} NOT BETWEEN X'21' AND X'7E'"
    )
    return f"IF({may_be_padded}, {_trim_sql(name)}, {text})"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def _parse_column(name: str, pattern: str, sql_type: str) -> Column:
    text = _cast_string_sql(name)
    trimmed = _trim_sql(name)
    return F.expr(
        f"""CASE WHEN typeof(`{name}`) = '{sql_type}' THEN try_cast(`{name}` AS {sql_type})
                 WHEN {_full_match_sql(text, pattern)} THEN try_cast({text} AS {sql_type})
                 WHEN {_full_match_sql(trimmed, pattern)} THEN try_cast({trimmed} AS {sql_type}) END"""
    )


def matches(name: str, pattern: str) -> Column:
    """Check whether the entire untrimmed value matches a regular expression."""
    return F.col(name).rlike(rf"^(?:{pattern})\z")


def strip_whitespace(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.expr(_trim_if_needed_sql(name))


def ascii_upper(name: str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(name, string.ascii_lowercase, string.ascii_uppercase)


def as_text(name: str) -> Column:
    """Trim the text and convert ``nan``, which source systems write for missing values, to null."""
    return F.expr(f"nullif({_trim_if_needed_sql(name)}, 'nan')")


def as_date(name: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _parse_column(name, _DATE, "date")


def as_timestamp(name: str) -> Column:
    """Parse a timezone-naive timestamp.

    The format is a date, ``T`` or a space, and ``HH:mm:ss`` with up to six fractional digits.
    """
    return _parse_column(name, _TIMESTAMP, "timestamp_ntz")


def as_flag(name: str) -> Column:
    """Parse ``TRUE`` or ``FALSE`` as a boolean, ignoring case."""
    return _parse_column(name, "(?i)true|false", "boolean")


def as_count(name: str) -> Column:
    """Parse an integer with an optional sign."""
    return _parse_column(name, r"[+-]?\d++", "bigint")


def as_amount(name: str) -> Column:
    """Parse plain or scientific notation as a decimal, rounded to cents with ties away from zero.

    Numbers with more than 18 integer digits become null. Outside the fast path, the magnitude is
    checked as a double first: expanding ``1e-999999999`` as a decimal would stall the task.
    """
    text = _cast_string_sql(name)
    trimmed = _trim_sql(name)
    amount_type = AMOUNT.simpleString()
    number_pattern = f"[+-]?{_DIGITS}{_EXPONENT}"
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    return F.expr(
        f"""CASE WHEN {_full_match_sql(text, _SIMPLE_NUMBER)} THEN try_cast({text} AS {amount_type})
                 WHEN NOT {_full_match_sql(trimmed, number_pattern)} THEN NULL
                 WHEN {magnitude} < 1e-3 THEN 0.00
                 WHEN {magnitude} < 1e19 THEN try_cast({trimmed} AS {amount_type}) END"""
    )


def is_zero_or_negative(name: str) -> Column:
    """Check whether the text is a non-positive number, before any rounding or precision limit."""
    starts_with_nonzero_digit = (
        f"{_cast_string_sql(name)} >= '1' AND {_cast_string_sql(name)} < ':'"
    )
    is_non_positive = _full_match_sql(
        _trim_sql(name), rf"(?:-{_DIGITS}|\+?{_ZEROS}){_EXPONENT}"
    )
    return F.expr(f"NOT ({starts_with_nonzero_digit}) AND {is_non_positive}")


def is_dated_before(name: str, other_name: str, *, or_same_day: bool = False) -> Column:
    """Return true if both columns contain dates and the first is earlier; otherwise false or null.

    Dates without surrounding whitespace sort lexicographically, so parsing is skipped when a
    string comparison shows that the first is later.
    """
    unpadded_checks = [
        f"typeof(`{c}`) = 'string' AND octet_length({_cast_string_sql(c)}) = 10"
        for c in (name, other_name)
    ]
    is_later = F.expr(
        " AND ".join(
            [
                *unpadded_checks,
                f"{_cast_string_sql(name)} > {_cast_string_sql(other_name)}",
            ]
        )
    )
    first, second = as_date(name), as_date(other_name)
    return F.when(~is_later, first <= second if or_same_day else first < second)


def as_type(name: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Values are unchanged if the target type is text."""
    parsers = {
        TEXT: F.col,
        AMOUNT: as_amount,
        BooleanType(): as_flag,
        DateType(): as_date,
        LongType(): as_count,
        TimestampNTZType(): as_timestamp,
    }
    return parsers.get(data_type, strip_whitespace)(name).try_cast(data_type)
