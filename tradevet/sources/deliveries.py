"""Parsing of delivered CSV files, each with its own header.

Spark's CSV source applies one header to all files and cannot distinguish too few fields from too
many. Deliveries can have reordered, missing or extra columns and ragged records, so they are read
as one row per file and parsed with built-in string functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import NULL_TOKENS
from tradevet.functions.logic import null_to_false

# Optional column in a files table: the reason to skip a file, or null to load it.
SKIP_REASON = "set_aside_because"
# Consecutive records are repartitioned together in chunks of this size.
RECORDS_PER_CHUNK = 500

# RFC 4180. The quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED_FIELD = r'(?<![^,\n\ufeff])(?:"[^"]*+")++'
_RECORD = rf'(?!\A\ufeff)(?:[^"\r\n]++|{_QUOTED_FIELD}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)'


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into fields, stripping enclosing quotes. Inner quotes stay escaped."""
    extracted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), extracted_fields).otherwise(
        F.split(record, ",")
    )


def replace_null_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace missing-value placeholders in the given columns with null."""
    token_literals = [F.lit(token) for token in tokens]
    return df.withColumns(
        {
            name: F.when(~F.col(name).isin(token_literals), F.col(name))
            for name in columns
        }
    )


def content_sha256() -> Column:
    """Return the content hash used to detect duplicate files, regardless of file name."""
    return F.sha2(F.col("content").cast("binary"), 256)


def screen_files(
    files_df: DataFrame, feeds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the files to load for the given feeds, and the rest with their ``SKIP_REASON``."""
    existing_reason = (
        F.col(SKIP_REASON) if SKIP_REASON in files_df.columns else F.lit(None)
    )
    reason = F.coalesce(
        existing_reason,
        F.when(~null_to_false(F.col("feed").isin(*feeds)), "OTHER_FEED"),
    )
    skipped_df = files_df.filter(reason.isNotNull()).withColumn(SKIP_REASON, reason)
    return files_df.filter(reason.isNull()).drop(SKIP_REASON), skipped_df.drop(
        "content"
    )


def parse_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into one row per record, matching fields by header name.

    Other input columns are passed through, and ``record_no`` starts at 1 after the header. Missing
    columns, missing fields and null tokens become null; all other text is unchanged. A record with
    more fields than its header is malformed: its values are null and ``record`` holds the raw text.

    Only record boundary detection runs as one task per file, because quoted fields can contain line
    breaks. Records are then repartitioned, so field parsing is parallel even for a single file.
    """
    passthrough_columns = files_df.drop("content").columns
    records = F.regexp_extract_all(F.col("content").cast("string"), F.lit(_RECORD), 0)
    field_indices = F.array(
        *[F.array_position("_header", name).cast("int") - 1 for name in columns]
    )
    is_malformed = F.size("_fields") > F.col("_width")

    def parse_field(field_index: Column) -> Column:
        field = F.get("_fields", field_index)
        return F.when(
            ~field.isin(*NULL_TOKENS), F.replace(field, F.lit('""'), F.lit('"'))
        )

    values = [F.get("_values", index).alias(name) for index, name in enumerate(columns)]
    return (
        files_df.withColumn("_records", records)
        .withColumn("_header", split_csv_record(F.get("_records", 0)))
        .withColumns({"_places": field_indices, "_width": F.size("_header")})
        # The outer explode avoids an inferred non-empty filter that would split each file twice.
        .select("*", F.posexplode_outer("_records").alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .repartition("file_id", F.floor(F.col("record_no") / RECORDS_PER_CHUNK))
        .withColumn("_fields", split_csv_record(F.col("record")))
        .withColumn(
            "_values", F.when(~is_malformed, F.transform("_places", parse_field))
        )
        .withColumn("record", F.when(F.col("_values").isNull(), F.col("record")))
        .select(*passthrough_columns, "record_no", "record", *values)
    )
