"""Lossless reading and writing of CSV tables with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradevet.errors import InvalidFeedError
from tradevet.functions.parsing import as_type
from tradevet.functions.times import TIMESTAMP_FORMAT
from tradevet.schemas import build_string_schema
from tradevet.sources.deliveries import split_csv_record

# Multiline CSV files are not splittable, so cap their size to preserve read parallelism.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is set to another string.
# These two Unicode noncharacters are reserved for internal use, so they do not occur in feeds.
_SENTINEL_TEXT = "\ufdd0\ufdd1"
_CORRUPT_RECORD_COLUMN = "_ragged_record"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_csv(
    rows: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    gzip: bool = False,
) -> None:
    """Write CSV with headers to a new folder. Nulls are empty fields; empty strings are ``""``."""
    writer = rows.write.options(**_CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT)
    writer.options(
        **(_GZIP_OPTIONS if gzip else {}), maxRecordsPerFile=rows_per_file
    ).csv(path)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Missing columns and unparsable values become null."""
    existing_columns = set(rows.columns)
    return rows.select(
        *[
            (
                as_type(field.name, field.dataType).alias(field.name)
                if field.name in existing_columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, into the given schema.

    Columns are matched by name, and short records are padded with nulls. Mismatched headers or a
    record with too many fields fail the job; use the staging load for such deliveries, as it
    quarantines malformed input. Disable ``multiline`` if no value contains a line break, so that
    Spark can split a large file across tasks.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline, "nullValue": _SENTINEL_TEXT}
    header = spark.read.options(**options).option("header", False).csv(path).first()
    if header is None:
        return conform_to_schema(spark.range(0).select(), schema)
    names = [name or f"_unnamed_{index}" for index, name in enumerate(header)]
    if len(set(names)) < len(names):
        raise InvalidFeedError(f"{path} names a column twice in its header")
    if not all(header):
        # Spark validates each file's header itself, but only if all columns are named.
        reader = spark.read.schema(
            build_string_schema([*names, _CORRUPT_RECORD_COLUMN])
        ).options(**options)
        _require_matching_headers(reader.option("header", False).csv(path), path)
    raw_df = (
        spark.read.schema(build_string_schema([*names, _CORRUPT_RECORD_COLUMN]))
        .options(
            **options,
            enforceSchema=not all(header),
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        .option("columnPruning", False)
        .csv(path)
    )
    has_extra_fields = F.size(split_csv_record(F.col(_CORRUPT_RECORD_COLUMN))) > len(
        header
    )
    error_message = F.concat(
        F.lit(f"{path} has a record with too many fields: "), _CORRUPT_RECORD_COLUMN
    )
    # Reference a data column, since Spark rejects plans that read only the corrupt record column.
    first_value = F.when(has_extra_fields, F.raise_error(error_message)).otherwise(
        raw_df[0]
    )
    return conform_to_schema(raw_df.filter(first_value.eqNullSafe(raw_df[0])), schema)


def _require_matching_headers(lines_df: DataFrame, path: str) -> None:
    fields = F.transform(F.array("*"), lambda field: F.coalesce(field, F.lit("")))
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("line"),
        fields.alias("fields"),
    )
    headers_df = first_blocks_df.groupBy("file_path").agg(
        F.min_by("fields", "line").alias("header")
    )
    examples = headers_df.groupBy("header").agg(F.min("file_path")).take(2)
    if len(examples) > 1:
        files = " and ".join(file for _, file in examples)
        raise InvalidFeedError(f"{files} have different headers; stage {path} instead")
