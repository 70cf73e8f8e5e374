"""Publish the staging and star schema tables in one location for any SQL or Parquet reader."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.operators.joins import union_all
from tradevet.plans.staging import load_staging, publish_staging
from tradevet.plans.warehouse import load_warehouse
from tradevet.sources.feeds import FeedPaths
from tradevet.sources.fixed_paths import register_published_tables
from tradevet.sources.store import TableStore


def publish_all(
    files: DataFrame, paths: FeedPaths, store: TableStore, run_time: datetime
) -> None:
    """Stage the files, load the warehouse from the feeds and overwrite all eight exported tables."""
    load_staging(files, store)
    publish_staging(store)
    load_warehouse(store, paths, run_time)


def describe_published(spark: SparkSession, output: str) -> DataFrame:
    """Return the type, row count and null count of each published column, as read through SQL."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(table_name)
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(df[column].isNull()).alias("null_count"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("all")).select(F.inline("all"))

    return union_all(map(profile_table, register_published_tables(spark, output)))
