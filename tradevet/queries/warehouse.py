"""Queries for the star schema: dimension and fact tables, warehouse loads and dashboard views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators import star
from tradevet.operators.checks import is_unreported
from tradevet.operators.cleaning import clean
from tradevet.operators.joins import union_all
from tradevet.plans import named_tables, warehouse, warehouse_increment
from tradevet.queries import CUTOFF, RUN_TIME
from tradevet.sources.replay import write_csv_feeds, filter_received_before
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def counterparty_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all approved counterparties with dense surrogate keys."""
    return star.build_counterparty_dimension(Tables(spark, data_dir).limits)


def traded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument dimension with the number of cleaned trades per instrument."""
    trades = clean(Tables(spark, data_dir).bookings)
    trade_counts = trades.groupBy("instrument_type").agg(F.count("*").alias("trades"))
    instruments = star.build_instrument_dimension(spark)
    joined_df = instruments.join(trade_counts, "instrument_type", "left").fillna(
        {"trades": 0}
    )
    return joined_df.select(*instruments.columns, "trades")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates referenced by cleaned trades, with calendar attributes."""
    return star.build_date_dimension(clean(Tables(spark, data_dir).bookings))


def currency_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency codes referenced by cleaned trades, with their regions."""
    return star.build_currency_dimension(clean(Tables(spark, data_dir).bookings))


def transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each cleaned trade, in descending booking timestamp order."""
    trades = clean(Tables(spark, data_dir).bookings)
    return star.with_transaction_keys(trades.select("trade_id", "booking_timestamp"))


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five foreign keys of each cleaned trade; 0 marks a missing or unknown value."""
    tables = Tables(spark, data_dir)
    trades = materialise(clean(tables.bookings))
    dimensions = star.build_dimensions(
        trades, tables.limits, lambda _, df: materialise(df)
    )
    return star.with_dimension_keys(trades, dimensions).select(
        "trade_id", *star.FOREIGN_KEYS
    )


def fact_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the fact table from the stored bookings without loading a warehouse."""
    tables = Tables(spark, data_dir)
    trades = materialise(clean(tables.bookings))
    dimensions = star.build_dimensions(
        trades, tables.limits, lambda _, df: materialise(df)
    )
    return star.build_fact_rows(
        star.with_transaction_keys(trades), dimensions, timestamp_ntz_literal(run_time)
    )


def loaded_fact(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a full load from the CSV feeds and return the fact table."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    warehouse.load_warehouse(
        store, write_csv_feeds(tables.bookings, tables.limits), run_time
    )
    return store.read(star.FACT)


def _build_published_store(spark: SparkSession, data_dir: str) -> TableStore:
    feeds = Tables(spark, data_dir).feed_paths.read(spark)
    store = TableStore.temporary(spark)
    warehouse.store_dimensions(store, feeds.trades, feeds.limits)
    warehouse.publish_star(store, RUN_TIME)
    return store


def loaded_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five published tables."""
    return union_all(
        df.agg(F.lit(table_name).alias("table_name"), F.count("*").alias("row_count"))
        for table_name, df in warehouse.read_star(
            _build_published_store(spark, data_dir)
        ).items()
    )


def exported_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalised trades built only from the CSV exports, as a dashboard would see them."""
    store = _build_published_store(spark, data_dir)
    warehouse.export_star(store)
    return star.denormalise(
        warehouse.read_exports(spark, store.root), in_place=True
    ).select(
        "transaction_key",
        "trade_id",
        "trade_date",
        "value_date",
        "counterparty_name",
        "currency_code",
        "instrument_type",
        "instrument_class",
        "is_derivative",
        "instrument_clearing_eligible",
        "notional_amount_eur",
        "trade_repository_ref",
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published trade counts and notional by month, instrument class and region."""
    return star.dashboard_cube(
        warehouse.read_star(_build_published_store(spark, data_dir))
    )


def resumed_load_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the run log of a load interrupted after the dimension step and then resumed."""
    paths = Tables(spark, data_dir).feed_paths
    partial_store = TableStore.temporary(spark)
    warehouse.begin_load(partial_store, paths, run_time)
    warehouse.load_warehouse(TableStore(spark, partial_store.root), paths, run_time)
    run_log = warehouse.read_run_log(spark, partial_store.root)
    return run_log.withColumn("tables_loaded", F.array_join("tables_loaded", ","))


def incremental_load_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the changes from incrementally loading bookings received at or after ``cutoff``."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    in_increment = F.col("received_at") >= timestamp_ntz_literal(cutoff)
    warehouse.store_dimensions(
        store, tables.bookings.filter(~in_increment), tables.limits
    )
    warehouse.publish_star(store, cutoff)
    warehouse_increment.add_delivery(
        store, tables.bookings.filter(in_increment), "later", RUN_TIME
    )
    enriched_facts = star.with_dimension_attributes(
        warehouse_increment.facts_with_last_change(store),
        warehouse.read_star(store),
        trade_date_key=[F.col("full_date").alias("trade_date")],
        counterparty_key=["counterparty_id"],
        currency_key=["currency_code"],
    )
    value_cols = ("trade_date", "counterparty_id", "currency_code", "status")
    amount = F.col("notional_amount_eur").alias("amount")
    return enriched_facts.select(
        "transaction_key", "trade_id", "change_type", *value_cols, amount
    )


def dashboard_gaps(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the unreported active trades in the CSV exports after each of two loads."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    loads = [
        (filter_received_before(tables.bookings, cutoff), cutoff),
        (tables.bookings, RUN_TIME),
    ]
    snapshots = []
    for load_no, (bookings, run_time) in enumerate(loads, start=1):
        warehouse.load_warehouse(
            store, write_csv_feeds(bookings, tables.limits), run_time
        )
        unreported_df = star.denormalise(
            warehouse.read_exports(spark, store.root)
        ).filter(is_unreported())
        snapshot = unreported_df.select(
            F.lit(load_no).alias("load_no"),
            "transaction_key",
            "trade_id",
            "trade_date",
            "instrument_type",
            "counterparty_name",
            "currency_code",
            "notional_amount_eur",
            "load_timestamp",
        )
        snapshots.append(materialise(snapshot))
    return union_all(snapshots)


def published_columns(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Publish the staging and star schema tables twice and describe the columns exposed to SQL."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    full_history = (tables.delivered_files, tables.bookings)
    before_cutoff = [filter_received_before(df, cutoff) for df in full_history]
    for (files, bookings), run_time in [
        (before_cutoff, cutoff),
        (full_history, RUN_TIME),
    ]:
        named_tables.publish_all(
            files, write_csv_feeds(bookings, tables.limits), store, run_time
        )
    return named_tables.describe_published(spark, store.root)
