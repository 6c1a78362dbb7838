"""Data-preparation jobs: landing, cleaning, daily aggregation, features, publishing.

Each job reads the raw transaction feed (and, where stated, the existing
feature table) from a folder of Parquet tables and returns a DataFrame.
Jobs that write tables do so into a fresh versioned store under the
cluster's shared folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.scalar import day_of_week as _dow
from daycast.functions.scalar import feature_uid as _uid
from daycast.functions.scalar import month_of_date as _month
from daycast.functions.scalar import round_half_up
from daycast.operators import aggregate, checks, clean, features, feature_tables
from daycast.plans.inputs import fresh_store, read_input, transactions
from daycast.sources import csv as csv_source
from daycast.sources.store import TableStore

log = logging.getLogger(__name__)

GRAIN = ["transaction_date", "product_name", "destination_city"]

# Table names of the preparation stage inside a store.
BRONZE = "bronze_daily_demand"
SILVER = "silver_daily_demand"
DAILY = "gold_daily_demand"
GOLD = "gold_daily_features"
FEATURES = "daily_demand_features"
LABELS = "daily_demand_label"
QUARANTINE = "quarantined_feature_rows"
DEDUP_LOG = "dedup_log"


# -- building blocks over DataFrames -----------------------------------------
def silver_rows(raw: DataFrame) -> DataFrame:
    return clean.dedup_earliest(raw)


def daily_rows(raw: DataFrame) -> DataFrame:
    """Daily aggregate straight from raw rows.

    Copies tied on every ordering column carry the same measures, so the
    dedup needs only the id and the ordering columns: the scan reads seven
    columns and the long free-text columns are never shuffled.
    """
    slim = raw.select("transaction_id", *clean.DEDUP_ORDER_COLUMNS)
    return aggregate.daily_demand(clean.dedup_earliest(slim))


def gold_rows(raw: DataFrame) -> DataFrame:
    return features.gold_features(daily_rows(raw))


def keyed_gold_rows(raw: DataFrame) -> DataFrame:
    return feature_tables.with_feature_uid(gold_rows(raw))


# -- reports over the raw feed --------------------------------------------------
def dedup_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id: the earliest-dated copy, all columns."""
    return silver_rows(transactions(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, rows kept by deduplication and rows removed."""
    return clean.dedup_audit(transactions(spark, folder))


def approx_dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and a sketch estimate of distinct ids, without an exact pass."""
    return clean.approx_dedup_audit(transactions(spark, folder))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per day, product and city over deduplicated records."""
    return daily_rows(transactions(spark, folder))


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's unit price rounded to cents, halves away from zero."""
    raw = transactions(spark, folder)
    return raw.select("transaction_id", "unit_price_usd", round_half_up("unit_price_usd", 2).alias("unit_price_rounded"))


def _with_feature(spark: SparkSession, folder: str, name: str, column) -> DataFrame:
    daily = daily_rows(transactions(spark, folder))
    return daily.select(*GRAIN, "total_demand", column.alias(name))


def demand_lag_1(spark: SparkSession, folder: str) -> DataFrame:
    """Total demand of the previous row of the same series."""
    return _with_feature(spark, folder, "demand_lag_1", features.row_lag("total_demand", 1))


def demand_lag_7(spark: SparkSession, folder: str) -> DataFrame:
    """Total demand seven rows earlier in the same series."""
    return _with_feature(spark, folder, "demand_lag_7", features.row_lag("total_demand", 7))


def moving_avg_7(spark: SparkSession, folder: str) -> DataFrame:
    """Mean demand of the row and up to six earlier rows of its series."""
    return _with_feature(spark, folder, "moving_avg_7", features.moving_average("total_demand", 7, True))


def moving_avg_7_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free mean demand of up to seven rows before each row."""
    return _with_feature(spark, folder, "moving_avg_7_prior", features.moving_average("total_demand", 7, False))


def calendar_demand_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Demand of the same series one and seven calendar days earlier."""
    daily = daily_rows(transactions(spark, folder))
    return daily.select(
        *GRAIN,
        "total_demand",
        features.calendar_lag("total_demand", 1).alias("day_lag_1"),
        features.calendar_lag("total_demand", 7).alias("day_lag_7"),
    )


def gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """The daily feature table, written as a table and read back."""
    store = fresh_store(spark, "gold")
    store.overwrite(GOLD, gold_rows(transactions(spark, folder)))
    return store.read(GOLD)


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Day of week (1 = Sunday) of each distinct transaction date."""
    dates = transactions(spark, folder).select("transaction_date").distinct()
    return dates.select("transaction_date", _dow("transaction_date").alias("day_of_week"))


def month_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Month number of each distinct transaction date."""
    dates = transactions(spark, folder).select("transaction_date").distinct()
    return dates.select("transaction_date", _month("transaction_date").alias("month"))


def feature_uid(spark: SparkSession, folder: str) -> DataFrame:
    """The feature key of each daily row."""
    daily = daily_rows(transactions(spark, folder))
    return daily.select(*GRAIN, _uid().alias("feature_uid"))


def feature_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows whose feature key is null or shared (must not be published)."""
    daily = daily_rows(transactions(spark, folder))
    return feature_tables.key_problems(feature_tables.with_feature_uid(daily))


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Key, grain and numeric features of every daily row; no label."""
    return feature_tables.feature_projection(keyed_gold_rows(transactions(spark, folder)))


def drop_source_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without the three source-metadata columns."""
    return clean.drop_source_metadata(transactions(spark, folder))


def ingestion_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a silver ingestion stamp added."""
    return clean.add_ingestion_stamp(transactions(spark, folder), "silver")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored transaction table, every row and column as stored."""
    return transactions(spark, folder)


# -- stages that write tables -------------------------------------------------
def land_bronze(store: TableStore, raw: DataFrame, at: _dt.datetime | None = None) -> int:
    bronze = clean.add_ingestion_stamp(clean.drop_source_metadata(raw), "bronze", at)
    return store.overwrite(BRONZE, bronze)


def refresh_silver(store: TableStore, at: _dt.datetime | None = None) -> int:
    """Deduplicate bronze into silver and log the raw and removed counts.

    The counts come from the two committed tables (Parquet row counts from
    file footers), so the audit costs no extra pass over the records.
    """
    bronze = store.read(BRONZE)
    silver = clean.add_ingestion_stamp(clean.dedup_earliest(bronze), "silver", at)
    version = store.overwrite(SILVER, silver)
    raw_rows, kept_rows = store.read(BRONZE).count(), store.read(SILVER).count()
    log.info("dedup: %s raw rows, %s removed", raw_rows, raw_rows - kept_rows)
    store.overwrite(
        DEDUP_LOG,
        store.spark.createDataFrame(
            [(raw_rows, kept_rows, raw_rows - kept_rows)], "raw_rows long, kept_rows long, removed_rows long"
        ).coalesce(1),
    )
    return version


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw rows as the bronze table and read it back."""
    store = fresh_store(spark, "bronze")
    land_bronze(store, transactions(spark, folder))
    return store.read(BRONZE)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze landing, then the deduplicated silver table; returns silver."""
    store = fresh_store(spark, "silver")
    land_bronze(store, transactions(spark, folder))
    refresh_silver(store)
    return store.read(SILVER)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records parsed from the landed CSV lines, with file and line."""
    return csv_source.parse_landed_lines(read_input(spark, folder, "landing_lines"))


def csv_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV → bronze → silver; returns silver."""
    records = csv_ingest(spark, folder).drop("file_name", "line_number")
    store = fresh_store(spark, "csv-silver")
    land_bronze(store, records)
    refresh_silver(store)
    return store.read(SILVER)


def materialize_daily_demand(spark: SparkSession, store: TableStore, raw: DataFrame) -> DataFrame:
    """Create or replace the daily aggregate table from the silver rows.

    The silver layer is landed first and the aggregate is written as a new
    version of the named table, so readers see either the old table or the
    complete new one.  ``spark.sql`` over a temporary view runs the same
    plan as the DataFrame form.
    """
    land_bronze(store, raw)
    refresh_silver(store)
    store.read(SILVER).createOrReplaceTempView("silver_transformed_daily_demand")
    query = spark.sql(
        "SELECT CAST(transaction_date AS DATE) AS transaction_date, product_name, destination_city, "
        "demand_quantity, unit_price_usd, available_inventory FROM silver_transformed_daily_demand"
    )
    store.overwrite(DAILY, aggregate.daily_demand(query))
    return store.read(DAILY)


def table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Checks on the written daily feature table."""
    store = fresh_store(spark, "contract")
    store.overwrite(GOLD, gold_rows(transactions(spark, folder)))
    table = store.read(GOLD) if store.exists(GOLD) else None
    return checks.table_contract(spark, table, features.GOLD_FEATURE_COLUMNS, GRAIN)


# -- feature store -------------------------------------------------------------
def seed_feature_table(store: TableStore, existing: DataFrame | None, schema) -> None:
    """Create the keyed feature table if absent, from ``existing`` rows when given."""
    props = feature_tables.feature_table_properties()
    if existing is None or store.exists(FEATURES):
        store.create_if_absent(FEATURES, schema, props)
        return
    store.overwrite(FEATURES, existing.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    store.set_properties(FEATURES, props)


def publish_features(store: TableStore, existing: DataFrame | None = None) -> None:
    """Key the gold rows, quarantine bad keys, merge features, overwrite labels."""
    keyed = feature_tables.with_feature_uid(store.read(GOLD))
    store.overwrite(QUARANTINE, feature_tables.key_problems(keyed))
    published = feature_tables.publishable(keyed)
    new_features = feature_tables.feature_projection(published)
    seed_feature_table(store, existing, new_features.schema)
    merged = feature_tables.upsert(store.read(FEATURES), new_features)
    store.overwrite(FEATURES, merged)
    store.overwrite(LABELS, feature_tables.label_rows(published))


def prepare(store: TableStore, raw: DataFrame, existing_features: DataFrame | None = None, at: _dt.datetime | None = None) -> DataFrame:
    """Nightly preparation: raw → bronze → silver → daily → gold → feature and label tables.

    Every stage reads the previous stage's committed table, so a rerun after
    a stop recomputes the same tables; the feature merge is idempotent.
    Returns every daily group with its features, label and key, quarantined
    groups included.
    """
    land_bronze(store, raw, at)
    refresh_silver(store, at)
    store.overwrite(DAILY, aggregate.daily_demand(store.read(SILVER)))
    store.overwrite(GOLD, features.gold_features(store.read(DAILY)))
    publish_features(store, existing_features)
    gold = store.read(GOLD)
    return feature_tables.with_feature_uid(gold).select("feature_uid", *features.GOLD_FEATURE_COLUMNS)


def feature_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the empty keyed feature table and list its properties."""
    store = fresh_store(spark, "feature-create")
    schema = feature_tables.feature_projection(keyed_gold_rows(transactions(spark, folder))).schema
    store.create_if_absent(FEATURES, schema, feature_tables.feature_table_properties())
    count = store.read(FEATURES).count()
    extra = spark.createDataFrame([("row_count", str(count))], "property string, value string")
    return store.properties(FEATURES).unionByName(extra)


def _published_features(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    store = fresh_store(spark, "publish")
    store.overwrite(GOLD, gold_rows(transactions(spark, folder)))
    publish_features(store, read_input(spark, folder, "feature_snapshot"))
    return store, store.read(FEATURES)


def feature_store_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the night's features into the existing table; returns the merged table."""
    return _published_features(spark, folder)[1]


def feature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The feature snapshot merged with the night's published feature rows."""
    return _published_features(spark, folder)[1]


def label_table(spark: SparkSession, folder: str) -> DataFrame:
    """The label table written by publishing: key and daily demand."""
    store = fresh_store(spark, "labels")
    store.overwrite(GOLD, gold_rows(transactions(spark, folder)))
    keyed = feature_tables.with_feature_uid(store.read(GOLD))
    store.overwrite(LABELS, feature_tables.label_rows(feature_tables.publishable(keyed)))
    return store.read(LABELS)


def stale_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged feature rows no current label refers to."""
    store, merged = _published_features(spark, folder)
    return feature_tables.stale_rows(merged, store.read(LABELS))


def nightly_data_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly entry point one over the raw feed and the existing feature table."""
    store = fresh_store(spark, "prepare")
    return prepare(store, transactions(spark, folder), read_input(spark, folder, "feature_snapshot"))
