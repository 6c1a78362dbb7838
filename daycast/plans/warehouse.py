"""Publishing the preparation and split tables under the names that analysts use in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.plans import preparation, training
from daycast.plans.inputs import fresh_store, read_input, transactions
from daycast.sources.catalog import publish_names
from daycast.sources.store import TableStore

#: Name in the catalog, and the table of the store that it stands for.
LAYER_TABLES = {
    "bronze.raw_daily_demand": preparation.BRONZE,
    "silver.transformed_daily_demand": preparation.SILVER,
    "gold.aggregated_daily_demand": preparation.DAILY,
    "gold.features_daily_demand": preparation.GOLD,
    "features.daily_demand_features": preparation.FEATURES,
    "gold.daily_demand_label": preparation.LABELS,
    "ml_model.training_data": training.TRAINING_DATA,
    "ml_model.validation_data": training.VALIDATION_DATA,
    "ml_model.testing_data": training.TESTING_DATA,
}


def publish_layers(store: TableStore, raw: DataFrame, existing_features: DataFrame | None = None) -> DataFrame:
    """Prepare and split the data, publish every layer by name, and count the rows that each name gives."""
    preparation.prepare(store, raw, existing_features)
    training.write_splits(store, training.training_rows(store))
    publish_names(store, LAYER_TABLES)
    counts = [
        store.spark.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in LAYER_TABLES
    ]
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result


def named_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The nine named tables with their row counts."""
    store = fresh_store(spark, "layers")
    return publish_layers(store, transactions(spark, folder), read_input(spark, folder, "feature_snapshot"))
