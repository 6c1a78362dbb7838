"""Keyed feature and label tables.

The feature table is keyed by ``feature_uid`` and merged night after night;
the label table (key, daily demand) is rewritten each night.  Keys that are
null or shared by two daily rows are quarantined before publishing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.scalar import feature_uid

KEY = "feature_uid"
LABEL = "total_demand"
GRAIN = ("transaction_date", "product_name", "destination_city")
FEATURE_COLUMNS = (
    "feature_uid",
    "transaction_date",
    "product_name",
    "destination_city",
    "avg_unit_price",
    "total_inventory",
    "day_of_week",
    "month",
    "demand_lag_1",
    "demand_lag_7",
    "moving_avg_7",
)
LAG_COLUMNS = ("demand_lag_1", "demand_lag_7")

# Properties a newly created feature table carries: its description and tags.
FEATURE_TABLE_DESCRIPTION = "Raw copy of the Feature data"
FEATURE_TABLE_TAGS = {
    "name": "daily_demand_features",
    "domain": "oil&gas",
    "key_columns": "feature_uid, transaction_date, product_name, destination_city",
    "categorical_columns": "product_name, destination_city",
    "numeric_cols": "total_inventory,day_of_week,month,demand_lag_1,demand_lag_7,moving_avg_7",
}


class FeatureKeyError(ValueError):
    """New feature rows have a null or repeated key."""


def with_feature_uid(df: DataFrame) -> DataFrame:
    """Add ``feature_uid`` in front of the columns."""
    return df.select(feature_uid().alias(KEY), *[F.col(c) for c in df.columns if c != KEY])


def feature_projection(keyed: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Key, grain and the seven numeric features; the label is left out."""
    return keyed.select(*columns)


def key_problems(keyed: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Rows whose key is null ('null_key') or shared with another row ('shared_key').

    Shared keys are found with a grouped count over non-null keys, which
    aggregates partially before the shuffle; null keys are flagged without
    grouping them into one task.
    """
    shared = (
        keyed.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(KEY)
    )
    null_rows = keyed.where(F.col(KEY).isNull()).select(*grain, KEY, F.lit("null_key").alias("reason"))
    shared_rows = keyed.join(shared, KEY, "left_semi").select(*grain, KEY, F.lit("shared_key").alias("reason"))
    return null_rows.unionByName(shared_rows)


def publishable(keyed: DataFrame) -> DataFrame:
    """Rows safe to publish: non-null key held by exactly one row."""
    shared = (
        keyed.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(KEY)
    )
    return keyed.where(F.col(KEY).isNotNull()).join(shared, KEY, "left_anti")


def label_rows(published: DataFrame) -> DataFrame:
    """The label table: key and daily total demand."""
    return published.select(KEY, LABEL)


def check_new_keys(new_rows: DataFrame) -> None:
    """Raise :class:`FeatureKeyError` if any key is null or repeated.

    One aggregate; only two counts reach the driver.
    """
    row = new_rows.agg(
        F.sum(F.col(KEY).isNull().cast("long")).alias("nulls"),
        (F.count(F.col(KEY)) - F.count_distinct(F.col(KEY))).alias("repeats"),
    ).first()
    nulls = (row["nulls"] or 0) if row else 0
    repeats = (row["repeats"] or 0) if row else 0
    if nulls or repeats:
        raise FeatureKeyError(f"feature rows rejected: {nulls} null keys, {repeats} repeated keys")


def upsert(existing: DataFrame, new_rows: DataFrame, key: str = KEY, validate: bool = True) -> DataFrame:
    """Merge by key: matching rows replaced, new keys added, others kept.

    An anti-join keeps existing rows whose key is not among the new rows;
    the new rows are added by name.  Merging the same rows again gives the
    same table.  With ``validate`` a null or repeated new key raises before
    anything is written.
    """
    if validate:
        check_new_keys(new_rows.select(key))
    new_aligned = new_rows.select(*existing.columns)
    kept = existing.join(new_aligned.select(key), key, "left_anti")
    return kept.unionByName(new_aligned)


def feature_lookup(labels: DataFrame, features: DataFrame, key: str = KEY) -> DataFrame:
    """Attach every feature column to each label row by exact key (left join)."""
    feature_cols = [c for c in features.columns if c != key]
    label_cols = [c for c in labels.columns if c not in feature_cols or c == key]
    return labels.select(*label_cols).join(features, key, "left").select(*label_cols, *feature_cols)


def lookup_all(labels: DataFrame, tables: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Attach the columns of several keyed tables to each label row.

    No lookup adds or drops a label row: a key that a table lacks gives nulls in its columns, and a table with a null
    or repeated key raises.  Two tables with a column of the same name raise too, so the order of the tables decides
    only the order of the columns.
    """
    names = [c for table in (labels, *tables) for c in table.columns if c != key]
    repeated = sorted({c for c in names if names.count(c) > 1})
    if repeated:
        raise ValueError(f"columns {repeated} are in more than one table")
    result = labels
    for table in tables:
        check_new_keys(table.select(key))
        result = result.join(table, key, "left")
    return result.select(*labels.columns, *[c for table in tables for c in table.columns if c != key])


def newest_forecasts(history: DataFrame, key: str = KEY) -> DataFrame:
    """For each key the forecast of the highest model version that scored it: key, forecast_version, forecast_demand."""
    newest = F.max(F.struct("model_version", "predicted_demand"))
    latest = history.groupBy(key).agg(newest.alias("_newest"))
    return latest.select(
        key, F.col("_newest.model_version").alias("forecast_version"), F.col("_newest.predicted_demand").alias("forecast_demand")
    )


def fill_missing_lags(df: DataFrame, columns: Sequence[str] = LAG_COLUMNS, value: float = 0.0) -> DataFrame:
    """Null lags become ``value``; every other null stays and no row is dropped."""
    return df.fillna(value, subset=list(columns))


def stale_rows(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Feature rows that no label refers to (left over from earlier nights)."""
    return features.join(labels.select(key), key, "left_anti").select(key, *GRAIN)


def feature_schema(keyed_features: DataFrame) -> T.StructType:
    return feature_projection(keyed_features).schema


def feature_table_properties(key: str = KEY) -> dict[str, str]:
    props = {"primary_key": key, "description": FEATURE_TABLE_DESCRIPTION}
    props.update(FEATURE_TABLE_TAGS)
    return props
