"""Training jobs: training rows, splits, encoding, the forest, validation, registration.

The published label table drives everything: each label row takes its
features from the merged feature table by key, null lags become 0, rows are
split by time (64 / 16 / 20 percent), categories are encoded with the
training split's vocabulary, and the forest is fitted on training rows
only.  A run is identified by a fingerprint of its training rows and
settings, so rerunning after a stop reuses the saved model and registers no
second version.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.operators import checks, encode, evaluate, feature_tables, model, split
from daycast.plans import preparation
from daycast.plans.inputs import fresh_store, read_input, transactions
from daycast.sources.store import TableStore

log = logging.getLogger(__name__)

SPLITS = "training_splits"
TRAINING_DATA = "training_data"
VALIDATION_DATA = "validation_data"
TESTING_DATA = "testing_data"
RUNS = "model_runs"
ALIASES = "model_aliases"
MODEL_NAME = "demand_forest"
#: Rows that one task encodes at most.
ENCODED_ROWS = 200_000

TRAINING_COLUMNS = (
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
    "total_demand",
)
LOOKUP_COLUMNS = (
    "feature_uid",
    "total_demand",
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


# -- building blocks -----------------------------------------------------------
def training_rows(store: TableStore) -> DataFrame:
    """Current labels with their merged features, null lags set to 0."""
    labels = store.read(preparation.LABELS)
    feats = store.read(preparation.FEATURES)
    joined = feature_tables.feature_lookup(labels, feats)
    return feature_tables.fill_missing_lags(joined).select(*LOOKUP_COLUMNS)


def write_split_rows(store: TableStore, rows: DataFrame) -> None:
    """Rank and split once, and store every row with its split."""
    labelled = split.train_validation_test_split(rows.select(*TRAINING_COLUMNS))
    store.overwrite(SPLITS, encode.sanitize_column_names(labelled), partition_by=["split"])


def write_splits(store: TableStore, rows: DataFrame) -> None:
    """Store the split rows, then the three snapshot tables.

    Snapshots are un-encoded with column names cleaned of spaces:
    training_data holds the train and validation rows, validation_data the
    validation rows and testing_data the test rows.
    """
    write_split_rows(store, rows)
    stored = store.read(SPLITS)
    store.overwrite(TRAINING_DATA, stored.where(F.col("split") != "test").drop("split"))
    store.overwrite(VALIDATION_DATA, stored.where(F.col("split") == "validation").drop("split"))
    store.overwrite(TESTING_DATA, stored.where(F.col("split") == "test").drop("split"))


def split_rows(store: TableStore, which: str) -> DataFrame:
    return store.read(SPLITS).where(F.col("split") == which).drop("split")


def committed_model_path(store: TableStore, run_id: str) -> str | None:
    """Folder of the committed model of a run, or None if none was committed.

    A model is saved into a fresh attempt folder and committed afterwards by
    a marker naming that folder, so an interrupted save is never loaded.
    Runs are keyed by a fingerprint of their rows and settings, so a job that
    stopped after the commit finds its model again.
    """
    return store.read_marker(f"{store.models_root}/{run_id}/_COMMITTED")


def save_committed(store: TableStore, run_id: str, fitted) -> str:
    path = f"{store.models_root}/{run_id}/attempt-{uuid.uuid4().hex[:12]}"
    model.save_model(fitted, path)
    store.write_marker(f"{store.models_root}/{run_id}/_COMMITTED", path)
    return path


def _run_id(rows: DataFrame, vocabulary: dict, settings: model.ForestSettings) -> str:
    """Identity of a run: every split's rows, the vocabulary and the settings."""
    text = f"{checks.content_fingerprint(rows)}|{sorted(vocabulary.items())}|{settings}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def fit_saved(
    store: TableStore,
    train: DataFrame,
    settings: model.ForestSettings,
    rows: DataFrame | None = None,
    numeric: Sequence[str] = encode.NUMERIC_FEATURES,
) -> tuple[str, dict, object]:
    """Fit a forest on stored rows and save it, or load it if the same run was saved; returns the saved model.

    ``rows`` identify the run where more rows than those fitted on matter to it.
    """
    vocabulary = encode.collect_vocabulary(encode.vocabulary_frame(train))
    run_id = _run_id(train if rows is None else rows, vocabulary, settings)
    path = committed_model_path(store, run_id)
    if path is None:
        path = save_committed(store, run_id, model.train_forest(train, vocabulary, settings, numeric=numeric))
    return run_id, vocabulary, model.load_model(path)


def fit_or_load(store: TableStore, settings: model.ForestSettings) -> tuple[str, dict, object]:
    """Fit the forest on the stored train split, or load it if this run was saved."""
    return fit_saved(store, split_rows(store, "train"), settings, store.read(SPLITS))


def seed_registry(store: TableStore, runs: DataFrame | None) -> None:
    """Start the store's registry from existing registered versions, once."""
    if store.exists(RUNS) or runs is None:
        return
    store.overwrite(RUNS, evaluate.dedup_runs(runs))


def validation_predictions(store: TableStore, fitted) -> DataFrame:
    """Predictions for every validation row; metrics skip rows without a label."""
    return model.score(fitted, split_rows(store, "validation"), keep=["feature_uid", "total_demand"])


def run_record(store: TableStore, metrics_row, settings: model.ForestSettings, run_id: str, version: int) -> DataFrame:
    counts = split.split_counts(store.read(SPLITS)).first()
    record = {
        "run_id": run_id,
        "model_version": int(version),
        "model_name": MODEL_NAME,
        "registered_at": _dt.datetime.now(_dt.timezone.utc),
        "total_records": int(counts["total_records"]),
        "training_records": int(counts["training_records"]),
        "validation_records": int(counts["validation_records"]),
        "testing_records": int(counts["testing_records"]),
        **settings.as_record(),
        "validation_mae": metrics_row["mae"],
        "validation_mse": metrics_row["mse"],
        "validation_r2": metrics_row["r2"],
    }
    schema = (
        "run_id string, model_version bigint, model_name string, registered_at timestamp, "
        "total_records bigint, training_records bigint, validation_records bigint, testing_records bigint, "
        "n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int, random_state int, "
        "validation_mae double, validation_mse double, validation_r2 double"
    )
    return store.spark.createDataFrame([tuple(record.values())], schema)


def train(
    store: TableStore,
    settings: model.ForestSettings = model.ForestSettings(),
    min_r2: float = evaluate.MIN_R2,
    registry_seed: DataFrame | None = None,
) -> DataFrame:
    """Nightly training over the published label and feature tables.

    Splits, fits (or reloads) the forest, validates, registers the version
    with its counts, settings and metrics, and updates the aliases.  Returns
    one row for the run.
    """
    write_splits(store, training_rows(store))
    run_id, _, fitted = fit_or_load(store, settings)
    seed_registry(store, registry_seed)
    registry = store.read(RUNS) if store.exists(RUNS) else None
    existing = registry.where(F.col("run_id") == run_id).select("model_version").first() if registry is not None else None
    if existing is None:
        metrics = evaluate.regression_metrics(validation_predictions(store, fitted)).first()
        latest = registry.agg(F.max("model_version")).first()[0] if registry is not None else None
        version = int(latest or 0) + 1
        store.append(RUNS, run_record(store, metrics, settings, run_id, version))
        log.info("registered version %s (run %s)", version, run_id)
    runs = store.read(RUNS)
    aliases = evaluate.current_aliases(runs, min_r2)
    store.overwrite(ALIASES, aliases.where(F.col("alias").isNotNull()))
    stored_aliases = store.read(ALIASES)
    row = runs.where(F.col("run_id") == run_id).join(stored_aliases, ["model_name", "model_version"], "left")
    return row.select(
        "model_version",
        "total_records",
        "training_records",
        "validation_records",
        "testing_records",
        "validation_mae",
        "validation_mse",
        "validation_r2",
        "alias",
    )


def _spread(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly over tasks, as encoded rows take many times the room and time of stored ones."""
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-rows.count() // ENCODED_ROWS))
    return rows.repartition(parts)


# -- jobs over the input tables ----------------------------------------------------
def _prepared(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = fresh_store(spark, label)
    preparation.prepare(store, transactions(spark, folder), read_input(spark, folder, "feature_snapshot"))
    return store


def current_training_rows(store: TableStore, raw: DataFrame) -> DataFrame:
    """The rows of :func:`training_rows` without publishing any table but the daily features.

    Publishing replaces the feature row of every current key, so each label's features are those of its own daily row.
    """
    store.overwrite(preparation.GOLD, preparation.gold_rows(raw))
    published = feature_tables.publishable(feature_tables.with_feature_uid(store.read(preparation.GOLD)))
    return feature_tables.fill_missing_lags(published).select(*LOOKUP_COLUMNS)


def _current_rows(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return current_training_rows(fresh_store(spark, label), transactions(spark, folder))


def split_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = fresh_store(spark, label)
    write_split_rows(store, current_training_rows(store, transactions(spark, folder)))
    return store


def feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows with the feature snapshot's columns attached by key."""
    store = fresh_store(spark, "lookup")
    store.overwrite(preparation.GOLD, preparation.gold_rows(transactions(spark, folder)))
    keyed = feature_tables.with_feature_uid(store.read(preparation.GOLD))
    labels = feature_tables.label_rows(feature_tables.publishable(keyed))
    snapshot = read_input(spark, folder, "feature_snapshot")
    return feature_tables.feature_lookup(labels, snapshot).select(*LOOKUP_COLUMNS)


def multi_table_feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows with the merged feature table's columns and the newest logged forecast of the same key."""
    store = fresh_store(spark, "lookups")
    store.overwrite(preparation.GOLD, preparation.gold_rows(transactions(spark, folder)))
    preparation.publish_features(store, read_input(spark, folder, "feature_snapshot"))
    forecasts = feature_tables.newest_forecasts(read_input(spark, folder, "forecast_history"))
    return feature_tables.lookup_all(store.read(preparation.LABELS), [store.read(preparation.FEATURES), forecasts])


def fill_missing_lags(spark: SparkSession, folder: str) -> DataFrame:
    """The feature lookup with null lags set to 0."""
    return feature_tables.fill_missing_lags(feature_lookup(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Current labels joined to the merged feature table, null lags 0."""
    return _current_rows(spark, folder, "training-set")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest 80 percent of training rows by date 'train', the rest 'test'."""
    rows = _current_rows(spark, folder, "split2")
    return split.chronological_split(rows).select("feature_uid", "transaction_date", "split")


def train_validation_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 64 / 16 / 20 percent chronological split."""
    store = split_store(spark, folder, "split3")
    return store.read(SPLITS).select("feature_uid", "transaction_date", "split")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total, training, validation and testing row counts."""
    return split.split_counts(split_store(spark, folder, "counts").read(SPLITS))


def approx_split_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated first dates of the validation and test splits."""
    return split.approx_split_cut(_current_rows(spark, folder, "approx-cut"))


def one_hot_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Product and city vocabularies of the training split."""
    store = split_store(spark, folder, "vocab")
    return encode.vocabulary_frame(split_rows(store, "train"))


def one_hot_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows encoded with the training vocabulary as 0/1 arrays."""
    store = split_store(spark, folder, "encode")
    vocab = encode.vocabulary_frame(split_rows(store, "train"))
    names = {"product_name": "product_vector", "destination_city": "city_vector"}
    encoded = encode.add_one_hot_vectors(_spread(split_rows(store, "test")), vocab, names=names)
    return encoded.select("feature_uid", "product_vector", "city_vector")


def sanitize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded training columns and their names with spaces replaced."""
    store = split_store(spark, folder, "names")
    train = split_rows(store, "train")
    return encode.encoded_column_names(LOOKUP_COLUMNS, encode.vocabulary_frame(train))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows as (feature_uid, label, features array)."""
    store = split_store(spark, folder, "design")
    train = split_rows(store, "train")
    return encode.design_matrix(_spread(train), encode.vocabulary_frame(train))


def split_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every split row with its label; the three snapshot tables are written."""
    store = fresh_store(spark, "snapshots")
    write_splits(store, current_training_rows(store, transactions(spark, folder)))
    return store.read(SPLITS).select(*TRAINING_COLUMNS, "split")


def train_random_forest(spark: SparkSession, folder: str, settings: model.ForestSettings = model.ForestSettings()) -> DataFrame:
    """Fit the forest on training rows; predictions for the validation rows."""
    store = split_store(spark, folder, "forest")
    _, _, fitted = fit_or_load(store, settings)
    return validation_predictions(store, fitted).select("feature_uid", "total_demand", "predicted_demand")


def validation_report(spark: SparkSession, folder: str, settings: model.ForestSettings = model.ForestSettings()) -> DataFrame:
    """One run record: split counts, settings and validation metrics; appended to the run table."""
    store = split_store(spark, folder, "report")
    run_id, _, fitted = fit_or_load(store, settings)
    metrics = evaluate.regression_metrics(validation_predictions(store, fitted)).first()
    store.append("run_records", run_record(store, metrics, settings, run_id, 1))
    return store.read("run_records").select(
        "total_records",
        "training_records",
        "validation_records",
        "testing_records",
        "n_estimators",
        "max_depth",
        "min_samples_split",
        "min_samples_leaf",
        "random_state",
        "validation_mae",
        "validation_mse",
        "validation_r2",
    )


def batch_score(spark: SparkSession, folder: str, settings: model.ForestSettings = model.ForestSettings()) -> DataFrame:
    """Score the test rows with the saved model and its own vocabulary."""
    store = split_store(spark, folder, "score")
    run_id, _, _ = fit_or_load(store, settings)
    saved = model.load_model(committed_model_path(store, run_id))
    return model.score(saved, split_rows(store, "test"), keep=["feature_uid", "total_demand"])


def nightly_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly entry point two after preparation; one row for the run."""
    store = _prepared(spark, folder, "train")
    return train(store, registry_seed=read_input(spark, folder, "model_runs"))
