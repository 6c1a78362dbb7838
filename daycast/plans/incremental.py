"""Nightly refresh that processes only landing files not yet done.

Raw records carry the landing file they came in.  Each run takes the next
unprocessed files in name order, folds their records into silver, the daily
aggregate and the features of the affected series
(:func:`~daycast.streaming.increment.apply_increment`), republishes the
feature and label tables, and only then records the files as done.  A run
stopped part way redoes its files, which is harmless because the fold is
idempotent; a file already recorded is skipped if offered again.  After all
files the tables equal a full rebuild: the feature table is always the
original table merged with the current published features.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.operators import clean, feature_tables
from daycast.operators.features import GOLD_FEATURE_COLUMNS
from daycast.plans import preparation
from daycast.plans.inputs import fresh_store, read_input, transactions
from daycast.sources.store import TableStore
from daycast.streaming import increment

log = logging.getLogger(__name__)

PROCESSED = "processed_files"
FEATURE_SEED = "feature_table_seed"
_FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def pending_files(store: TableStore, raw: DataFrame, file_col: str = "source_file") -> list[str | None]:
    """Landing files present in ``raw`` and not yet processed, in name order (unnamed last).

    Only file names reach the driver: one per landing file.
    """
    names = raw.select(F.col(file_col).alias("file_name")).distinct()
    if store.exists(PROCESSED):
        done = store.read(PROCESSED)
        names = names.join(done, names["file_name"].eqNullSafe(done["file_name"]), "left_anti")
    rows = names.orderBy(F.col("file_name").asc_nulls_last()).collect()
    return [r["file_name"] for r in rows]


def _of_files(raw: DataFrame, files: list[str | None], file_col: str) -> DataFrame:
    named = [f for f in files if f is not None]
    cond = F.col(file_col).isin(named) if named else F.lit(False)
    if any(f is None for f in files):
        cond = cond | F.col(file_col).isNull()
    return raw.where(cond)


def publish(store: TableStore) -> None:
    """Rebuild the feature and label tables from the current daily features."""
    keyed = feature_tables.with_feature_uid(increment.gold_table(store))
    store.overwrite(preparation.QUARANTINE, feature_tables.key_problems(keyed))
    published = feature_tables.publishable(keyed)
    new_features = feature_tables.feature_projection(published)
    seed = store.read(FEATURE_SEED)
    store.overwrite(preparation.FEATURES, feature_tables.upsert(seed, new_features))
    store.overwrite(preparation.LABELS, feature_tables.label_rows(published))


def refresh(
    store: TableStore,
    raw: DataFrame,
    existing_features: DataFrame | None = None,
    files_per_run: int = 1,
    max_runs: int | None = None,
    file_col: str = "source_file",
) -> int:
    """Process pending files, ``files_per_run`` at a time; returns the number of runs."""
    if not store.exists(FEATURE_SEED):
        schema = feature_tables.feature_projection(
            feature_tables.with_feature_uid(preparation.gold_rows(raw.limit(0)))
        ).schema
        if existing_features is None:
            store.overwrite(FEATURE_SEED, store.spark.createDataFrame([], schema))
        else:
            store.overwrite(FEATURE_SEED, existing_features.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        store.set_properties(preparation.FEATURES, feature_tables.feature_table_properties())
    pending = pending_files(store, raw, file_col)
    runs = 0
    while pending and (max_runs is None or runs < max_runs):
        files, pending = pending[:files_per_run], pending[files_per_run:]
        batch = clean.drop_source_metadata(_of_files(raw, files, file_col))
        increment.apply_increment(store, batch)
        publish(store)
        store.append(PROCESSED, store.spark.createDataFrame([(f,) for f in files], _FILES_SCHEMA))
        runs += 1
        log.info("refreshed %d landing files", len(files))
    return runs


def incremental_daily_refresh(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """File-by-file refresh over the whole feed in ``runs`` runs; returns keyed daily features."""
    store = fresh_store(spark, "incremental")
    raw = transactions(spark, folder)
    n_files = raw.select("source_file").distinct().count()
    per_run = max(1, -(-n_files // runs))
    refresh(store, raw, read_input(spark, folder, "feature_snapshot"), files_per_run=per_run)
    keyed = feature_tables.with_feature_uid(increment.gold_table(store))
    return keyed.select("feature_uid", *GOLD_FEATURE_COLUMNS)
