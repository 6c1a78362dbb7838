"""Reading the input tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.session import new_work_dir
from daycast.sources.store import TableStore


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "fuel_transactions")


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """An empty table store, models included, in a new folder under the cluster's shared folder."""
    return TableStore(spark, new_work_dir(spark, label))
