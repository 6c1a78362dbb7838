"""Landing and cleaning: drop source metadata, stamp a layer, deduplicate.

Deduplication keeps, per transaction id, the earliest-dated record.  It is a
``row_number() == 1`` filter over a window keyed by the id, which Spark plans
with a partial group limit before the shuffle: a hot id (for example the
group of all null ids) is cut down to one row per input partition before it
is exchanged, so no task ever receives the whole hot group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source-system columns removed when raw records land in bronze.
SOURCE_METADATA_COLUMNS = ("ingestion_timestamp", "source_system", "operation_type")

# Ordering that decides which copy of a transaction id survives: earliest
# date first (null first), then the record's content.
DEDUP_ORDER_COLUMNS = (
    "transaction_date",
    "product_name",
    "destination_city",
    "demand_quantity",
    "unit_price_usd",
    "available_inventory",
)

_ORDERABLE = (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def drop_source_metadata(df: DataFrame, columns: Sequence[str] = SOURCE_METADATA_COLUMNS) -> DataFrame:
    """Remove source-metadata columns; names that are absent are ignored."""
    return df.drop(*columns)


def ingestion_instant(at: _dt.datetime | None = None) -> _dt.datetime:
    """The instant to stamp a write with; now, unless one is given."""
    return at if at is not None else _dt.datetime.now(_dt.timezone.utc)


def add_ingestion_stamp(df: DataFrame, layer: str, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``<layer>_ingestion_timestamp``: one instant shared by every row.

    The instant is fixed when the plan is built, so re-evaluating the frame
    (a retried task, a second action) never changes it.  Stamps of earlier
    layers are kept.
    """
    instant = ingestion_instant(at)
    return df.withColumn(f"{layer}_ingestion_timestamp", F.lit(instant).cast("timestamp"))


def _dedup_ordering(df: DataFrame, key: str, order: Sequence[str]) -> list[Column]:
    cols = [F.col(c).asc_nulls_first() for c in order]
    # Remaining orderable columns make the surviving copy deterministic, so a
    # recomputed partition picks the same row.
    for field in df.schema.fields:
        if field.name != key and field.name not in order and isinstance(field.dataType, _ORDERABLE):
            cols.append(F.col(field.name).asc_nulls_first())
    return cols


def dedup_earliest(
    df: DataFrame,
    key: str = "transaction_id",
    order: Sequence[str] = DEDUP_ORDER_COLUMNS,
) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` (ascending, nulls first).

    All null keys together form one key.  Keys are compared exactly.  All
    columns are kept.  Applying it twice equals applying it once.
    """
    w = Window.partitionBy(key).orderBy(*_dedup_ordering(df, key, order))
    rn = "__daycast_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedup_audit(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row: raw_rows, kept_rows (distinct keys, nulls one key), removed_rows."""
    agg = df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.col(key)).alias("_distinct"),
        F.max(F.col(key).isNull().cast("long")).alias("_has_null"),
    )
    kept = (F.col("_distinct") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("long")
    return agg.select(
        F.col("raw_rows").cast("long").alias("raw_rows"),
        kept.alias("kept_rows"),
        (F.col("raw_rows") - kept).cast("long").alias("removed_rows"),
    )


def approx_dedup_audit(df: DataFrame, key: str = "transaction_id", rsd: float = 0.005) -> DataFrame:
    """One row: exact raw_rows and a HyperLogLog++ estimate of the distinct keys.

    One pass with map-side partial sketches; no shuffle of the keys.  With
    ``rsd=0.005`` the standard error is half a percent.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(F.col(key), rsd).alias("_approx"),
        F.max(F.col(key).isNull().cast("long")).alias("_has_null"),
    )
    return agg.select(
        F.col("raw_rows").cast("long").alias("raw_rows"),
        (F.col("_approx") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("double").alias("approx_kept_rows"),
    )
