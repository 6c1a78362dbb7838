"""Reading the transaction feed as changes: current versions, and what was known when.

The feed repeats a transaction id when a record is corrected or deleted.  The nightly
job keeps each id's earliest-dated copy; the operators here follow the order in which
records arrived instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.operators.clean import DEDUP_ORDER_COLUMNS

ID = "transaction_id"
ARRIVED = "ingestion_timestamp"
OPERATION = "operation_type"
VALUES = DEDUP_ORDER_COLUMNS


def is_delete(operation: str = OPERATION) -> Column:
    """Whether a record deletes its id; case doesn't matter, and a null is no delete."""
    return F.coalesce(F.upper(operation) == "DELETE", F.lit(False))


def without_id(feed: DataFrame, key: str = ID) -> DataFrame:
    """Records that can't be applied because they name no transaction."""
    return feed.where(F.col(key).isNull())


def latest_records(feed: DataFrame, key: str = ID, arrived: str = ARRIVED, values: Sequence[str] = VALUES) -> DataFrame:
    """The deciding record of each id, deletes included: the one that arrived last.

    A null arrival counts as earliest.  Among records that arrived together a delete wins, then the largest values,
    column by column with null smallest.  Records without an id are left out.  Spark cuts each id to one row per
    input partition before the shuffle, so an id with very many records is no burden.

    The result can be fed in again together with later records: the outcome is that of the whole feed.
    """
    order = [F.col(arrived).desc_nulls_last(), is_delete().desc(), *[F.col(c).desc_nulls_last() for c in values]]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    named = feed.where(F.col(key).isNotNull()).select(key, *values, arrived, OPERATION)
    return named.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def current_versions(latest: DataFrame) -> DataFrame:
    """Transactions that still exist, from their deciding records."""
    return latest.where(~is_delete()).drop(OPERATION)


def version_history(feed: DataFrame, key: str = ID, arrived: str = ARRIVED, values: Sequence[str] = VALUES) -> DataFrame:
    """Every version of each transaction with the time from which, and up to which, it held.

    Of records that arrived together only the one that :func:`latest_records` prefers counts.  A delete ends the open
    version; any other record replaces it, unless all its values are the same.  ``valid_to`` is null while a version
    is open, and ``valid_from`` where the record has no arrival.  Records without an id are left out.
    """
    order = [is_delete().desc(), *[F.col(c).desc_nulls_last() for c in values]]
    rank = F.row_number().over(Window.partitionBy(key, arrived).orderBy(*order))
    moments = feed.where(F.col(key).isNotNull()).withColumn("_rank", rank).where("_rank = 1")
    time = Window.partitionBy(key).orderBy(F.col(arrived).asc_nulls_first())
    # An unchanged record leaves the open version as it is, so the record before always shows its values.
    told = moments.select(key, *values, arrived, F.when(~is_delete(), F.struct(*values)).alias("_now"))
    changed = told.withColumn("_before", F.lag("_now").over(time)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    ended = changed.withColumn("valid_to", F.lead(arrived).over(time)).where(F.col("_now").isNotNull())
    return ended.select(key, *values, F.col(arrived).alias("valid_from"), "valid_to")


def first_night_completeness(
    feed: DataFrame, key: str = ID, arrived: str = ARRIVED, date: str = "transaction_date", quantity: str = "demand_quantity"
) -> DataFrame:
    """Per day: rows and demand that the first nightly run after it keeps, and those kept once all records are in.

    The run starts at midnight after the day and deduplicates what had arrived by then.  An id's copy is kept if it
    had arrived and no copy that comes before it in deduplication order had.  So one pass over each id's days, which
    remembers the earliest arrival so far, answers for every night at once.

    Records are first reduced to one row per id and day; an id, or the group of records without one, therefore never
    has more rows in the window than there are days.
    """
    copy = F.struct(*[F.col(c) for c in DEDUP_ORDER_COLUMNS if c != date])
    midnight = F.date_add(date, 1).cast("timestamp_ntz")
    known = F.col("_arrived") < midnight
    days = (
        feed.withColumn("_arrived", F.col(arrived).cast("timestamp_ntz"))
        .groupBy(key, F.col(date).cast("date").alias(date))
        .agg(
            F.min("_arrived").alias("_first_arrival"),
            F.min(F.when(known, copy)).alias("_known"),
            F.min(copy).alias("_final"),
        )
    )
    order = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_first())
    earlier_arrival = F.min("_first_arrival").over(order.rowsBetween(Window.unboundedPreceding, -1))
    judged = days.select(
        date,
        (F.col("_known").isNotNull() & ~F.coalesce(earlier_arrival < midnight, F.lit(False))).alias("_in_first"),
        (F.row_number().over(order) == 1).alias("_in_final"),
        F.col(f"_known.{quantity}").alias("_known"),
        F.col(f"_final.{quantity}").alias("_final"),
    )
    return (
        judged.where(F.col(date).isNotNull())
        .groupBy(date)
        .agg(
            F.count_if("_in_first").alias("first_night_rows"),
            F.sum(F.when(F.col("_in_first"), F.col("_known"))).alias("first_night_demand"),
            F.count_if("_in_final").alias("final_rows"),
            F.sum(F.when(F.col("_in_final"), F.col("_final"))).alias("final_demand"),
        )
    )
