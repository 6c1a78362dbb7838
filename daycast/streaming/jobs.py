"""Streaming jobs over a stream of raw transaction records.

* :func:`start_bronze_append` lands every micro-batch in bronze through
  Spark's file sink, whose commit log makes each batch appear exactly once,
  also across restarts.
* :func:`start_incremental_tables` keeps silver, the daily aggregate and the
  daily features current with :func:`~daycast.streaming.increment.apply_increment`
  in ``foreachBatch``; progress lives in the checkpoint, and a replayed batch
  is harmless because the step is idempotent.
* :func:`watermarked_daily_demand` aggregates days in event time and emits
  each day once it is older than the lateness limit; records arriving after
  that are dropped.

Each start function returns the running :class:`StreamingQuery`; with
``available_now`` the query processes what is available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daycast.functions.scalar import ratio_to_cents, to_exact
from daycast.operators import clean
from daycast.sources.store import TableStore
from daycast.streaming.increment import apply_increment


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_bronze_append(stream: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch to bronze: metadata dropped, the batch's instant stamped."""
    landed = clean.drop_source_metadata(stream).withColumn("bronze_ingestion_timestamp", F.current_timestamp())
    writer = landed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(bronze_path)


def start_incremental_tables(
    stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep silver, daily demand and daily features current, batch by batch."""
    columns = list(clean.drop_source_metadata(stream).columns)

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_increment(store, clean.drop_source_metadata(batch), columns)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def watermarked_daily_demand(stream: DataFrame, lateness: str = "5 days") -> DataFrame:
    """Daily demand in event time, final once a day is ``lateness`` behind the newest date.

    Copies of an id are dropped within the watermark (the first arrival is
    kept); records whose date is already behind the watermark are dropped.
    Emits each (day, product, city) once, in append mode.
    """
    timed = stream.withColumn("_event_time", F.col("transaction_date").cast("timestamp")).where(F.col("_event_time").isNotNull())
    marked = timed.withWatermark("_event_time", lateness).dropDuplicatesWithinWatermark(["transaction_id"])
    agg = marked.groupBy(F.window("_event_time", "1 day").alias("_day"), "product_name", "destination_city").agg(
        F.sum(to_exact("demand_quantity")).alias("_q"),
        F.sum(to_exact("unit_price_usd")).alias("_p"),
        F.count(to_exact("unit_price_usd")).alias("_n"),
        F.sum(F.col("available_inventory").cast("long")).alias("total_inventory"),
    )
    return agg.select(
        F.to_date(F.col("_day.start")).alias("transaction_date"),
        "product_name",
        "destination_city",
        ratio_to_cents(F.col("_q")).alias("total_demand"),
        ratio_to_cents(F.col("_p"), F.col("_n")).alias("avg_unit_price"),
        "total_inventory",
    )


def start_watermarked_daily_demand(
    stream: DataFrame, output_path: str, checkpoint: str, lateness: str = "5 days", available_now: bool = True
) -> StreamingQuery:
    writer = (
        watermarked_daily_demand(stream, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start(output_path)
