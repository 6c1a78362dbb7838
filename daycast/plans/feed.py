"""Jobs that read the transaction feed in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.operators import aggregate, changes
from daycast.plans.inputs import fresh_store, transactions
from daycast.plans.preparation import GRAIN, daily_rows
from daycast.plans.preparation_sql import DAILY_DEMAND_SQL
from daycast.sources.store import TableStore

STATE = "transaction_state"
CURRENT = "current_transactions"
HISTORY = "transaction_history"
UNIDENTIFIED = "records_without_id"


def apply_changes(store: TableStore, feed: DataFrame) -> DataFrame:
    """Bring the store's transactions up to date with a feed of inserts, updates and deletes; returns those that exist.

    The state table keeps each id's deciding record, deletes included.  A later feed is therefore applied on top of it
    without reading the old one again, in any order, and applying a feed twice changes nothing.  Records without an id
    are set aside in a table of their own, which holds those of the newest feed.
    """
    known = store.read(STATE) if store.exists(STATE) else None
    latest = changes.latest_records(feed)
    if known is not None:
        latest = changes.latest_records(known.unionByName(latest))
    store.overwrite(UNIDENTIFIED, changes.without_id(feed))
    store.overwrite(STATE, latest)
    store.overwrite(CURRENT, changes.current_versions(store.read(STATE)))
    return store.read(CURRENT)


def apply_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every transaction that the feed leaves in existence."""
    return apply_changes(fresh_store(spark, "changes"), transactions(spark, folder))


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each transaction with the time it was valid; also written as a table."""
    store, feed = fresh_store(spark, "history"), transactions(spark, folder)
    store.overwrite(UNIDENTIFIED, changes.without_id(feed))
    store.overwrite(HISTORY, changes.version_history(feed))
    return store.read(HISTORY)


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand as the nightly job has it, next to what it would be with updates and deletes applied."""
    feed = transactions(spark, folder)
    corrected = aggregate.daily_demand(changes.current_versions(changes.latest_records(feed)))
    none = F.lit(None).cast("double")
    both = daily_rows(feed).select(*GRAIN, F.col("total_demand").alias("nightly_demand"), none.alias("corrected_demand")).unionByName(
        corrected.select(*GRAIN, none.alias("nightly_demand"), F.col("total_demand").alias("corrected_demand"))
    )
    figures = both.groupBy(*GRAIN).agg(F.max("nightly_demand").alias("nightly_demand"), F.max("corrected_demand").alias("corrected_demand"))
    change = F.coalesce("corrected_demand", F.lit(0.0)) - F.coalesce("nightly_demand", F.lit(0.0))
    return figures.withColumn("change", F.round(change, 2))


def first_night_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each day's demand the first nightly run after it sees."""
    return changes.first_night_completeness(transactions(spark, folder))


APPLY_CHANGE_FEED_SQL = """
SELECT transaction_id, transaction_date, product_name, destination_city, demand_quantity, unit_price_usd,
       available_inventory, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, coalesce(upper(operation_type) = 'DELETE', false) DESC,
      transaction_date DESC NULLS LAST, product_name DESC NULLS LAST, destination_city DESC NULLS LAST,
      demand_quantity DESC NULLS LAST, unit_price_usd DESC NULLS LAST, available_inventory DESC NULLS LAST) AS place
  FROM fuel_transactions WHERE transaction_id IS NOT NULL)
WHERE place = 1 AND coalesce(upper(operation_type) <> 'DELETE', true)
"""

#: Deduplicates once for each night, as the nightly job did.
FIRST_NIGHT_COMPLETENESS_SQL = """
WITH raw AS (SELECT row_number() OVER () AS r, * FROM fuel_transactions),
days AS (SELECT DISTINCT transaction_date AS d FROM raw WHERE transaction_date IS NOT NULL),
kept AS (
  SELECT d, transaction_date, demand_quantity FROM (
    SELECT d, raw.*, row_number() OVER (
      PARTITION BY d, transaction_id
      ORDER BY transaction_date NULLS FIRST, product_name NULLS FIRST, destination_city NULLS FIRST,
        demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) AS place
    FROM days JOIN raw ON ingestion_timestamp < d + INTERVAL 1 DAY)
  WHERE place = 1 AND transaction_date = d),
final AS (
  SELECT transaction_date, demand_quantity FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date NULLS FIRST, product_name NULLS FIRST, destination_city NULLS FIRST,
        demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) AS place FROM raw)
  WHERE place = 1)
SELECT d AS transaction_date,
       (SELECT count(*) FROM kept WHERE kept.d = days.d) AS first_night_rows,
       (SELECT sum(demand_quantity) FROM kept WHERE kept.d = days.d) AS first_night_demand,
       (SELECT count(*) FROM final WHERE final.transaction_date = days.d) AS final_rows,
       (SELECT sum(demand_quantity) FROM final WHERE final.transaction_date = days.d) AS final_demand
FROM days
"""

CORRECTION_IMPACT_SQL = f"""
WITH nightly AS ({DAILY_DEMAND_SQL}),
corrected AS (
  SELECT transaction_date, product_name, destination_city, round(sum(CAST(demand_quantity AS DECIMAL(38, 9))), 2) AS total
  FROM ({APPLY_CHANGE_FEED_SQL}) GROUP BY ALL),
figures AS (
  SELECT transaction_date, product_name, destination_city, max(n) AS nightly_demand, max(c) AS corrected_demand FROM (
    SELECT transaction_date, product_name, destination_city, total_demand AS n, NULL::DOUBLE AS c FROM nightly
    UNION ALL SELECT transaction_date, product_name, destination_city, NULL, CAST(total AS DOUBLE) FROM corrected)
  GROUP BY ALL)
SELECT *, round(coalesce(corrected_demand, 0) - coalesce(nightly_demand, 0), 2) AS change FROM figures
"""
