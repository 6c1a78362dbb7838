"""Jobs that check the daily series and the names that make them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.operators import series
from daycast.plans.inputs import transactions
from daycast.plans.preparation import daily_rows
from daycast.plans.preparation_sql import DAILY_DEMAND_SQL


def demand_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows whose demand is far outside their series' recent range."""
    return series.outlier_days(daily_rows(transactions(spark, folder)))


def series_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of product and city names, each with the spelling to use."""
    return series.name_map(transactions(spark, folder))


def gap_days_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days on which a series has no row."""
    return series.missing_days(daily_rows(transactions(spark, folder)))


def stock_cover_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """How long each series' latest stock lasts at its recent demand."""
    return series.stock_cover(daily_rows(transactions(spark, folder)))


def monthly_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand with all subtotals, next to the same month a year earlier."""
    return series.monthly_report(daily_rows(transactions(spark, folder)))


DEMAND_OUTLIER_DAYS_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
ranged AS (
  SELECT *, count(*) OVER w AS n, quantile_cont(total_demand, 0.25) OVER w AS q1, quantile_cont(total_demand, 0.75) OVER w AS q3
  FROM daily WHERE transaction_date IS NOT NULL AND total_demand IS NOT NULL
  WINDOW w AS (PARTITION BY product_name, destination_city ORDER BY transaction_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT transaction_date, product_name, destination_city, total_demand,
       q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
FROM ranged WHERE n >= 7 AND (total_demand < q1 - 3 * (q3 - q1) OR total_demand > q3 + 3 * (q3 - q1))
"""

SERIES_NAME_MAP_SQL = r"""
WITH names AS (
  SELECT 'product_name' AS column_name, product_name AS spelling FROM fuel_transactions
  UNION ALL SELECT 'destination_city', destination_city FROM fuel_transactions),
counts AS (SELECT column_name, spelling, count(*) AS row_count FROM names WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT column_name, spelling, first_value(spelling) OVER (
         PARTITION BY column_name, trim(regexp_replace(lower(nfc_normalize(spelling)), '\s+', ' ', 'g'))
         ORDER BY row_count DESC, spelling COLLATE "binary") AS preferred_spelling, row_count
FROM counts
"""

GAP_DAYS_BY_SERIES_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
following AS (
  SELECT product_name, destination_city, transaction_date AS day,
         lead(transaction_date) OVER (PARTITION BY product_name, destination_city ORDER BY transaction_date) AS next_day
  FROM daily WHERE transaction_date IS NOT NULL)
SELECT product_name, destination_city, CAST(unnest(generate_series(day + INTERVAL 1 DAY, next_day - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS missing_date
FROM following WHERE next_day - day > 1
"""

STOCK_COVER_BY_SERIES_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
aged AS (
  SELECT *, avg(total_demand) OVER w AS avg_demand,
         row_number() OVER (PARTITION BY product_name, destination_city ORDER BY transaction_date DESC) AS age
  FROM daily WHERE transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY product_name, destination_city ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT product_name, destination_city, transaction_date, total_inventory, avg_demand,
       CASE WHEN avg_demand > 0 THEN total_inventory / avg_demand END AS days_of_cover
FROM aged WHERE age = 1
"""

MONTHLY_DEMAND_REPORT_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
months AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, product_name, destination_city,
         CAST(total_demand AS DECIMAL(38, 2)) AS demand
  FROM daily WHERE transaction_date IS NOT NULL),
report AS (
  SELECT month_start, 'series' AS level, product_name, destination_city, sum(demand) AS demand FROM months GROUP BY ALL
  UNION ALL SELECT month_start, 'product', product_name, NULL, sum(demand) FROM months GROUP BY ALL
  UNION ALL SELECT month_start, 'city', NULL, destination_city, sum(demand) FROM months GROUP BY ALL
  UNION ALL SELECT month_start, 'total', NULL, NULL, sum(demand) FROM months GROUP BY ALL)
SELECT r.month_start, r.level, r.product_name, r.destination_city, CAST(r.demand AS DOUBLE) AS total_demand,
       CAST(e.demand AS DOUBLE) AS year_earlier_demand
FROM report r LEFT JOIN report e
  ON e.month_start = r.month_start - INTERVAL 12 MONTH AND e.level = r.level
 AND e.product_name IS NOT DISTINCT FROM r.product_name AND e.destination_city IS NOT DISTINCT FROM r.destination_city
"""
