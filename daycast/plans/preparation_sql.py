"""Expected-result SQL (DuckDB dialect) for the preparation jobs.

Each constant states, as one plain SQL query over the input tables
registered as views under their names, what the job of the same name
returns.  The tests run them in DuckDB and compare.  Rounding follows the
jobs: a single double is rounded through its shortest decimal text, halves
away from zero; sums and means are taken exactly over the values' shortest
decimal forms, in whole units of 10**-14, and rounded to cents, halves away
from zero.
"""

# Round a double to cents through its shortest decimal form.
_R2 = "round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE"


def _r2(x: str) -> str:
    return _R2.format(x=x)


def _units(x: str) -> str:
    """A double in whole units of 10**-14, from its shortest decimal text."""
    return f"CAST(replace(CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,14)) AS VARCHAR), '.', '') AS HUGEINT)"


def _cents(total: str, n: str) -> str:
    """Exact total / n rounded to cents, halves away from zero, as a double."""
    return (
        f"CASE WHEN ({n}) > 0 THEN sign({total}) * ((abs({total}) * 2 + ({n}) * 1000000000000) "
        f"// (({n}) * 2000000000000)) / 100.0 END"
    )


SILVER_CTE = """
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date ASC NULLS FIRST, product_name ASC NULLS FIRST,
               destination_city ASC NULLS FIRST, demand_quantity ASC NULLS FIRST,
               unit_price_usd ASC NULLS FIRST, available_inventory ASC NULLS FIRST) AS rn
    FROM fuel_transactions) WHERE rn = 1)
"""

DAILY_CTE = (
    SILVER_CTE
    + """,
daily AS (
  SELECT transaction_date, product_name, destination_city,
         """
    + _cents(f"sum({_units('demand_quantity')})", "1")
    + """ AS total_demand,
         """
    + _cents(f"sum({_units('unit_price_usd')})", "count(unit_price_usd)")
    + """ AS avg_unit_price,
         CAST(sum(available_inventory) AS BIGINT) AS total_inventory
  FROM silver GROUP BY ALL)
"""
)

_SERIES = "PARTITION BY product_name, destination_city ORDER BY transaction_date ASC NULLS FIRST"

GOLD_CTE = (
    DAILY_CTE
    + f""",
gold AS (
  SELECT *,
         CAST(isodow(transaction_date) % 7 + 1 AS INTEGER) AS day_of_week,
         CAST(month(transaction_date) AS INTEGER) AS month,
         lag(total_demand, 1) OVER ({_SERIES}) AS demand_lag_1,
         lag(total_demand, 7) OVER ({_SERIES}) AS demand_lag_7,
         {_cents(f"sum({_units('total_demand')}) OVER ({_SERIES} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", f"count(total_demand) OVER ({_SERIES} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)")} AS moving_avg_7
  FROM daily),
keyed AS (
  SELECT CAST(transaction_date AS VARCHAR) || '_' || product_name || '_' || destination_city AS feature_uid, *
  FROM gold),
published AS (
  SELECT * FROM keyed
  WHERE feature_uid IS NOT NULL
    AND feature_uid NOT IN (SELECT feature_uid FROM keyed WHERE feature_uid IS NOT NULL
                            GROUP BY feature_uid HAVING count(*) > 1)),
merged AS (
  SELECT feature_uid, transaction_date, product_name, destination_city, avg_unit_price, total_inventory,
         day_of_week, month, demand_lag_1, demand_lag_7, moving_avg_7 FROM published
  UNION ALL
  SELECT feature_uid, transaction_date, product_name, destination_city, avg_unit_price,
         CAST(total_inventory AS BIGINT), day_of_week, month, demand_lag_1, demand_lag_7, moving_avg_7
  FROM feature_snapshot WHERE feature_uid NOT IN (SELECT feature_uid FROM published))
"""
)

GRAIN = "transaction_date, product_name, destination_city"

DEDUP_EARLIEST_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

DEDUP_AUDIT_SQL = """
SELECT count(*) AS raw_rows,
       count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS kept_rows,
       count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS removed_rows
FROM fuel_transactions
"""

DAILY_DEMAND_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"

ROUND_MEASURES_SQL = f"""
SELECT transaction_id, unit_price_usd, {_r2("unit_price_usd")} AS unit_price_rounded FROM fuel_transactions
"""

DEMAND_LAG_1_SQL = f"WITH {GOLD_CTE} SELECT {GRAIN}, total_demand, demand_lag_1 FROM gold"
DEMAND_LAG_7_SQL = f"WITH {GOLD_CTE} SELECT {GRAIN}, total_demand, demand_lag_7 FROM gold"
MOVING_AVG_7_SQL = f"WITH {GOLD_CTE} SELECT {GRAIN}, total_demand, moving_avg_7 FROM gold"

MOVING_AVG_7_PRIOR_SQL = f"""
WITH {DAILY_CTE}
SELECT {GRAIN}, total_demand,
       {_cents(f"sum({_units('total_demand')}) OVER ({_SERIES} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)", f"count(total_demand) OVER ({_SERIES} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)")} AS moving_avg_7_prior
FROM daily
"""

CALENDAR_DEMAND_LAGS_SQL = f"""
WITH {DAILY_CTE}
SELECT d.transaction_date, d.product_name, d.destination_city, d.total_demand,
       l1.total_demand AS day_lag_1, l7.total_demand AS day_lag_7
FROM daily d
LEFT JOIN daily l1 ON l1.product_name IS NOT DISTINCT FROM d.product_name
  AND l1.destination_city IS NOT DISTINCT FROM d.destination_city
  AND l1.transaction_date = d.transaction_date - INTERVAL 1 DAY
LEFT JOIN daily l7 ON l7.product_name IS NOT DISTINCT FROM d.product_name
  AND l7.destination_city IS NOT DISTINCT FROM d.destination_city
  AND l7.transaction_date = d.transaction_date - INTERVAL 7 DAY
"""

GOLD_FEATURES_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

DAY_OF_WEEK_SQL = """
SELECT DISTINCT transaction_date, CAST(isodow(transaction_date) % 7 + 1 AS INTEGER) AS day_of_week FROM fuel_transactions
"""

MONTH_OF_DATE_SQL = """
SELECT DISTINCT transaction_date, CAST(month(transaction_date) AS INTEGER) AS month FROM fuel_transactions
"""

FEATURE_UID_SQL = f"WITH {GOLD_CTE} SELECT {GRAIN}, feature_uid FROM keyed"

FEATURE_KEY_CHECK_SQL = f"""
WITH {GOLD_CTE}
SELECT {GRAIN}, feature_uid, 'null_key' AS reason FROM keyed WHERE feature_uid IS NULL
UNION ALL
SELECT {GRAIN}, feature_uid, 'shared_key' AS reason FROM keyed
WHERE feature_uid IN (SELECT feature_uid FROM keyed WHERE feature_uid IS NOT NULL GROUP BY feature_uid HAVING count(*) > 1)
"""

FEATURE_PROJECTION_SQL = f"""
WITH {GOLD_CTE}
SELECT feature_uid, {GRAIN}, avg_unit_price, total_inventory, day_of_week, month,
       demand_lag_1, demand_lag_7, moving_avg_7 FROM keyed
"""

DROP_SOURCE_METADATA_SQL = """
SELECT * EXCLUDE (ingestion_timestamp, source_system, operation_type) FROM fuel_transactions
"""

TABLE_SCAN_SQL = "SELECT * FROM fuel_transactions"

LABEL_TABLE_SQL = f"WITH {GOLD_CTE} SELECT feature_uid, total_demand FROM published"

FEATURE_UPSERT_SQL = f"WITH {GOLD_CTE} SELECT * FROM merged"

FEATURE_STORE_PUBLISH_SQL = FEATURE_UPSERT_SQL

STALE_FEATURE_ROWS_SQL = f"""
WITH {GOLD_CTE}
SELECT feature_uid, {GRAIN} FROM merged WHERE feature_uid NOT IN (SELECT feature_uid FROM published)
"""

NIGHTLY_DATA_PREPARATION_SQL = f"WITH {GOLD_CTE} SELECT * FROM keyed"
