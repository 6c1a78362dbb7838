"""Expected-result SQL (DuckDB dialect) for the training-set, split and vocabulary jobs."""

from daycast.plans.preparation_sql import GOLD_CTE, MOVING_AVG_7_PRIOR_SQL

_COLUMNS = """l.feature_uid, l.total_demand, f.transaction_date, f.product_name, f.destination_city,
       f.avg_unit_price, f.total_inventory, f.day_of_week, f.month"""

FEATURE_LOOKUP_SQL = f"""
WITH {GOLD_CTE}
SELECT {_COLUMNS}, f.demand_lag_1, f.demand_lag_7, f.moving_avg_7
FROM (SELECT feature_uid, total_demand FROM published) l
LEFT JOIN feature_snapshot f ON f.feature_uid = l.feature_uid
"""

MULTI_TABLE_FEATURE_LOOKUP_SQL = f"""
WITH {GOLD_CTE},
newest AS (
  SELECT DISTINCT feature_uid, model_version, predicted_demand FROM forecast_history
  QUALIFY model_version = max(model_version) OVER (PARTITION BY feature_uid))
SELECT {_COLUMNS}, f.demand_lag_1, f.demand_lag_7, f.moving_avg_7,
       n.model_version AS forecast_version, n.predicted_demand AS forecast_demand
FROM (SELECT feature_uid, total_demand FROM published) l
LEFT JOIN merged f ON f.feature_uid = l.feature_uid
LEFT JOIN newest n ON n.feature_uid = l.feature_uid
"""

FILL_MISSING_LAGS_SQL = f"""
WITH {GOLD_CTE}
SELECT {_COLUMNS}, coalesce(f.demand_lag_1, 0.0) AS demand_lag_1,
       coalesce(f.demand_lag_7, 0.0) AS demand_lag_7, f.moving_avg_7
FROM (SELECT feature_uid, total_demand FROM published) l
LEFT JOIN feature_snapshot f ON f.feature_uid = l.feature_uid
"""

TRAINING_CTE = (
    GOLD_CTE
    + f""",
training AS (
  SELECT {_COLUMNS}, coalesce(f.demand_lag_1, 0.0) AS demand_lag_1,
         coalesce(f.demand_lag_7, 0.0) AS demand_lag_7, f.moving_avg_7
  FROM (SELECT feature_uid, total_demand FROM published) l
  LEFT JOIN merged f ON f.feature_uid = l.feature_uid),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY transaction_date, feature_uid) AS rnk,
         count(*) OVER () AS n FROM training),
cuts AS (SELECT *, (n * 4) // 5 AS t, (((n * 4) // 5) * 4) // 5 AS v FROM ranked)
"""
)

TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {TRAINING_CTE}
SELECT feature_uid, transaction_date, CASE WHEN rnk <= t THEN 'train' ELSE 'test' END AS split FROM cuts
"""

_SPLIT = "CASE WHEN rnk <= v THEN 'train' WHEN rnk <= t THEN 'validation' ELSE 'test' END"

TRAIN_VALIDATION_TEST_SPLIT_SQL = f"""
WITH {TRAINING_CTE} SELECT feature_uid, transaction_date, {_SPLIT} AS split FROM cuts
"""

SPLIT_SNAPSHOTS_SQL = f"""
WITH {TRAINING_CTE}
SELECT feature_uid, transaction_date, product_name, destination_city, avg_unit_price, total_inventory,
       day_of_week, month, demand_lag_1, demand_lag_7, moving_avg_7, total_demand, {_SPLIT} AS split
FROM cuts
"""

SPLIT_COUNTS_SQL = f"""
WITH {TRAINING_CTE}
SELECT count(*) AS total_records, count(*) FILTER (WHERE rnk <= v) AS training_records,
       count(*) FILTER (WHERE rnk > v AND rnk <= t) AS validation_records,
       count(*) FILTER (WHERE rnk > t) AS testing_records
FROM cuts
"""

ONE_HOT_FIT_SQL = f"""
WITH {TRAINING_CTE},
train AS (SELECT * FROM cuts WHERE rnk <= v),
vocab AS (
  SELECT DISTINCT 'product_name' AS column_name, product_name AS category FROM train WHERE product_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'destination_city', destination_city FROM train WHERE destination_city IS NOT NULL)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position,
       replace(column_name || '_' || category, ' ', '_') AS encoded_name
FROM vocab
"""

NAIVE_FORECAST_BASELINES_SQL = f"""
WITH {TRAINING_CTE},
test AS (SELECT feature_uid FROM cuts WHERE rnk > t),
simple AS (
  SELECT transaction_date || '_' || product_name || '_' || destination_city AS feature_uid, total_demand AS y,
         lag(total_demand, 1) OVER w AS a, lag(total_demand, 7) OVER w AS b, m.moving_avg_7_prior AS c
  FROM ({MOVING_AVG_7_PRIOR_SQL}) m
  WINDOW w AS (PARTITION BY product_name, destination_city ORDER BY transaction_date NULLS FIRST)),
used AS (
  SELECT y, unnest([('demand_lag_1', a), ('demand_lag_7', b), ('moving_avg_7_prior', c)]) AS f FROM simple SEMI JOIN test USING (feature_uid)
  WHERE y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL)
SELECT f[1] AS baseline, count(*) AS n, avg(abs(y - f[2])) AS mae, avg((y - f[2]) ** 2) AS mse, sqrt(avg((y - f[2]) ** 2)) AS rmse,
       1 - avg((y - f[2]) ** 2) / var_pop(y) AS r2
FROM used GROUP BY 1
"""
