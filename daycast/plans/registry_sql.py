"""Expected-result SQL (DuckDB dialect) for the registry and forecast-metric jobs."""

PAIRS_CTE = """
pairs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, feature_uid) AS rn FROM forecast_history)
  WHERE rn = 1 AND total_demand IS NOT NULL AND predicted_demand IS NOT NULL)
"""


def _metrics(group: str) -> str:
    return f"""
WITH {PAIRS_CTE},
agg AS (
  SELECT {group}, count(*) AS n,
         avg(abs(total_demand - predicted_demand)) AS mae,
         avg((total_demand - predicted_demand) ^ 2) AS mse,
         sum((total_demand - predicted_demand) ^ 2) AS sse,
         var_pop(total_demand) * count(*) AS sst
  FROM pairs GROUP BY {group})
SELECT {group}, n, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM agg
"""


REGRESSION_METRICS_SQL = _metrics("model_version")
ERROR_BY_SERIES_SQL = _metrics("model_version, product_name, destination_city")
METRIC_MAE_SQL = f"SELECT model_version, n, mae FROM ({REGRESSION_METRICS_SQL})"
METRIC_MSE_SQL = f"SELECT model_version, n, mse FROM ({REGRESSION_METRICS_SQL})"
METRIC_RMSE_SQL = f"SELECT model_version, n, rmse FROM ({REGRESSION_METRICS_SQL})"
METRIC_R2_SQL = f"SELECT model_version, n, r2 FROM ({REGRESSION_METRICS_SQL})"

QUALITY_GATE_SQL = """
SELECT DISTINCT model_version, validation_r2, coalesce(validation_r2 >= 0.90, false) AS passed FROM model_runs
"""

# Promotion replayed literally, one version per step of a recursive query.
PROMOTION_HISTORY_SQL = """
WITH RECURSIVE runs AS (
  SELECT DISTINCT model_version, validation_mae, validation_r2,
         coalesce(validation_r2 >= 0.90 AND validation_mae IS NOT NULL, false) AS passed
  FROM model_runs),
ordered AS (SELECT *, row_number() OVER (ORDER BY model_version) AS step FROM runs),
replay(step, model_version, outcome, champion_version, champion_mae, challenger_version) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT
  UNION ALL
  SELECT o.step, o.model_version,
         CASE WHEN NOT o.passed THEN 'rejected'
              WHEN r.champion_version IS NULL OR o.validation_mae < r.champion_mae THEN 'champion'
              ELSE 'challenger' END,
         CASE WHEN o.passed AND (r.champion_version IS NULL OR o.validation_mae < r.champion_mae)
              THEN o.model_version ELSE r.champion_version END,
         CASE WHEN o.passed AND (r.champion_version IS NULL OR o.validation_mae < r.champion_mae)
              THEN o.validation_mae ELSE r.champion_mae END,
         CASE WHEN NOT o.passed THEN r.challenger_version
              WHEN r.champion_version IS NULL THEN r.challenger_version
              WHEN o.validation_mae < r.champion_mae THEN r.champion_version
              ELSE o.model_version END
  FROM replay r JOIN ordered o ON o.step = r.step + 1)
SELECT model_version, outcome, champion_version, challenger_version FROM replay WHERE step > 0
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH hist AS ({PROMOTION_HISTORY_SQL}),
final AS (SELECT champion_version, challenger_version FROM hist ORDER BY model_version DESC LIMIT 1)
SELECT h.model_version,
       CASE WHEN h.model_version = f.champion_version THEN 'champion'
            WHEN h.model_version = f.challenger_version THEN 'challenger' END AS alias
FROM hist h CROSS JOIN final f
"""

CURRENT_CHAMPION_SQL = f"""
WITH aliases AS ({CHAMPION_CHALLENGER_SQL})
SELECT DISTINCT r.model_version, r.run_id, r.registered_at, r.validation_mae, r.validation_mse, r.validation_r2
FROM model_runs r JOIN aliases a ON a.model_version = r.model_version AND a.alias = 'champion'
"""

PREDICTION_TABLE_SQL = """
SELECT feature_uid, transaction_date, product_name, destination_city, total_demand, predicted_demand FROM (
  SELECT *, row_number() OVER (PARTITION BY feature_uid) AS rn FROM forecast_history
  WHERE model_version = (SELECT max(model_version) FROM forecast_history))
WHERE rn = 1
"""

FORECAST_BIAS_BY_SERIES_SQL = """
SELECT model_version, product_name, destination_city, count(*) AS n, avg(predicted_demand - total_demand) AS bias
FROM (SELECT DISTINCT * FROM forecast_history)
WHERE total_demand IS NOT NULL AND predicted_demand IS NOT NULL GROUP BY ALL
"""
