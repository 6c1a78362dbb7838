"""Jobs over the model registry and the log of scored forecasts.

Forecast metrics deduplicate logged pairs by (model_version, feature_uid)
and aggregate per version or per version and series in one pass.  The
registry jobs replay champion/challenger promotion over the registered
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.operators import evaluate
from daycast.plans.inputs import fresh_store, read_input

PREDICTIONS = "daily_demand_predictions"
PREDICTION_COLUMNS = ("feature_uid", "transaction_date", "product_name", "destination_city", "total_demand", "predicted_demand")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.forecast_pairs(read_input(spark, folder, "forecast_history"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of each model version's logged forecasts."""
    return evaluate.regression_metrics(_pairs(spark, folder), ["model_version"])


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error per model version."""
    return regression_metrics(spark, folder).select("model_version", "n", "mae")


def metric_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error per model version."""
    return regression_metrics(spark, folder).select("model_version", "n", "mse")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error per model version."""
    return regression_metrics(spark, folder).select("model_version", "n", "rmse")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination per model version (label first)."""
    return regression_metrics(spark, folder).select("model_version", "n", "r2")


def error_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error per model version, product and destination city."""
    scored = _pairs(spark, folder)
    metrics = evaluate.regression_metrics(scored, ["model_version", "product_name", "destination_city"])
    return metrics.where(F.col("n") > 0)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each registered version passes the validation R² gate."""
    return evaluate.quality_gate(read_input(spark, folder, "model_runs"))


def promotion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's promotion outcome and the aliases after it."""
    hist = evaluate.promotion_history(read_input(spark, folder, "model_runs"))
    return hist.select("model_version", "outcome", "champion_version", "challenger_version")


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases after every registration, set in a fresh registry table and read back."""
    store = fresh_store(spark, "aliases")
    runs = read_input(spark, folder, "model_runs")
    aliases = evaluate.current_aliases(runs)
    store.overwrite("model_aliases", aliases.where(F.col("alias").isNotNull()))
    stored = store.read("model_aliases").select("model_name", "model_version", "alias")
    versions = evaluate.dedup_runs(runs).select("model_name", "model_version")
    return versions.join(stored, ["model_name", "model_version"], "left").select("model_version", "alias")


def current_champion(spark: SparkSession, folder: str) -> DataFrame:
    """The champion version with its run and stored metrics."""
    champ = evaluate.current_champion(read_input(spark, folder, "model_runs"))
    return champ.select("model_version", "run_id", "registered_at", "validation_mae", "validation_mse", "validation_r2")


def latest_version_predictions(history: DataFrame) -> DataFrame:
    """Logged forecasts of the highest model version present, one row per key."""
    latest = history.agg(F.max("model_version").alias("v")).first()["v"]
    rows = history.where(F.col("model_version") == F.lit(latest))
    return evaluate.forecast_pairs(rows, ["feature_uid"]).select(*PREDICTION_COLUMNS)


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version's predictions, written as the prediction table and read back."""
    store = fresh_store(spark, "predictions")
    store.overwrite(PREDICTIONS, latest_version_predictions(read_input(spark, folder, "forecast_history")))
    return store.read(PREDICTIONS)


def forecast_bias_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed error of each model version by series; positive where it forecasts too much."""
    pairs = evaluate.forecast_pairs(read_input(spark, folder, "forecast_history")).dropna(subset=["total_demand", "predicted_demand"])
    error = F.col("predicted_demand") - F.col("total_demand")
    return pairs.groupBy("model_version", "product_name", "destination_city").agg(F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"))
