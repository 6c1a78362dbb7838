"""Regression metrics, the quality gate and champion/challenger promotion.

Metrics are one aggregate per group (map-side partial, then a small final
step), so a model version or series holding a large share of the rows never
lands whole in one task.  R² uses Spark's numerically stable population
variance for the total sum of squares.

Promotion replays the registry version by version with window functions over
the registry, partitioned by model name.  The registry holds one row per
registered version, a table bounded by how often models are trained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_R2 = 0.90


def metric_columns(label: str | Column = "total_demand", prediction: str | Column = "predicted_demand") -> list[Column]:
    """n, mae, mse, rmse and r2 as aggregate expressions over non-null pairs.

    R² is 1 - SSE / SST; when all labels are equal, so that SST is 0, it is 1.0 for a perfect fit and 0.0
    otherwise; every metric is null when no pair is used.
    """
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    both = y.isNotNull() & p.isNotNull()
    yy = F.when(both, y.cast("double"))
    err = F.when(both, y.cast("double") - p.cast("double"))
    n = F.count(err)
    sse = F.sum(err * err)
    sst = F.var_pop(yy) * n
    r2 = (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(F.min(yy) == F.max(yy), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return [
        n.cast("long").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        r2.alias("r2"),
    ]


def regression_metrics(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    label: str = "total_demand",
    prediction: str = "predicted_demand",
) -> DataFrame:
    """n, mae, mse, rmse, r2 per group (one row overall when ``group_by`` is empty)."""
    cols = metric_columns(label, prediction)
    if group_by:
        return scored.groupBy(*group_by).agg(*cols)
    return scored.agg(*cols)


def forecast_pairs(history: DataFrame, keys: Sequence[str] = ("model_version", "feature_uid")) -> DataFrame:
    """Logged forecasts with exact copies removed: one row per (version, key)."""
    return history.dropDuplicates(list(keys))


def dedup_runs(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """Registry rows with exact copies removed."""
    return runs.dropDuplicates([key])


def gate(r2: Column, mae: Column | None = None, min_r2: float = MIN_R2) -> Column:
    """True when R² reaches ``min_r2`` (inclusive) and the metrics are present; NaN counts as absent."""
    ok = ~F.isnan(r2) & (r2 >= F.lit(min_r2))
    if mae is not None:
        ok = ok & ~F.isnan(mae) & mae.isNotNull()
    return F.coalesce(ok, F.lit(False))


def quality_gate(runs: DataFrame, min_r2: float = MIN_R2) -> DataFrame:
    """Per version: validation_r2 and whether it passes the gate."""
    return dedup_runs(runs).select(
        "model_version",
        "validation_r2",
        gate(F.col("validation_r2"), None, min_r2).alias("passed"),
    )


def promotion_history(runs: DataFrame, min_r2: float = MIN_R2, enforce_gate: bool = True) -> DataFrame:
    """Replay promotion in version order: outcome and aliases after each step.

    A passing version becomes champion when there is none yet or when its
    MAE is strictly below the champion's own stored MAE (the old champion then
    becomes challenger); otherwise it becomes the single challenger.  A failing
    version is 'rejected' and changes nothing.  With ``enforce_gate=False``
    a failing version is still tagged 'rejected' but takes an alias as the
    nightly job historically did: champion if none exists, else challenger.

    Because the champion only ever changes to a strictly lower MAE, its MAE
    is the running minimum over the promoted versions, which turns the replay
    into running aggregates.
    """
    r = dedup_runs(runs)
    if "model_name" not in r.columns:
        r = r.withColumn("model_name", F.lit("model"))
    mae = F.col("validation_mae")
    passed = gate(F.col("validation_r2"), mae, min_r2)
    w = Window.partitionBy("model_name").orderBy("model_version")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    step = r.withColumn("_passed", passed)
    if enforce_gate:
        eligible = F.col("_passed")
        best_before = F.min(F.when(eligible, mae)).over(before)
        any_before = F.max(eligible.cast("int")).over(before)
        won = eligible & (F.coalesce(any_before, F.lit(0)) == 0) | (eligible & (mae < best_before))
    else:
        # The first version takes the champion alias whatever its metrics;
        # later ones need the gate and a strictly lower MAE than the champion,
        # whose MAE is the running minimum over the first and passing versions.
        first = F.row_number().over(w) == 1
        counted = first | F.col("_passed")
        best_before = F.min(F.when(counted, mae)).over(before)
        won = first | (F.col("_passed") & (best_before.isNull() | (mae < best_before)))
        eligible = F.lit(True)
    step = step.withColumn("_eligible", eligible).withColumn("_won", F.coalesce(won, F.lit(False)))
    step = step.withColumn("_champion_before", F.last(F.when(F.col("_won"), F.col("model_version")), True).over(before))
    step = step.withColumn(
        "_challenger_step",
        F.when(F.col("_won"), F.col("_champion_before")).when(F.col("_eligible"), F.col("model_version")),
    )
    out = step.select(
        "*",
        F.when(~F.col("_passed"), F.lit("rejected"))
        .when(F.col("_won"), F.lit("champion"))
        .otherwise(F.lit("challenger"))
        .alias("outcome"),
        F.last(F.when(F.col("_won"), F.col("model_version")), True).over(upto).cast("long").alias("champion_version"),
        F.last(F.col("_challenger_step"), True).over(upto).cast("long").alias("challenger_version"),
    )
    return out.drop("_passed", "_eligible", "_won", "_champion_before", "_challenger_step")


def current_aliases(runs: DataFrame, min_r2: float = MIN_R2, enforce_gate: bool = True) -> DataFrame:
    """Per version: alias 'champion', 'challenger' or null after every registration."""
    hist = promotion_history(runs, min_r2, enforce_gate)
    w = Window.partitionBy("model_name").orderBy("model_version").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final = hist.select(
        "*",
        F.last("champion_version").over(w).alias("_final_champion"),
        F.last("challenger_version").over(w).alias("_final_challenger"),
    )
    alias = (
        F.when(F.col("model_version") == F.col("_final_champion"), F.lit("champion"))
        .when(F.col("model_version") == F.col("_final_challenger"), F.lit("challenger"))
        .otherwise(F.lit(None).cast("string"))
    )
    return final.select("model_name", "model_version", alias.alias("alias"))


def current_champion(runs: DataFrame, min_r2: float = MIN_R2, enforce_gate: bool = True) -> DataFrame:
    """The registry row holding the champion alias (no row if none passes)."""
    aliases = current_aliases(runs, min_r2, enforce_gate).where(F.col("alias") == "champion")
    r = dedup_runs(runs)
    if "model_name" not in r.columns:
        r = r.withColumn("model_name", F.lit("model"))
    return r.join(aliases.select("model_name", "model_version"), ["model_name", "model_version"], "left_semi")
