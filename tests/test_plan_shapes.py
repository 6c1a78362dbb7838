"""Plan checks: no Python UDFs, no single-partition windows over fact rows, pruned scans."""

from daycast.plans import preparation, registry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_features_stay_in_the_jvm(spark, data_dir):
    plan = _plan(preparation.gold_rows(preparation.transactions(spark, f"{data_dir}/sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_dedup_limits_hot_ids_before_the_shuffle(spark, data_dir):
    plan = _plan(preparation.daily_demand(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
    assert "remarks" not in plan


def test_metrics_aggregate_partially(spark, data_dir):
    plan = _plan(registry.regression_metrics(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "partial_" in plan
