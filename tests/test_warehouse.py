"""Tables published by name follow the newest version and never hold rows twice."""

from daycast.plans import warehouse
from daycast.plans.inputs import read_input, transactions
from daycast.sources.catalog import publish_names


def test_layers_are_readable_in_sql_and_stable(spark, store, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw, snapshot = transactions(spark, folder), read_input(spark, folder, "feature_snapshot")
    first = dict(map(tuple, warehouse.publish_layers(store, raw, snapshot).collect()))
    assert set(first) == set(warehouse.LAYER_TABLES) and all(first.values())
    assert first["bronze.raw_daily_demand"] == raw.count()
    labels = first["ml_model.training_data"] + first["ml_model.testing_data"]
    assert labels == first["gold.daily_demand_label"]
    assert dict(map(tuple, warehouse.publish_layers(store, raw, snapshot).collect())) == first
    found = spark.sql("SELECT count(*) AS n FROM gold.features_daily_demand WHERE moving_avg_7 IS NOT NULL").first()
    assert 0 < found.n <= first["gold.features_daily_demand"]


def test_name_moves_to_the_next_version_when_published(spark, store):
    for size in (3, 5):
        store.overwrite("numbers", spark.range(size))
        publish_names(store, {"numbers.latest": "numbers"})
        assert spark.table("numbers.latest").count() == size
