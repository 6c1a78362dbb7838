"""The feed applied as changes, in parts and more than once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daycast.operators import changes, feature_tables, series
from daycast.plans import feed

SCHEMA = (
    "transaction_id string, transaction_date date, product_name string, destination_city string, demand_quantity double, "
    "unit_price_usd double, available_inventory int, ingestion_timestamp timestamp_ntz, operation_type string"
)


def record(id_, quantity, arrived, operation="INSERT", day=1, product="Diesel"):
    at = None if arrived is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=arrived)
    return (id_, None if day is None else dt.date(2024, 1, day), product, "Port", quantity, 1.0, 5, at, operation)


FEED = [
    record("a", 1.0, 1), record("a", 2.0, 5, "UPDATE"), record("a", None, 9, "update"),
    record("b", 1.0, 1), record("b", 1.0, 2, "delete"),
    record("c", 1.0, 3, "DELETE"), record("c", 4.0, 7, None),
    record("d", 1.0, 3), record("d", 9.0, 3, "DELETE"),
    record("e", 1.0, None), record("e", 3.0, None),
    record(None, 8.0, 1), record(None, 8.0, 1),
]
LEFT = {"a": None, "c": 4.0, "e": 3.0}


def left_over(df):
    return {r.transaction_id: r.demand_quantity for r in df.collect()}


def test_feed_gives_the_same_in_any_order_and_parts(spark, store):
    assert left_over(feed.apply_changes(store, spark.createDataFrame(FEED, SCHEMA))) == LEFT
    assert store.read(feed.UNIDENTIFIED).count() == 2
    assert left_over(feed.apply_changes(store, spark.createDataFrame(FEED[::-1], SCHEMA))) == LEFT
    # A late copy of the first record must not bring back what was deleted since.
    assert left_over(feed.apply_changes(store, spark.createDataFrame(FEED[3:4], SCHEMA))) == LEFT


def test_history_has_one_version_at_any_moment(spark):
    rows = [*FEED, record("a", None, 11, "UPDATE"), record("b", 6.0, 4), record("b", 6.0, 4)]
    history = changes.version_history(spark.createDataFrame(rows, SCHEMA)).collect()
    hour = lambda t: None if t is None else (t - dt.datetime(2024, 1, 1)).seconds // 3600
    got = sorted(((r.transaction_id, hour(r.valid_from), hour(r.valid_to), r.demand_quantity) for r in history), key=str)
    assert got == sorted([("a", 1, 5, 1.0), ("a", 5, 9, 2.0), ("a", 9, None, None), ("b", 1, 2, 1.0), ("b", 4, None, 6.0), ("c", 7, None, 4.0), ("e", None, None, 3.0)], key=str)


def test_open_versions_are_the_current_ones(spark, data_dir):
    history = feed.transaction_history(spark, f"{data_dir}/odd").where("valid_to IS NULL").drop("valid_from", "valid_to")
    current = feed.apply_change_feed(spark, f"{data_dir}/odd").drop("ingestion_timestamp")
    assert current.exceptAll(history).count() == 0 and history.count() == current.count()


def test_first_night_sees_only_what_had_arrived(spark):
    rows = [
        record("in time", 1.0, 20), record("late", 2.0, 30), record("at midnight", 4.0, 24),
        record("moved", 8.0, 10, day=3), record("moved", 16.0, 60, day=2),
        record("no arrival", 32.0, None, day=2), record("no day", 1.0, 1, day=None), record("no day", 64.0, 1, day=2),
        record(None, 128.0, 30), record(None, 256.0, 2, day=2),
    ]
    got = {r.transaction_date.day: tuple(r)[1:] for r in changes.first_night_completeness(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1.0, 4, 135.0), 2: (0, None, 2, 48.0), 3: (0, None, 0, None)}


def test_empty_feed(spark, store):
    nothing = spark.createDataFrame([], SCHEMA)
    assert feed.apply_changes(store, nothing).count() == 0
    assert changes.first_night_completeness(nothing).count() == 0
    assert series.name_map(nothing).count() == 0


def test_names_that_differ_in_form_only(spark):
    names = ["São  Luz", "São Luz", "são\tluz ", "São  Luz", "Sao Luz", None]
    df = spark.createDataFrame([(n, "x") for n in names], "product_name string, destination_city string")
    got = {r.spelling: (r.preferred_spelling, r.row_count) for r in series.name_map(df, ["product_name"]).collect()}
    assert got == {n: ("São  Luz" if n != "Sao Luz" else n, names.count(n)) for n in names if n}


def test_lookups_keep_every_label_row(spark):
    labels = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "feature_uid string, total_demand double")
    one = spark.createDataFrame([("a", 3), ("z", 4)], "feature_uid string, x int")
    two = spark.createDataFrame([("b", 5)], "feature_uid string, y int")
    got = feature_tables.lookup_all(labels, [one, two])
    assert sorted(map(tuple, got.collect())) == [("a", 1.0, 3, None), ("b", 2.0, None, 5), ("c", None, None, None)]
    swapped = feature_tables.lookup_all(labels, [two, one]).select(got.columns)
    assert got.exceptAll(swapped).count() == 0
    with pytest.raises(feature_tables.FeatureKeyError):
        feature_tables.lookup_all(labels, [one.union(one)])
    with pytest.raises(ValueError, match="x"):
        feature_tables.lookup_all(labels, [one, two.withColumn("x", F.lit(1))])
