"""A batch that stops between two table writes leaves no trace once it is replayed."""

import datetime as dt

import pytest

from daycast.operators import aggregate, clean, features
from daycast.streaming import increment


@pytest.mark.parametrize("stop_at", [increment.SILVER, increment.DAILY, increment.GOLD])
def test_replay_after_a_stop_equals_a_full_rebuild(spark, store, monkeypatch, stop_at):
    columns = "transaction_date date, product_name string, destination_city string, demand_quantity double, unit_price_usd double, available_inventory int"
    extra = [c for c in clean.DEDUP_ORDER_COLUMNS if f"{c} " not in columns + " "]
    schema = f"transaction_id string, {columns}" + "".join(f", {c} string" for c in extra)
    row = lambda i, day, q: (i, dt.date(2024, 1, day), "Diesel", "A", q, 1.0, 1, *[None] * len(extra))
    first = spark.createDataFrame([row("a", 5, 10.0), row("b", 5, 1.0), row("c", 6, 3.0)], schema)
    second = spark.createDataFrame([row("a", 2, 10.0), row("d", 6, 4.0)], schema)
    increment.apply_increment(store, first)

    write = store.overwrite

    def stopped(name, *args, **options):
        version = write(name, *args, **options)
        if name == stop_at:
            raise KeyboardInterrupt
        return version

    monkeypatch.setattr(store, "overwrite", stopped)
    with pytest.raises(KeyboardInterrupt):
        increment.apply_increment(store, second)
    monkeypatch.undo()
    for _ in range(2):
        increment.apply_increment(store, second)
        daily = aggregate.daily_demand(clean.dedup_earliest(first.union(second)))
        rows = lambda df: sorted(map(tuple, df.collect()), key=str)
        assert rows(increment.daily_table(store)) == rows(daily)
        assert rows(increment.gold_table(store)) == rows(features.gold_features(daily))


def test_rechosen_rows_are_worked_out_once(spark, store, monkeypatch):
    columns = [*clean.DEDUP_ORDER_COLUMNS]
    types = {"transaction_date": "date", "demand_quantity": "double", "unit_price_usd": "double", "available_inventory": "int"}
    schema = "transaction_id string, " + ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    plans, write = {}, store.overwrite

    def watched(name, df, *args, **options):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(name, df, *args, **options)

    monkeypatch.setattr(store, "overwrite", watched)
    for i in range(2):
        increment.apply_increment(store, spark.createDataFrame([(f"t{i}", *[None] * len(columns))], schema))
    assert "row_number" not in plans[increment.SILVER] and "row_number" not in plans[increment.DAILY]


def test_silver_rows_stay_in_place_when_a_batch_brings_new_ids(spark, store, monkeypatch):
    types = {"transaction_date": "date", "demand_quantity": "double", "unit_price_usd": "double", "available_inventory": "int"}
    schema = "transaction_id string, " + ", ".join(f"{c} {types.get(c, 'string')}" for c in clean.DEDUP_ORDER_COLUMNS)
    plans, write = {}, store.overwrite

    def watched(name, df, *args, **options):
        plans[name] = df._jdf.queryExecution().sparkPlan().toString()
        return write(name, df, *args, **options)

    monkeypatch.setattr(store, "overwrite", watched)
    for i in range(2):
        increment.apply_increment(store, spark.createDataFrame([(f"t{i}", *[None] * len(clean.DEDUP_ORDER_COLUMNS))], schema))
    assert "SortMergeJoin" not in plans[increment.SILVER] and "BroadcastHashJoin" in plans[increment.SILVER]
    assert increment.silver_fixed(store).count() == 2
