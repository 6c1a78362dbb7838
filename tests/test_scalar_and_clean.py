import datetime as dt

from pyspark.sql import functions as F

from daycast.functions.scalar import (
    day_of_week,
    feature_uid,
    mean_to_cents,
    ratio_to_cents,
    round_half_up,
    to_exact,
    total_to_cents,
)
from daycast.operators import aggregate, clean, evaluate, feature_tables

RAW_SCHEMA = (
    "transaction_id string, transaction_date date, product_name string, destination_city string, "
    "demand_quantity double, unit_price_usd double, available_inventory int, ingestion_timestamp timestamp, "
    "source_system string, operation_type string"
)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def raw_rows(spark):
    ts = dt.datetime(2024, 2, 1)
    rows = [
        ("TX-001", _d("2024-01-01"), "Diesel", "New York", 10.0, 1.00, 100, ts, "erp", "INSERT"),
        ("TX-001", _d("2024-01-03"), "Diesel", "New York", 99.0, 9.00, 999, ts, "erp", "UPDATE"),
        ("TX-002", _d("2024-01-01"), "Diesel", "New York", 5.5, 1.50, 50, ts, "erp", "INSERT"),
        ("TX-002", _d("2024-01-01"), "Diesel", "New York", 5.5, 1.50, 50, ts, "erp", "INSERT"),
        ("TX-003", _d("2024-01-02"), "Diesel", "New York", 20.0, None, 80, ts, "erp", "INSERT"),
        ("TX-004", _d("2024-01-01"), "Jet Fuel", "Oslo", 7.0, 2.00, 30, ts, "erp", "INSERT"),
        (None, _d("2024-01-04"), "Jet Fuel", "Oslo", 3.0, 2.20, 10, ts, "erp", "INSERT"),
        (None, _d("2024-01-05"), "Jet Fuel", "Oslo", 4.0, 2.40, 10, ts, "erp", "INSERT"),
        ("TX-005", _d("2024-01-02"), "Jet Fuel", None, 1.0, 2.10, 5, ts, "erp", "INSERT"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_round_half_up_uses_shortest_decimal_form(spark):
    df = spark.createDataFrame([(91.125,), (-2.345,), (1.005,), (None,), (70.55499999999999,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [91.13, -2.35, 1.01, None, 70.55]


def test_exact_cents_of_sums_and_means(spark):
    df = spark.createDataFrame([(98.59,), (98.60,)], "x double")
    row = df.agg(ratio_to_cents(F.sum(to_exact("x")), F.count("x")).alias("m"), ratio_to_cents(F.sum(to_exact(F.col("x") * -1))).alias("s")).first()
    assert row["m"] == 98.6  # the exact mean 98.595 rounds away from zero
    assert row["s"] == -197.19


def test_sums_keep_fine_and_large_values(spark):
    df = spark.range(100_000).select(F.lit(4e-7).alias("small"), F.lit(1e13).alias("large"))
    row = df.agg(ratio_to_cents(F.sum(to_exact("small"))).alias("s"), ratio_to_cents(F.sum(to_exact("large"))).alias("l")).first()
    assert (row.s, row.l) == (0.04, 1e18)


def test_feature_uid_and_calendar(spark):
    df = spark.createDataFrame(
        [(_d("2024-01-01"), "Jet Fuel", "New York"), (_d("2024-01-01"), None, "Oslo"), (None, "a", "b")],
        "transaction_date date, product_name string, destination_city string",
    )
    rows = df.select(feature_uid().alias("k"), day_of_week().alias("d")).collect()
    assert rows[0]["k"] == "2024-01-01_Jet Fuel_New York" and rows[0]["d"] == 2
    assert rows[1]["k"] is None and rows[2]["k"] is None and rows[2]["d"] is None


def test_dedup_keeps_earliest_and_is_idempotent(spark):
    raw = raw_rows(spark)
    once = clean.dedup_earliest(raw)
    assert once.count() == 6
    kept = {(r["transaction_id"], str(r["transaction_date"])) for r in once.collect()}
    assert ("TX-001", "2024-01-01") in kept and (None, "2024-01-04") in kept
    twice = clean.dedup_earliest(once)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_dedup_audit_counts_null_ids_as_one(spark):
    row = clean.dedup_audit(raw_rows(spark)).first()
    assert (row["raw_rows"], row["kept_rows"], row["removed_rows"]) == (9, 6, 3)
    approx = clean.approx_dedup_audit(raw_rows(spark)).first()
    assert approx["raw_rows"] == 9 and abs(approx["approx_kept_rows"] - 6) < 0.5


def test_daily_table_matches_expected(spark):
    daily = aggregate.daily_demand(clean.dedup_earliest(raw_rows(spark)))
    keyed = feature_tables.with_feature_uid(daily)
    got = {
        (str(r["transaction_date"]), r["product_name"], r["destination_city"]): (
            r["total_demand"], r["avg_unit_price"], r["total_inventory"], r["feature_uid"])
        for r in keyed.collect()
    }
    assert got == {
        ("2024-01-01", "Diesel", "New York"): (15.5, 1.25, 150, "2024-01-01_Diesel_New York"),
        ("2024-01-01", "Jet Fuel", "Oslo"): (7.0, 2.0, 30, "2024-01-01_Jet Fuel_Oslo"),
        ("2024-01-02", "Diesel", "New York"): (20.0, None, 80, "2024-01-02_Diesel_New York"),
        ("2024-01-02", "Jet Fuel", None): (1.0, 2.1, 5, None),
        ("2024-01-04", "Jet Fuel", "Oslo"): (3.0, 2.2, 10, "2024-01-04_Jet Fuel_Oslo"),
    }


def test_drop_metadata_and_stamp(spark):
    raw = raw_rows(spark)
    dropped = clean.drop_source_metadata(raw, ["ingestion_timestamp", "source_system", "operation_type", "absent"])
    assert "source_system" not in dropped.columns and dropped.count() == 9
    at = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    stamped = clean.add_ingestion_stamp(dropped, "bronze", at)
    values = {r[0] for r in stamped.select("bronze_ingestion_timestamp").collect()}
    assert len(values) == 1


def test_sums_take_every_value(spark):
    rows = [("big", 1e21), ("big", 5.0), ("sum", 6e19), ("sum", 6e19), ("nan", float("nan")), ("nan", 5.0),
            ("inf", float("inf")), ("inf", 1.0), ("exact", 0.1), ("exact", 0.2), ("exact", 0.705), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.total, r.mean) for r in df.groupBy("k").agg(total_to_cents("v").alias("total"), mean_to_cents("v").alias("mean")).collect()}
    assert got.pop("nan") != got.get("nan") and got == {
        "big": (1e21, 5e20), "sum": (1.2e20, 6e19), "inf": (float("inf"),) * 2, "exact": (1.01, 0.34), "none": (None, None)
    }


def test_nan_metrics_never_pass_the_gate(spark):
    nan = float("nan")
    runs = spark.createDataFrame(
        [("a", 1, nan, 1.0), ("b", 2, 0.95, nan), ("c", 3, 0.95, 2.0)],
        "run_id string, model_version long, validation_r2 double, validation_mae double",
    )
    assert {r.model_version: r.passed for r in evaluate.quality_gate(runs).collect()} == {1: False, 2: True, 3: True}
    assert {r.model_version: r.outcome for r in evaluate.promotion_history(runs).collect()} == {1: "rejected", 2: "rejected", 3: "champion"}
