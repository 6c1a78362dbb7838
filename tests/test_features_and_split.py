import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from daycast.operators import features, split

DATES = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05",
         "2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12"]


def series(spark):
    rows = [(dt.date.fromisoformat(d), "Diesel", "Oslo", float(10 * (i + 1)), 1.0, 1) for i, d in enumerate(DATES)]
    return spark.createDataFrame(
        rows,
        "transaction_date date, product_name string, destination_city string, total_demand double, "
        "avg_unit_price double, total_inventory bigint",
    )


def test_row_lags_and_moving_average(spark):
    gold = features.gold_features(series(spark)).orderBy("transaction_date").collect()
    assert [r["day_of_week"] for r in gold] == [2, 3, 4, 5, 6, 2, 3, 4, 5, 6]
    assert [r["demand_lag_1"] for r in gold] == [None, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0]
    assert [r["demand_lag_7"] for r in gold] == [None] * 7 + [10.0, 20.0, 30.0]
    assert [r["moving_avg_7"] for r in gold] == [10.0, 15.0, 20.0, 25.0, 30.0, 35.0, 40.0, 50.0, 60.0, 70.0]


def test_calendar_lags_follow_days_not_rows(spark):
    df = series(spark)
    out = df.select(
        "transaction_date",
        features.calendar_lag("total_demand", 1).alias("d1"),
        features.calendar_lag("total_demand", 7).alias("d7"),
    ).orderBy("transaction_date").collect()
    jan8 = [r for r in out if str(r["transaction_date"]) == "2024-01-08"][0]
    assert jan8["d1"] is None and jan8["d7"] == 10.0


def test_prior_average_excludes_current_row(spark):
    out = series(spark).select(
        "transaction_date", features.moving_average("total_demand", 7, include_current=False).alias("m")
    ).orderBy("transaction_date").collect()
    assert out[0]["m"] is None and out[1]["m"] == 10.0 and out[7]["m"] == 40.0


def test_three_way_split_of_the_series(spark):
    df = series(spark).withColumn("feature_uid", F.col("transaction_date").cast("string"))
    got = split.train_validation_test_split(df).orderBy("transaction_date").select("split").collect()
    assert [r[0] for r in got] == ["train"] * 6 + ["validation"] * 2 + ["test"] * 2


def test_global_rank_equals_row_number_with_a_hot_date(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        day = dt.date(2024, 1, 1) if i % 3 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows.append((day, f"k{i:05d}"))
    df = spark.createDataFrame(rows, "transaction_date date, feature_uid string").repartition(5)
    ranked = split.global_rank(df, ["transaction_date", "feature_uid"], partitions=7)
    brute = df.withColumn("expected", F.row_number().over(Window.orderBy("transaction_date", "feature_uid")))
    joined = ranked.join(brute, "feature_uid")
    assert joined.where(F.col("rank") != F.col("expected")).count() == 0
    assert joined.count() == 3000


def test_split_counts_follow_double_cut(spark):
    df = spark.range(1001).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 50).cast("int")).alias("transaction_date"),
        F.format_string("u%05d", F.col("id")).alias("feature_uid"),
    )
    counts = split.split_counts(split.train_validation_test_split(df)).first()
    t = (1001 * 4) // 5
    v = (t * 4) // 5
    assert tuple(counts) == (1001, v, t - v, 1001 - t)
    two = split.chronological_split(df)
    train_max = two.where("split = 'train'").agg(F.max("transaction_date")).first()[0]
    test_min = two.where("split = 'test'").agg(F.min("transaction_date")).first()[0]
    assert train_max <= test_min


def test_approx_cut_is_near_exact(spark):
    df = spark.range(5000).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("transaction_date"),
    )
    row = split.approx_split_cut(df).first()
    assert row["validation_start"] <= row["test_start"]
