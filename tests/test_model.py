"""The forest pipeline: one finite prediction per row, identical after save and load, beats the mean."""

import random

from daycast.operators import encode


def planted(spark, n=600, seed=3):
    # Made-up rows with a planted signal: demand is a function of the lag,
    # the product and the weekday, plus a little noise.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        product = rng.choice(["Diesel", "Jet Fuel", "Kerosene"])
        city = rng.choice(["Oslo", "Port Averin", "Lima"])
        lag = rng.uniform(0, 100)
        dow = rng.randint(1, 7)
        y = 3 * lag + (50 if product == "Diesel" else 0) + 5 * dow + rng.gauss(0, 1)
        price = None if i % 17 == 0 else rng.uniform(50, 100)
        rows.append((f"u{i:04d}", product, city, price, 100, dow, 1 + i % 12, lag, lag, lag, y))
    return spark.createDataFrame(
        rows,
        "feature_uid string, product_name string, destination_city string, avg_unit_price double, "
        "total_inventory bigint, day_of_week int, month int, demand_lag_1 double, demand_lag_7 double, "
        "moving_avg_7 double, total_demand double",
    )


def test_design_matrix_keeps_nulls_in_place(spark):
    df = planted(spark, n=40)
    vocab = encode.vocabulary_frame(df)
    got = {r["feature_uid"]: r for r in encode.design_matrix(df, vocab).collect()}
    values = encode.collect_vocabulary(vocab)
    assert len(got) == 40 and any(r["features"][0] is None for r in got.values())
    for row in df.collect():
        expected = [None if row[c] is None else float(row[c]) for c in encode.NUMERIC_FEATURES]
        for c in encode.CATEGORICAL_COLUMNS:
            expected += [float(row[c] == value) for value in values[c]]
        assert got[row["feature_uid"]]["features"] == expected
        assert got[row["feature_uid"]]["label"] == row["total_demand"]
