import pytest
from pyspark.sql import functions as F

from daycast.operators import encode, evaluate, feature_tables
from daycast.plans import training
from daycast.sources.csv import parse_landed_lines


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "feature_uid string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "feature_uid string, v int")
    merged = feature_tables.upsert(old, new)
    assert dict(merged.collect()) == {"a": 1, "b": 20, "c": 30}
    again = feature_tables.upsert(merged, new)
    assert dict(again.collect()) == {"a": 1, "b": 20, "c": 30}


def test_upsert_rejects_null_or_repeated_keys(spark):
    old = spark.createDataFrame([("a", 1)], "feature_uid string, v int")
    with pytest.raises(feature_tables.FeatureKeyError):
        feature_tables.upsert(old, spark.createDataFrame([(None, 1)], "feature_uid string, v int"))
    with pytest.raises(feature_tables.FeatureKeyError):
        feature_tables.upsert(old, spark.createDataFrame([("x", 1), ("x", 2)], "feature_uid string, v int"))


def test_lookup_is_driven_by_labels(spark):
    feats = spark.createDataFrame([("a", 1), ("b", 20), ("c", 30)], "feature_uid string, f int")
    labels = spark.createDataFrame([("b", 2.0), ("c", 3.0), ("d", 4.0)], "feature_uid string, total_demand double")
    got = {r["feature_uid"]: r["f"] for r in feature_tables.feature_lookup(labels, feats).collect()}
    assert got == {"b": 20, "c": 30, "d": None}
    stale = feature_tables.stale_rows(
        feats.withColumn("transaction_date", F.lit(None)).withColumn("product_name", F.lit(None)).withColumn(
            "destination_city", F.lit(None)), labels)
    assert [r["feature_uid"] for r in stale.collect()] == ["a"]


def test_key_problems_flags_null_and_shared(spark):
    df = spark.createDataFrame(
        [("k1", "2024-01-01", "a_b", "c"), ("k1", "2024-01-01", "a", "b_c"), (None, "2024-01-02", None, "x"), ("k2", "2024-01-03", "p", "q")],
        "feature_uid string, transaction_date string, product_name string, destination_city string",
    )
    got = sorted(((r["feature_uid"] or ""), r["reason"]) for r in feature_tables.key_problems(df).collect())
    assert got == [("", "null_key"), ("k1", "shared_key"), ("k1", "shared_key")]
    assert [r["feature_uid"] for r in feature_tables.publishable(df).collect()] == ["k2"]


def test_one_hot_vocabulary_and_transform(spark):
    train = spark.createDataFrame([("b",), ("a",), ("Jet Fuel",), (None,)], "product_name string")
    vocab_df = encode.vocabulary_frame(train, ["product_name"])
    rows = sorted(vocab_df.collect(), key=lambda r: r["position"])
    assert [r["category"] for r in rows] == ["Jet Fuel", "a", "b"]
    assert rows[0]["encoded_name"] == "product_name_Jet_Fuel"
    vocab = encode.collect_vocabulary(vocab_df, ["product_name"])
    test = spark.createDataFrame([("Jet Fuel",), ("b",), ("zz",), (None,)], "product_name string")
    assert vocab == {"product_name": ["Jet Fuel", "a", "b"]}
    got = dict(encode.add_one_hot_vectors(test, vocab_df, ["product_name"]).select("product_name", "product_name_vector").collect())
    assert got == {"Jet Fuel": [1.0, 0.0, 0.0], "b": [0.0, 0.0, 1.0], "zz": [0.0, 0.0, 0.0], None: [0.0, 0.0, 0.0]}


def test_clean_names_and_collisions():
    assert encode.clean_names(["a b", "c\td", "e  f"]) == [("a b", "a_b"), ("c\td", "c\td"), ("e  f", "e__f")]
    with pytest.raises(encode.ColumnNameCollision):
        encode.clean_names(["a b", "a_b"])


def test_metrics_fixture_and_constant_label(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 37.0), (None, 1.0)], "y double, p double")
    m = evaluate.regression_metrics(df, label="y", prediction="p").first()
    assert m["n"] == 4 and m["mae"] == 2.5 and m["mse"] == 6.5
    assert abs(m["rmse"] - 2.549510) < 1e-6 and abs(m["r2"] - 0.948) < 1e-12
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    assert evaluate.regression_metrics(const, label="y", prediction="p").first()["r2"] == 1.0
    off = spark.createDataFrame([(5.0, 4.0)], "y double, p double")
    assert evaluate.regression_metrics(off, label="y", prediction="p").first()["r2"] == 0.0


RUN_SCHEMA = "run_id string, model_version bigint, model_name string, validation_mae double, validation_r2 double"


def _outcomes(spark, runs, enforce=True):
    df = spark.createDataFrame(runs, RUN_SCHEMA)
    return [(r["outcome"], r["champion_version"], r["challenger_version"])
            for r in evaluate.promotion_history(df, enforce_gate=enforce).orderBy("model_version").collect()]


@pytest.mark.parametrize(
    "candidate_r2,candidate_mae,outcome,champion,challenger",
    [(0.95, 4.0, "champion", 2, 1), (0.90, 4.0, "champion", 2, 1), (0.95, 5.0, "challenger", 1, 2), (0.89, 1.0, "rejected", 1, None)],
)
def test_selection_against_a_champion(spark, candidate_r2, candidate_mae, outcome, champion, challenger):
    runs = [("r1", 1, "m", 5.0, 0.95), ("r2", 2, "m", candidate_mae, candidate_r2)]
    assert _outcomes(spark, runs)[-1] == (outcome, champion, challenger)


def test_selection_without_champion_and_copies(spark):
    assert _outcomes(spark, [("r1", 1, "m", 4.0, 0.95)]) == [("champion", 1, None)]
    assert _outcomes(spark, [("r1", 1, "m", 4.0, 0.50)]) == [("rejected", None, None)]
    assert _outcomes(spark, [("r1", 1, "m", 4.0, 0.50)], enforce=False) == [("rejected", 1, None)]
    runs = [("r1", 1, "m", 5.0, 0.95), ("r1", 1, "m", 5.0, 0.95), ("r2", 2, "m", 6.0, 0.95), ("r3", 3, "m", 4.0, 0.91),
            ("r4", 4, "m", None, 0.99), ("r5", 5, "m", 4.5, 0.93)]
    assert _outcomes(spark, runs) == [
        ("champion", 1, None), ("challenger", 1, 2), ("champion", 3, 1), ("rejected", 3, 1), ("challenger", 3, 5)]
    aliases = dict(evaluate.current_aliases(spark.createDataFrame(runs, RUN_SCHEMA)).select("model_version", "alias").collect())
    assert aliases == {1: None, 2: None, 3: "champion", 4: None, 5: "challenger"}


def test_parse_landed_lines(spark):
    header = "transaction_id,transaction_date,product_name,destination_city,demand_quantity,unit_price_usd,available_inventory,ingestion_timestamp,source_system,operation_type,origin_terminal,remarks"
    lines = spark.createDataFrame(
        [
            ("f1.csv", 1, header),
            ("f1.csv", 2, 'LX-1,2024-01-02," Jet Fuel ","Oslo, Norway",1.5,2.25,7,2024-01-03 10:11:12,erp,INSERT,T1,"said ""hi"""'),
            ("f1.csv", 3, ""),
            ("f1.csv", 4, "LX-2,,Diesel,,,,,,,,,"),
        ],
        "file_name string, line_number bigint, line string",
    )
    rows = parse_landed_lines(lines).orderBy("line_number").collect()
    assert len(rows) == 2
    first = rows[0]
    assert first["product_name"] == " Jet Fuel " and first["destination_city"] == "Oslo, Norway"
    assert first["remarks"] == 'said "hi"' and first["available_inventory"] == 7 and first["line_number"] == 2
    assert str(first["ingestion_timestamp"]) == "2024-01-03 10:11:12"
    assert rows[1]["transaction_date"] is None and rows[1]["destination_city"] is None


def test_store_versions_and_failed_write(spark, store):
    a = spark.createDataFrame([(1,)], "x int")
    store.overwrite("t", a)
    store.overwrite("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    assert store.versions("t") == [1, 2]
    bad = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("x"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.overwrite("t", bad)
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    schema = a.schema
    assert store.create_if_absent("f", schema, {"primary_key": "x"}) is True
    assert store.create_if_absent("f", schema, {"primary_key": "y"}) is False
    assert dict(store.properties("f").collect()) == {"primary_key": "x"}


def test_vocabulary_of_any_size(spark):
    train = spark.range(210_000).select(F.concat(F.lit("city "), F.col("id")).alias("destination_city"))
    vocab = encode.vocabulary_frame(train, ["destination_city"])
    names = encode.encoded_column_names(["month", "destination_city"], vocab, ["destination_city"])
    assert names.count() == 210_001
    assert names.where("column_name = 'destination_city_city 7'").first().clean_name == "destination_city_city_7"
    one = encode.add_one_hot_vectors(train.limit(1), vocab, ["destination_city"]).first()["destination_city_vector"]
    assert len(one) == 210_000 and sum(one) == 1.0


def test_constant_labels_over_many_partitions(spark):
    rows = spark.range(6000).select((F.col("id") % 500).alias("g"), ((F.col("id") % 500) * 0.1 + 0.7).alias("y"), F.col("id").alias("i")).repartition(6)
    scored = rows.withColumn("p", F.when(F.col("g") % 2 == 0, F.col("y")).otherwise(F.col("y") + F.col("i")))
    got = evaluate.regression_metrics(scored, ["g"], "y", "p").collect()
    assert {(r.g % 2, r.r2) for r in got} == {(0, 1.0), (1, 0.0)}


def test_interrupted_creation_gets_its_properties(spark, store):
    schema = spark.range(0).schema
    store.overwrite("half", spark.range(0))
    store.create_if_absent("half", schema, {"primary_key": "id"})
    assert dict(store.properties("half").collect()) == {"primary_key": "id"}


def test_encoding_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(training, "ENCODED_ROWS", 10)
    spread = training._spread(spark.range(0, 400, 1, 1))
    assert spread.rdd.getNumPartitions() == 40 and spread.count() == 400
