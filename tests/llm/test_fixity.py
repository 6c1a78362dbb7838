from pyspark.sql import functions as F

from daycast.llm import fixity


def test_locates_every_difference(spark):
    # Made-up archive records; the replica is damaged on purpose.
    rows = [(f"f{i % 3}", i * 100, f"payload {i}", i) for i in range(300)]
    lost, flipped = {4, 150}, {0, 77, 299}
    copy = [(f, o, p + "?" if i in flipped else p, i) for f, o, p, i in rows if i not in lost] + [("f1", 99_999, "new", 0), ("g", 5, None, 0), (None, 1, "x", 0)]
    schema = "file string, offset long, payload string, node int"
    mine, other = (spark.createDataFrame(x, schema).repartition(4) for x in (rows + rows[:2], copy))
    got = {(r.file, r.offset): r.status for r in fixity.audit(mine, other, range_bytes=500).collect()}
    want = {(rows[i][0], rows[i][1]): "missing" for i in lost} | {(rows[i][0], rows[i][1]): "damaged" for i in flipped}
    assert got == want | {("f1", 99_999): "surplus", ("g", 5): "surplus"}
    assert fixity.audit(mine, mine).collect() == []
    assert fixity.audit(mine.limit(0), mine.limit(0)).collect() == []


def test_record_length_counts_bytes(spark):
    row = spark.createDataFrame([("http://a", "é"), (None, None)], "url string, html string").select(fixity.warc_record(F.col("url"), F.col("html")).alias("r")).collect()
    assert "Content-Length: 2\r\n\r\né\r\n\r\n" in row[0].r and row[1].r.endswith("Content-Length: 0\r\n\r\n\r\n\r\n")
