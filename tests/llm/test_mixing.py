import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daycast.llm import mixing


def expected_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        each = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * each > 2 * sizes[s]}
        if not above:
            return target | {s: weight[s] * each for s in free}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2.0 * sizes[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("bucket", [20_000, 7])
def test_budgets_are_met_exactly(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket)
    sources = ["b", "a", None, "é", "Z", "hot", "hot", "hot"]
    rows = [(i, sources[i % 8], " ".join(["w"] * (i * 7 % 23)) + "\n", i) for i in range(400)]
    rows += [(400, "a", None, 1), (401, "tiny", "x", 1), (402, "empty", " ", 1), (3, "é", "same id twice", 2), (3, "é", "same id twice", 2), (None, "b", "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, taken int")
    run = lambda: sorted(mixing.mix(docs, mixing.word_count(F.col("text"))).select("doc_id", "source", "text", "size", "source_size", "target", "taken").collect(), key=str)
    got = run()
    assert got == run() and len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = expected_targets(dict(sizes))
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert dict(taken) == {s: round(t) for s, t in want.items()}


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string"), F.lit(1)).collect() == []
