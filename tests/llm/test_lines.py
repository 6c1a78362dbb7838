"""Repeated lines against a plain loop over small documents."""

import re

from daycast.llm import lines

SHARED = "Subscribe to our newsletter"
DOCS = [
    (3, f"{SHARED}\nthird text only here\n{SHARED}"),
    (1, f"  {SHARED.upper()}\t\nshort\nfirst text only here"),
    (2, f"{SHARED}\nshort\n\n{SHARED}\nend of the second text\n"),
    (4, None),
    (5, ""),
    (6, "\n\n"),
    (7, "ÉCOLE DE LA VILLE\nécole de la ville"),
    (8, "École de la ville\n\x85padded by a next-line mark\x85"),
    (9, "\x85padded by a next-line mark\x85\r\n" + "x" * 9 + "\n" + "x" * 10),
    (10, "x" * 9 + "\n" + "x" * 10),
    (10, "x" * 9 + "\n" + "x" * 10),
    (10, "another text under the same id\n" + "x" * 10),
    (None, "end of the second text"),
    (11, "\n".join([f"a very long text, line {i % 900}" for i in range(20_000)])),
    (12, "\n".join([f"a very long text, line {i}" for i in range(0, 2_000, 2)])),
]


def plain(docs, min_chars=10):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    order = lambda i: (i is not None, i)
    first = {}
    for i, text in sorted(docs, key=lambda d: order(d[0])):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    result = []
    for i, text in docs:
        every = (text or "").split("\n")
        kept = [line for line in every if len(key(line)) < min_chars or first[key(line)] == i]
        result.append((i, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def test_kept_lines_match_a_plain_loop(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in DOCS], "doc_id long, text string, N_Lines int, _first string")
    got = lines.kept_lines(docs, lines.keep_bitmaps(docs)).collect()
    assert sorted([tuple(r) for r in got], key=str) == plain(DOCS)


def test_bitmap_lists_runs_of_kept_lines(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string")
    runs = {r.doc_id: [tuple(x) for x in r.keep_runs] for r in lines.keep_bitmaps(docs).collect()}
    assert runs == {1: [(0, 3)], 2: [(1, 3), (4, 6)], 3: [(1, 2)]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.kept_lines(docs, lines.keep_bitmaps(docs)).collect() == []


def test_ranges_are_read_without_another_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, 0)], "doc_id long, text_hash long, hash long, check int, position int")
    plan = lines._first_occurrences(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame(DOCS[:3], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    result = lines.repeated_lines(spark, str(tmp_path))
    assert result.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert {(r.doc_id, r.n_lines, r.n_dropped) for r in result.collect()} == {(1, 3, 0), (2, 6, 2), (3, 3, 2)}
