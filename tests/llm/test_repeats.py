import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from daycast.llm.repeats import remove_repeats, repeated_passages


def brute_force(texts, width=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for j in range(width)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: rng.choice("ab") + rng.choice("éxyz") + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 60, 300)]
    found = {0: None, 1: "", 2: " \n ", 3: "too short", 4: "same " * 500, 5: "same " * 40, 6: "Same " * 40}
    for i in range(7, 90):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts += [word() for _ in range(rng.randrange(30))]
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 2)
            parts += p[cut:] if rng.random() < 0.5 else p
        found[i] = "".join(x + rng.choice([" ", "\n", " \t", "  "]) for x in parts)
    return found | {90: found[20], 91: found[20], 92: found[20] + " more", 93: " ".join(rng.choice("ab") for _ in range(400)), 94: " ".join(rng.choice("ab") for _ in range(400))}


def test_matches_brute_force(spark, texts):
    docs = spark.createDataFrame([(f"s{i}", i, t, 5) for i, t in texts.items()], "source string, doc_id long, text string, n_words int").repartition(5)
    got = remove_repeats(docs)
    assert got.columns == ["source", "doc_id", "text", "n_words", "n_removed"]
    rows = got.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows} == brute_force(texts)
    assert all(r.source == f"s{r.doc_id}" and (r.n_removed or r.text == texts[r.doc_id]) for r in rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (2, "x " + line), (None, line), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0, 0), (0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30), (2, 31, 30)]
    assert remove_repeats(docs.filter(F.lit(False))).collect() == []


def test_digest_of_kept_words_with_odd_last_words(spark, tmp_path):
    texts = {1: "one two \u0085", 2: "one two \u2028 ", 3: " one\ttwo\n", 4: None, 5: "\u0085", 6: "one \u00a0"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in repeated_passages(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        assert (r.n_words, r.kept_sha256) == (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())
