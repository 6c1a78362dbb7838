"""Runs of repeated words against a search of every period at every place."""

import hashlib
import random

import pyarrow as pa

from daycast.llm import periodic
from daycast.llm.words import words_of


def plain_runs(words, min_words=6, min_exponent=4):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(min_words, min_exponent * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random words over small alphabets, with stretches that repeat, some inside others."""
    draw = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a b " * 4, "x a b a b a b a b a y", "é\x85b \té\x85b é\x85b é\x85b"]
    for size in (30, 200, 900):
        for letters in ("ab", "abc", "abcdefghij"):
            words = [draw.choice(letters) for _ in range(size)]
            for _ in range(3):
                at, q, times = draw.randrange(size), draw.randrange(1, 2 + size // 12), draw.randrange(3, 9)
                words[at:at] = (words[at : at + q] or ["z"]) * times
            texts.append(" ".join(words))
    texts.append("again " * 5_000 + "and " * 3 + "once more " * 2_000)
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, Runs int")
    found = periodic.periodic_runs(docs)
    kept = {r.doc_id: r.collapsed for r in periodic.collapsed_texts(docs, found).collect()}
    got = {r.doc_id: [tuple(run) for run in r.runs] for r in found.collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        if "\x85" in (text or ""):
            words = text.replace("\t", " ").split(" ")
            words = [w for w in words if w]
        expected = plain_runs(words) if len(words) < 5_000 else [(0, 5_000, 1), (5_003, 4_000, 2)]
        assert got[i] == expected, text
        assert kept.get(i, " ".join(words)) == collapsed(words, expected)


def test_every_place_and_period_is_seen():
    for q in range(1, 40):
        for start in range(0, 45, 3):
            words = [f"w{i}" for i in range(start)] + [f"r{i % q}" for i in range(max(6, 4 * q))] + ["end"]
            fragments = list(periodic.fragments_of(words_of(pa.array([" ".join(words)]))))
            assert {f[1] for f in fragments} == {q}
            assert min(f[2] for f in fragments) == start and max(f[3] for f in fragments) == len(words) - 1


def test_report_of_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "so so so so so so"), (1, "so so so so so so"), (None, "one two"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted([tuple(r) for r in periodic.run_report(docs).collect()], key=str) == [
        (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("so")),
        (2, 0, None, None, None, None, sha(""), sha("")),
        (None, 0, None, None, None, None, sha(""), sha("one two")),
    ]
    assert periodic.run_report(docs.limit(0)).collect() == []
