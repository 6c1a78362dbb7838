import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from daycast.llm import hidden_markov as hmm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def corpus(rng, n):
    kinds = [["the", "tion", "ing", "an"], ["sch", "ung", "ü", "ei"], ["ca", "ción", "os", "la"]]
    return [" ".join("".join(rng.choices(kinds[i % 3], k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 150))) for i in range(n)]


@pytest.mark.parametrize("frequent", [1 << 16, 20])
def test_scores_against_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(hmm, "FREQUENT", frequent)
    rng = random.Random(4)
    known, new = corpus(rng, 300), corpus(rng, 60) + [None, "", " \n", "Unseen " * 5000, "The THE the"]
    train = spark.createDataFrame([(i, t) for i, t in enumerate([*known, None])], "doc_id long, text string").repartition(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*new, new[0]])], "doc_id long, text string, word string").repartition(3)
    chain = hmm.train_chain(train, first_texts=100)
    got = {r.doc_id: r for r in hmm.score_texts(docs, hmm.word_counts(train), chain).collect()}
    c = Counter(x for t in [*known, None] for x in tokens(t))
    total = sum(c.values())
    for i, t in enumerate(new):
        w = tokens(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(c[x] > 0 for x in w), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((c[x] + 0.5) / (total + 0.5 * (len(c) + 1))) for x in w))
        assert got[i].score < 0
    assert got[len(new)].score == pytest.approx(got[0].score)
    assert sum(got[i].score for i in range(60)) > sum(got[i].base_score for i in range(60)) * 0.95


def test_forward_recursion_sums_over_all_paths():
    chain = hmm.ClassChain()
    classes = np.array([5, 9, 0, 7, 0])
    got = 10 ** chain.log10_likelihood(classes, np.array([0, 3, 5]))
    for have, text in zip(got, ([5, 9, 0], [7, 0]), strict=True):
        want = 0.0
        for path in np.ndindex(*[hmm.STATES] * len(text)):
            p = chain.start[path[0]] * chain.emit[path[0], text[0]]
            for a, b, x in zip(path, path[1:], text[1:], strict=False):
                p *= chain.move[a, b] * chain.emit[b, x]
            want += p
        assert have == pytest.approx(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    chain, counts = hmm.train_chain(none), hmm.word_counts(none)
    assert hmm.score_texts(none, counts, chain).collect() == []
    assert hmm.score_texts(spark.createDataFrame([(1, "a b")], none.schema), counts, chain).first().n_known == 0
