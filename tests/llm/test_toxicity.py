import math
import random

import numpy as np
import pyarrow as pa

from daycast.llm import toxicity


def test_held_out_labels_and_sentences(spark):
    # Made-up text with made-up insults; a toxic document has one or two such sentences.
    rng = random.Random(2)
    rows = []
    for i in range(700):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 9))) for _ in range(rng.randrange(1, 12))]
        bad = rng.randrange(len(sentences)) if i % 4 == 0 else None
        if bad is not None:
            sentences[bad] += " " + rng.choice(["Grunzel", "flarn", "SNOOT"])
        rows.append((i, ". ".join(sentences), int(bad is not None), bad))
    extra = [(700, None, 1, None), (701, "", 0, None), (702, "?!", None, None), (703, "w1 flarn " * 9000, None, None), (None, "w1", None, None)]
    docs = spark.createDataFrame([r[:3] + (0.5,) for r in rows + extra], "doc_id long, text string, toxic int, score double").repartition(3)
    model = toxicity.fit_sentences(docs, docs.filter("doc_id < 500"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == 705
    assert sum((got[i].score >= 0.5) == bool(y) for i, _, y, _ in rows[500:]) >= 196
    assert sum(got[i].offending == ([] if bad is None else [bad]) for i, _, _, bad in rows[500:]) >= 190
    assert got[700].score == got[701].score == got[702].score == 0 and got[703].score > 0.9


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string").selectExpr("*", "cast(null as int) as toxic")
    model = toxicity.fit_sentences(docs, docs)
    assert toxicity.score_toxicity(docs, model).first().score < 0.5
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_document_scores_match_a_plain_noisy_or(spark):
    model = toxicity.SentenceModel()
    model.fit(pa.array(["bad word here. fine day", "fine day", "bad word", "fine words all day", *["bad day", "fine"] * 3]), np.array([1, 0, 1, 0, *[1, 0] * 3]).astype(float))
    single = ["bad word here", "fine day", "so bad"]
    docs = spark.createDataFrame([*enumerate(single), (3, ". ".join(single)), (3, ". ".join(single))], "doc_id long, text string")
    got = sorted((r.doc_id, r.score) for r in toxicity.score_toxicity(docs, model).collect())
    whole = 1 - math.prod(1 - score for _, score in got[:3])
    assert len(got) == 5 and all(abs(score - whole) < 1e-6 for _, score in got[3:])


def test_large_texts_stay_out_of_a_small_sample(spark):
    docs = spark.createDataFrame([(i, "flarn " * 50 if i % 2 else "fine " * 50, i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    assert not toxicity.fit_sentences(docs, docs, sample_bytes=100).weights.any()
    assert toxicity.fit_sentences(docs, docs, sample_bytes=3000).weights.any()
