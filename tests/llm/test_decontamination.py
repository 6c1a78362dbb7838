import random
import re

from daycast.llm.decontamination import contamination


def brute_force(texts, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    widths = {len(x) for x in windows}
    out = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for n in widths:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= {str(x) for x in own if x is not None}
        out[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["Ab", "é", "x1", "Über", "q"]) + str(rng.randrange(60))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 12, 13, 14, 30, 60])))) for i in range(30)]
    items += [(30, None), (31, "..."), (None, items[8][1]), (100, items[9][1].upper()), (9, items[9][1]), (40, "go " * 20)]
    texts = {0: None, 1: "", 2: "?!", 3: "go " * 50, 4: "go " * 12}
    for i in range(5, 80):
        parts = [word() for _ in range(rng.randrange(200))]
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = w[rng.randrange(3) :]
        texts[i] = rng.choice([" ", "-", ", "]).join(parts)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, n_hit int, row string").repartition(4)
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()}
    assert got == brute_force(texts, items)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, none).collect()) == [(0, 1, 0, False), (1, 2, 0, False), (1, 2, 0, False)]
    assert contamination(docs.limit(0), none).collect() == []
