"""Word use of sources against plain whole-number arithmetic."""

import random
import re
from collections import Counter

from daycast.llm import divergence


def plain(rows, min_documents, top):
    counts, holders = {}, {}
    for kind, source, text in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts.setdefault(kind or "", {}).setdefault(source or "", Counter()).update(words)
        holders.setdefault(kind or "", Counter()).update(set(words))
    result = []
    for kind, sources in counts.items():
        kept = [t for t, n in holders[kind].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        value = lambda p, q: (p - q) ** 2 // q
        overall = shares(sum(sources.values(), Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for s, p in each.items():
            pairs = [(-sum(value(p[t], q[t]) for t in kept), o) for o, q in each.items() if o != s]
            terms = [(-value(p[t], overall[t]), t) for t in kept if sources[s][t] and p[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(kind, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(result)


def made_up_documents():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "kmnprst" for b in ("a", "E", "i", "ó", "u", "É", "ß", "aKi", "\x85")]
    rows = [("x", None, None), ("x", "s0", "only 1 2 3"), (None, "s1", "lone words"), (None, "s2", ""), ("", "s2", None)]
    for _ in range(150):
        source = draw.choice(["s0", "s0", "s1", "s2", "S0", None])
        start = draw.randrange(20)
        text = draw.choice([" ", ", ", "-", "\n"]).join(draw.choices(words[start:], k=draw.randrange(60)))
        rows.append((draw.choice(["x", "y"]), source, text))
    return rows + rows[-5:]


def audited(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "lang string, source string, text string, N int, kind int")
    return sorted(tuple(r) for r in divergence.audit_sources(docs, **settings).collect())


def test_matches_plain_arithmetic(spark):
    rows = made_up_documents()
    assert audited(spark, rows, top_terms=7) == plain(rows, 3, 7)


def test_more_terms_than_one_block_holds(spark):
    rows = [("x", f"s{i % 3}", " ".join("w" + "abcdefghij"[n % 10] * (n // 10 + 1) + "k" * (i % 2) for n in range(i, 700))) for i in range(9)]
    assert audited(spark, rows, min_documents=1, top_terms=5) == plain(rows, 1, 5)


def test_no_kept_terms_and_no_rows(spark):
    assert audited(spark, [("x", "a", "one"), ("x", "b", "two")]) == [("x", "a", "pair", "b", 0, 1), ("x", "b", "pair", "a", 0, 1)]
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(docs).collect() == []
