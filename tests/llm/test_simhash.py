import numpy as np
import pytest
import xxhash

from daycast.llm import simhash
from daycast.llm.components import connected_components


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x1c", "\x00").split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_components(prints, distance=2):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_documents_match_brute_force(spark):
    base = "The quick brown fox jumps over the lazy dog while nine grey herons watch from the far bank " * 4
    texts = {
        0: base, 1: base.upper(), 2: base + "today", 3: "completely other words stand here in this line", 4: None, 5: "", 6: " \t\n",
        7: "one", 8: "ONE", 9: "one two", 10: "é è É", 11: base.replace("herons", "cranes"), 12: "a b c d e " * 3000, 20: base,
    }
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in texts.items()], "doc_id long, text string, fingerprint string, root int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) if t is None or t.strip() else 0 for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints)


@pytest.mark.parametrize("limit", [50_000, 20])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "NODE_LIMIT", limit)
    rng = np.random.default_rng(5)
    centre = [int(x) for x in rng.integers(0, 2**63, 12)]
    values = {0, 2**64 - 1, 2**63}
    for c in centre:
        for _ in range(25):
            x = c
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                x ^= 1 << int(bit)
            values.add(x)
    ids = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(x - (x >> 63 << 64),) for x in ids.values()], "simhash long")
    roots = {r.node % 2**64: r.root for r in connected_components(simhash.fingerprint_links(frame)).collect()}
    want = brute_components(ids)
    for i in ids:
        for j in ids:
            assert (want[i] == want[j]) == (roots.get(ids[i], ids[i]) == roots.get(ids[j], ids[j]) if i != j else True)


def test_components_of_chains_cycles_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)] + [(500, 501 + i) for i in range(50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)} | {i: 500 for i in range(500, 551)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
