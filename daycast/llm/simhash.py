"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its word
shingles.  Fingerprints within a few differing bits are linked, and documents
reachable over links form one component.

The join walks a binary trie of the distinct fingerprints.  It starts from pairs
of equal nodes, moves to pairs of children while it adds up their differing bits,
and drops a pair once it differs in too many.  Two fingerprints within `distance`
bits agree on at least one of `distance` + 1 bands of bits, so the trie is built
once per band with that band's bits on top: every branch below one top node is
independent work for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.components import connected_components
from daycast.llm.tables import shuffle_partitions, stored, table
from daycast.llm.words import LOWER, slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints below one trie node that a task walks at once; larger nodes are split.
NODE_LIMIT = 50_000
_SPLIT_BITS = 8


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half its shingles' hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, last, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096, None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, simhash) for every document; null and wordless texts give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint((x.as_buffer().to_pybytes() if x.is_valid else b""), shingle) for x in batch.column("text").cast(pa.large_binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, simhash long")


def close_pairs(values: np.ndarray, groups: np.ndarray, bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of values of one group that differ in at most `distance` of their lowest `bits` bits.

    Values must be distinct within a group and sorted by (group, value), and agree
    above those bits within a group.
    """
    edges = np.flatnonzero(np.diff(groups)) + 1
    low, high = np.append(0, edges), np.append(edges, len(groups))
    many = high - low > 1
    # A pair of trie nodes is two ranges of the sorted values and the bits they differ in so far.
    pairs = np.stack([low[many], high[many], low[many], high[many], np.zeros(many.sum(), np.int64)])
    for bit in range(bits - 1, -1, -1):
        if not pairs.shape[1]:
            break
        ones = np.append(0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        a, b, c, d, apart = pairs
        middle, other = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        children = [
            np.stack([a, middle, c, other, apart]),
            np.stack([middle, b, other, d, apart]),
            np.stack([a, middle, other, d, apart + 1]),
            np.stack([middle, b, c, other, apart + 1])[:, ~same],
        ]
        pairs = np.concatenate(children, axis=1)
        a, b, c, d, apart = pairs
        pairs = pairs[:, (apart <= distance) & (b > a) & (d > c) & ((a != c) | (b - a > 1))]
    return pairs[0], pairs[2]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest position reachable from each of n positions over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _trie_links(batches: Iterator[pa.RecordBatch], bits: int, distance: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the lowest one it reaches below its own top node.

    Rows (node, turned) come sorted; nodes that end in a later batch are carried over.
    """

    def links(node: np.ndarray, turned: np.ndarray, band: np.ndarray) -> pa.RecordBatch:
        a, b = close_pairs(turned, node, bits, distance)
        touched = np.unique(np.concatenate([a, b]))
        root = _roots(len(touched), np.searchsorted(touched, a), np.searchsorted(touched, b))
        moved = root != np.arange(len(root))
        back = lambda x: ((turned[x] >> band[x]) | (turned[x] << ((np.uint64(64) - band[x]) % np.uint64(64)))).view(np.int64)
        return pa.record_batch([pa.array(back(touched[moved])), pa.array(back(touched[root[moved]]))], ["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)]
    for batch in batches:
        new = [np.asarray(batch.column(0)), np.asarray(batch.column(1)).view(np.uint64), np.asarray(batch.column(2)).astype(np.uint64)]
        held = [np.concatenate(x) for x in zip(held, new, strict=True)]
        done = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if done:
            yield links(*(x[:done] for x in held))
            held = [x[done:] for x in held]
    if len(held[0]):
        yield links(*held)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct `simhash` values within `distance` bits of each other.

    The links span the same components as all close pairs would, with fewer rows
    than fingerprints in each band.
    """
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    width = min(b - a for a, b in zip(edges, edges[1:], strict=False))
    # `turned` is the fingerprint rotated left so that the band's bits are on top; turning right by `band` undoes it.
    turn = lambda n: F.shiftleft("simhash", n).bitwiseOR(F.shiftrightunsigned("simhash", 64 - n)) if n else F.col("simhash")
    bands = F.array(*(F.struct(F.lit(e).alias("band"), turn(e).alias("turned")) for e in edges[:-1]))
    rows = prints.select("simhash").distinct().select(F.explode(bands).alias("x")).select("x.*")
    below = 64 - width
    rows = rows.withColumn("node", F.xxhash64("band", F.shiftrightunsigned("turned", below)))
    rows = stored(rows, "trie")
    masks = [0, *(1 << i for i in range(_SPLIT_BITS)), *((1 << i) | (1 << j) for i in range(_SPLIT_BITS) for j in range(i))] if distance == 2 else [m for m in range(1 << _SPLIT_BITS) if m.bit_count() <= distance]
    for depth in range(below - _SPLIT_BITS, 0, -_SPLIT_BITS):
        full = stored(rows.groupBy("node").count().filter(F.col("count") > NODE_LIMIT).select("node", F.lit(True).alias("full")), "trie-full")
        if full.isEmpty():
            break
        # A full node's rows go to every pair of children that a close pair of rows may lie in.
        child = F.shiftrightunsigned("turned", depth).bitwiseAND((1 << _SPLIT_BITS) - 1)
        pairs = F.array(*(F.xxhash64("node", F.least(child, child.bitwiseXOR(m)), F.greatest(child, child.bitwiseXOR(m))) for m in masks))
        rows = stored(rows.join(full, "node", "left").select("band", "turned", F.explode(F.when(F.col("full"), pairs).otherwise(F.array("node"))).alias("node")), "trie")
    laid = rows.repartition(shuffle_partitions(rows.sparkSession), "node").select("node", "turned", "band", F.col("turned").bitwiseXOR(-(1 << 63)).alias("order"))
    return laid.sortWithinPartitions("node", "order").drop("order").mapInArrow(lambda x: _trie_links(x, below, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by few differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the lowest doc_id of the group, its own for a document without
    near copies.  Texts that are null or hold no word have fingerprint zero and form
    a group like any other.  Texts shorter than a shingle use their whole word
    sequence.  A null doc_id stays and never names a group unless all are null.
    Copies share one fingerprint and are never paired with each other.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    classes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = stored(connected_components(fingerprint_links(prints, distance)), "simhash-roots")
    classes = classes.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    classes = stored(classes, "simhash-classes")
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(lowest, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two differing bits at most."""
    return near_duplicates(table(spark, folder, "documents"))
