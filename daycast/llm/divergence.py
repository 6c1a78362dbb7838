"""How the word use of document groups differs: groups are pairs of a class and a source.

Each class, such as a language, keeps the terms that enough of its documents hold.
Kept terms get numbers, and a bitset for each group and count marks the terms that
occur so often in the group.  Two groups' bitsets, combined by AND, say how many terms
have one count here and another there, which is all that a difference summed over the
vocabulary needs.  Terms that a group lacks have no bitset; their part follows from
what is left of the other group's bitsets.

All figures are whole numbers: shares are counted in billionths, and every division
rounds down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import picked, stored, table
from daycast.llm.words import slices, text_bytes

MIN_DOCUMENTS = 3
TOP_TERMS = 200

#: Bytes of text counted at once, and distinct (group, term) pairs that a task holds before it sends them on.
_TEXT_BYTES = 2 << 20
_HELD_TERMS = 1 << 20
_SENT_ROWS = 1 << 16
#: Terms in one block of bitsets.  Blocks are filled by hash to three quarters on average; the rest overflows into more.
BLOCK_TERMS = 1024
_WORDS = BLOCK_TERMS // 64

#: Each byte of a text in lower case (A-Z only) where it belongs to a term, else a space.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def _terms(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Terms of each text, lower-cased, and the number of the text that each belongs to."""
    data, offsets = text_bytes(column)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes().translate(_TERM_BYTES))]
    words = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(column), buffers[1], buffers[2]))
    texts, terms = pc.list_parent_indices(words), pc.list_flatten(words)
    real = pc.not_equal(terms, "")
    return texts.filter(real), terms.filter(real)


@dataclass
class _Tally:
    """Occurrences and documents of terms by group; `term` and `group` are positions in `terms` and a list of groups."""

    terms: pa.Array
    term: np.ndarray
    group: np.ndarray
    n: np.ndarray
    docs: np.ndarray


def _runs_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted keys starts."""
    return np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))


def _tally(batch: pa.RecordBatch, group: np.ndarray) -> _Tally:
    """Count the terms of a slice of texts; `group` has the group of each text."""
    texts, terms = _terms(batch.column("text"))
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    in_text = np.sort(texts.to_numpy().astype(np.int64) * size + coded.indices.to_numpy())
    first = _runs_of(in_text)
    n = np.diff(first, append=len(in_text))
    part = _Tally(coded.dictionary, in_text[first] % size, group[in_text[first] // size], n, np.ones(len(first), np.int64))
    return _merged([part])


def _merged(parts: list[_Tally]) -> _Tally:
    """One entry for each term and group, terms in order of appearance."""
    coded = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    start = np.cumsum([0] + [len(part.terms) for part in parts[:-1]])
    term = coded.indices.to_numpy()[np.concatenate([part.term + at for part, at in zip(parts, start)])].astype(np.int64)
    group, n, docs = (np.concatenate([getattr(part, name) for part in parts]) for name in ("group", "n", "docs"))
    key = term * (int(group.max(initial=0)) + 1) + group
    order = np.argsort(key, kind="stable")
    first = _runs_of(key[order])
    if not len(first):
        return _Tally(coded.dictionary, term, group, n, docs)
    return _Tally(coded.dictionary, term[order][first], group[order][first], np.add.reduceat(n[order], first), np.add.reduceat(docs[order], first))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, source, term, occurrences, documents), summed over as much of a task's input as memory allows."""
    groups: dict[tuple[str, str], int] = {}
    parts: list[_Tally] = []

    def sent() -> Iterator[pa.RecordBatch]:
        whole = _merged(parts)
        kinds, sources = (pa.array([group[i] for group in groups], pa.string()) for i in (0, 1))
        for at in range(0, len(whole.term), _SENT_ROWS):
            rows = slice(at, at + _SENT_ROWS)
            group, term = pa.array(whole.group[rows]), pa.array(whole.term[rows])
            columns = [kinds.take(group), sources.take(group), whole.terms.take(term).cast(pa.string())]
            columns += [pa.array(whole.n[rows]), pa.array(whole.docs[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "source", "term", "n", "docs"])

    for batch in slices(batches, "text", _TEXT_BYTES):
        pairs = zip(batch.column("kind").to_pylist(), batch.column("source").to_pylist())
        parts.append(_tally(batch, np.array([groups.setdefault(pair, len(groups)) for pair in pairs])))
        if sum(len(part.term) for part in parts) > _HELD_TERMS:
            parts = [_merged(parts)]
            if len(parts[0].term) > _HELD_TERMS // 2:
                yield from sent()
                groups, parts = {}, []
    if parts:
        yield from sent()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences of each kept term by source: kind, term, n and sources, an array of (source, n).

    `docs` has kind, source and text without nulls.  A term is kept if `min_documents` documents of its kind hold it.
    """
    schema = "kind string, source string, term string, n long, docs long"
    found = docs.select("kind", "source", "text").mapInArrow(_count_terms, schema)
    by_source = found.repartition("kind", "term").groupBy("kind", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("kind", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.where(F.col("docs") >= min_documents).drop("docs")


def share(n: str, total: str, terms: str) -> Column:
    """Share of a term, in billionths plus one, with one added to the count of every term."""
    return F.expr(f"1 + 1000000000 * cast({n} + 1 as decimal(20, 0)) div cast({total} + {terms} as decimal(20, 0))")


def difference(p: str, q: str) -> str:
    """SQL for the squared difference of two shares relative to the second, rounded down."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def count_bitmaps(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Bitsets of the terms that occur `n` times in a source: kind, block, source, n, bits (array of longs).

    Terms are dealt to blocks by hash and numbered within them.  `vocabulary` has the number of terms of each kind.
    """
    blocks = F.ceil(F.col("terms") / (BLOCK_TERMS * 3 // 4)).cast("long")
    dealt = counts.join(vocabulary, "kind").withColumn("bucket", F.pmod(F.xxhash64("term"), blocks))
    place = F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("term")) - 1
    numbered = dealt.withColumn("place", place).select(
        "kind", "bucket", F.expr(f"place div {BLOCK_TERMS}").alias("part"), (F.col("place") % BLOCK_TERMS).alias("place"), F.inline("sources")
    )
    bit = F.expr("shiftleft(1L, place % 64)")
    bits = [F.coalesce(F.bit_or(F.when(F.expr(f"place div 64 = {i}"), bit)), F.lit(0).cast("long")) for i in range(_WORDS)]
    return numbered.groupBy("kind", "bucket", "part", "source", "n").agg(F.array(*bits).alias("bits"))


def _joint_values(block: pa.Table) -> pa.Table:
    """Differences between all sources over the terms of one block that both have.

    For a pair of counts, a cell holds the terms with these counts.  Each term counts by how much its difference
    departs from that of a term which one source, or both, lack; those parts are added for all terms elsewhere.
    """
    block = block.sort_by("source").combine_chunks()
    bits = np.asarray(pc.list_flatten(block["bits"].combine_chunks())).view(np.uint64).reshape(len(block), _WORDS)
    p, zero = (block[name].to_numpy() for name in ("p", "p_zero"))
    names = block["source"].to_pylist()
    first = np.flatnonzero([i == 0 or names[i] != names[i - 1] for i in range(len(names))])
    sources = [names[i] for i in first]

    def f(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // b

    rows = []
    for i, start in enumerate(first):
        end = first[i + 1] if i + 1 < len(first) else len(names)
        cells = np.zeros((end - start, len(names)), np.int64)
        for w in range(_WORDS):
            cells += np.bitwise_count(bits[start:end, w, None] & bits[None, :, w])
        here, there = np.nonzero(cells)
        a, b, a0, b0 = p[start + here], p[there], zero[start + here], zero[there]
        worth = cells[here, there] * (f(a, b) - f(a0, b) - f(a, b0) + f(a0, b0))
        totals = np.zeros(len(names), np.int64)
        np.add.at(totals, there, worth)
        rows += [(sources[i], other, int(v)) for other, v in zip(sources, np.add.reduceat(totals, first)) if other != sources[i]]
    source, item, value = zip(*rows) if rows else ([], [], [])
    kind = [block["kind"][0].as_py()] * len(rows)
    text = pa.string()
    return pa.table({"kind": pa.array(kind, text), "source": pa.array(source, text), "item": pa.array(item, text), "value": pa.array(value, pa.int64())})


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("kind", "source").orderBy(F.col("value").desc(), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("kind", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(
    docs: DataFrame,
    kind: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Which sources of a kind differ most in word use, and which terms set each source apart.

    Terms are runs of letters A-Z, in lower case, and of all non-ASCII characters.  Returns kind, source, part, item,
    value and rank.  Part 'pair' compares a source with every other one of its kind.  Part 'term' lists up to
    `top_terms` terms that the source uses more than its kind does.  `value` is (p - q)^2 / q, where p is the source's
    share and q the other's, summed over all kept terms for a pair.  Equal values rank by item.

    Null kinds, sources and texts count as empty.  Repeated rows are documents of their own.  A source without terms
    is still compared; a kind without kept terms has value 0 for all pairs.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    named = picked(docs, kind=kind, source=source, text=text).na.fill("")
    counts = stored(term_counts(named, min_documents), "term-counts")
    by_source = counts.select("kind", "term", F.inline("sources"))
    of_kind = counts.groupBy("kind").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("kind_total"))
    totals = by_source.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    groups = (
        named.select("kind", "source").distinct().join(totals, ["kind", "source"], "left").join(of_kind, "kind", "left").na.fill(0)
    ).withColumn("p_zero", F.when(F.col("terms") > 0, share("0", "total", "terms")))
    groups = stored(groups, "source-totals")

    own = groups.select("kind", "source", "total", "terms", "kind_total")
    shares = counts.select("kind", "term", F.col("n").alias("kind_n"), F.inline("sources")).join(own, ["kind", "source"])
    compared = shares.withColumns({"p": share("n", "total", "terms"), "q": share("kind_n", "kind_total", "terms")})
    terms = compared.where("p > q").select("kind", "source", F.col("term").alias("item"), F.expr(difference("p", "q")).alias("value"))

    bitmaps = stored(count_bitmaps(counts, groups.select("kind", "terms").distinct()), "count-bitmaps")
    levels = bitmaps.join(groups.drop("kind_total"), ["kind", "source"]).withColumn("p", share("n", "total", "terms"))
    joint = levels.select("kind", "bucket", "part", "source", "bits", "p", "p_zero").groupBy("kind", "bucket", "part").applyInArrow(
        _joint_values, "kind string, source string, item string, value long"
    )
    size = F.aggregate("bits", F.lit(0).cast("long"), lambda total, word: total + F.bit_count(word))
    margins = levels.groupBy("kind", "source", "p", "p_zero").agg(F.sum(size).alias("size"))
    pairs = groups.select("kind", "source", "p_zero", "terms").join(
        groups.select("kind", F.col("source").alias("item"), F.col("p_zero").alias("q_zero")), "kind"
    ).where("source != item")
    both_lack = pairs.select("kind", "source", "item", F.expr(f"coalesce(terms * ({difference('p_zero', 'q_zero')}), 0)").alias("value"))
    others = groups.select("kind", F.col("source").alias("other"), F.col("p_zero").alias("other_zero"))
    one_has = margins.join(others, "kind").where("source != other")
    item_lacks = one_has.select(
        "kind", "source", F.col("other").alias("item"), F.expr(f"size * ({difference('p', 'other_zero')} - {difference('p_zero', 'other_zero')})").alias("value")
    )
    source_lacks = one_has.select(
        "kind", F.col("other").alias("source"), F.col("source").alias("item"), F.expr(f"size * ({difference('other_zero', 'p')} - {difference('other_zero', 'p_zero')})").alias("value")
    )
    parts = joint.unionByName(both_lack).unionByName(item_lacks).unionByName(source_lacks)
    pair_values = parts.groupBy("kind", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pair_values, "pair").unionByName(_ranked(terms, "term", top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in word use between the sources of each language."""
    return audit_sources(table(spark, folder, "documents")).withColumnRenamed("kind", "lang")
