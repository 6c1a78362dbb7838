"""Finding stretches of text that repeat themselves: a few words, over and over.

A run is a stretch of words in which each word equals the one `period` words before
it, for at least `min_exponent` periods (3 or more).  Periods are searched by octaves, from S up
to 2S.  For each octave a document is laid out in overlapping tiles, one for every S
words, so every run of that octave covers the middle of some tile.  Each tile is
solved by itself: Z-functions from its middle, forwards and backwards, tell how far
each period holds.  Tiles yield fragments of runs, which are then brought together by
document and period and stitched.

Tiles are made and solved where a document is read, because the tiles of all octaves
together are many times its size; only fragments travel.  Work grows with the length
of a text times its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.llm.tables import identified, join_identified, stored
from daycast.llm.words import SpanHashes, Words, joined, slices, words_of

MIN_WORDS = 6
MIN_EXPONENT = 4
#: Neighbouring tiles of one run that are solved as one; bounds the size of a tile.
_JOINED_TILES = 64

_FRAGMENT_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("period", "start", "end")]))
_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def z_function(tile: np.ndarray) -> np.ndarray:
    """For each position, how many values from there on equal those from the start on."""
    values = tile.tolist()
    n = len(values)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return np.array(z, np.int64)


def _smallest_periods(forward: np.ndarray, lags: np.ndarray, sure: int) -> np.ndarray:
    """Those lags for which the first `sure` periods after the middle do not repeat with a shorter period."""
    reach = np.arange(len(forward)) + forward
    reach[0] = 0
    longest = np.maximum.accumulate(reach)
    return lags[longest[lags - 1] < sure * lags]


def tile_fragments(words: np.ndarray, middle: int, last: int, scale: int, min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """Fragments (period, start, end) of runs with periods from `scale` to twice that around one tile's middle.

    The tile reaches back to the middle of the one before, and forward beyond the end of any run that goes on after
    `last` for less than `min_exponent` periods.
    """
    sure = min_exponent - 1
    lo, hi = max(0, middle - scale), min(len(words), last + (2 * sure + 1) * scale)
    forward = z_function(words[middle:hi])
    lags = np.arange(scale, min(2 * scale, len(forward)))
    lags = _smallest_periods(forward, lags[forward[lags] >= (sure - 1) * lags], sure)
    fragments = []
    for q in lags.tolist():
        before, shifted = words[lo:middle][::-1], words[lo + q : middle + q][::-1]
        differ = np.flatnonzero(before != shifted)
        back = int(differ[0]) if len(differ) else middle - lo
        fragments.append((q, middle - back, middle + q + int(forward[q])))
    return fragments


def _busy_tiles(words: Words, spans: SpanHashes, covered: np.ndarray, scale: int, min_exponent: int) -> Iterator[tuple[int, int]]:
    """Tiles after whose middle some period of the octave holds for `min_exponent` periods less one.

    Any run has such a place within its first period.  Hashes of words, then of whole periods, are compared for all
    tiles and texts of the slice at once.  That leaves out almost every tile.  Neighbours with the same period lie in
    one run and become one tile, given by its first and last middle.  `covered` tells how far a run with a smaller
    period reaches from each word; its multiples are no periods of their own.
    """
    sure = min_exponent - 1
    room = words.room()
    sizes = np.repeat(words.counts, words.counts)
    middles = np.flatnonzero(((sizes - room) % scale == 0) & (room >= sure * scale) & (sizes >= min_exponent * scale))
    shifted = np.minimum(middles[:, None] + np.arange(scale, 2 * scale), len(words.hashes) - 1)
    tile, lag = np.nonzero(words.hashes[shifted] == words.hashes[middles][:, None])
    first, lag = middles[tile], lag + scale
    fits = (room[first] >= sure * lag) & (first + sure * lag > covered[first])
    first, lag = first[fits], lag[fits]
    same = spans(first, first + (sure - 1) * lag) == spans(first + lag, first + sure * lag)
    first, lag = first[same], lag[same]
    smallest = np.flatnonzero(np.diff(first, prepend=-1))
    first, lag = first[smallest], lag[smallest]
    joins = (np.diff(first, prepend=-1) == scale) & (np.diff(lag, prepend=0) == 0) & (sizes[first] - room[first] > 0)
    stretch = np.flatnonzero(~joins)
    for start, end in zip(stretch.tolist(), np.append(stretch[1:], len(first)).tolist()):
        for at in range(start, end, _JOINED_TILES):
            yield int(first[at]), int(first[min(at + _JOINED_TILES, end) - 1])


def fragments_of(words: Words, min_exponent: int = MIN_EXPONENT) -> Iterator[tuple[int, int, int, int]]:
    """Fragments (text, period, start, end) of the runs in a slice of texts, tile by tile for each octave."""
    rows = words.rows()
    longest = int(words.counts.max()) if len(words.counts) else 0
    spans = SpanHashes(words.hashes)
    covered = np.zeros(len(words.hashes), np.int64)
    scale = 1
    while min_exponent * scale <= longest:
        found = []
        for middle, last in _busy_tiles(words, spans, covered, scale, min_exponent):
            row = int(rows[middle])
            first, after = int(words.first[row]), int(words.first[row + 1])
            for q, start, end in tile_fragments(words.hashes[first:after], middle - first, last - first, scale, min_exponent):
                yield row, q, start, end
                found.append((first + start, first + end))
        for start, end in found:
            np.maximum(covered[start:end], end, out=covered[start:end])
        scale *= 2


_FRAGMENTS = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _search(min_exponent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, q, start, end in fragments_of(words, min_exponent):
                found[row].append({"period": q, "start": start, "end": end})
            digests = [
                hashlib.sha256(joined(words.data, words.starts[a:b], words.ends[a:b])).hexdigest()
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())
            ]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(digests, pa.string()), pa.array(found, _FRAGMENTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "plain_sha256", "fragments"])

    return search


def _stitched(fragments: DataFrame, min_words: int, min_exponent: int) -> DataFrame:
    """Whole runs from fragments (doc_id, text_hash, period, start, end): those of one period that overlap are one run."""
    stretch = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "end")
    reached = F.max("end").over(stretch.rowsBetween(Window.unboundedPreceding, -1))
    # Two stretches of one period that share at least that many words are one stretch.
    apart = F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True)).cast("int")
    parts = fragments.withColumn("_apart", apart).withColumn("_part", F.sum("_apart").over(stretch.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("doc_id", "text_hash", "period", "_part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    long_enough = whole.where(length >= F.greatest(F.lit(min_words), min_exponent * F.col("period")))
    return long_enough.select("doc_id", "text_hash", F.struct("start", length.alias("length"), "period").alias("run"))


def periodic_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """All longest stretches of each text that repeat with a period, at least `min_exponent` times and `min_words` long.

    Words are runs of anything but ASCII white space, numbered from 0 and compared exactly.  `period` is the smallest
    with which the stretch repeats.

    Returns doc_id, text_hash (xxhash64 of the text), plain_sha256 (of all words joined by one space) and runs, an
    array of (start, length, period) in this order.  There is one row per input row, but rows with the same id and
    text give one.  A null text has no words.  A null id is an id like any other.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    named = identified(docs, doc_id, text)
    schema = named.drop("text").schema.add("plain_sha256", "string").add("fragments", _FRAGMENT_TYPE)
    searched = stored(named.mapInArrow(_search(min_exponent), schema), "run-fragments")
    whole = _stitched(searched.select("doc_id", "text_hash", F.inline("fragments")).distinct(), min_words, min_exponent)
    runs = whole.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("run")).alias("runs"))
    every = searched.select("doc_id", "text_hash", "plain_sha256").distinct()
    return join_identified(every, runs, "left").withColumn("runs", F.coalesce("runs", F.array().cast(f"array<{_RUN}>")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that only repeat a run's first period."""
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        texts = []
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            first, last = int(words.first[i]), int(words.first[i + 1])
            change = np.zeros(last - first + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            keep = first + np.flatnonzero(np.cumsum(change)[:-1] == 0)
            texts.append(joined(words.data, words.starts[keep], words.ends[keep]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(texts, pa.string())], ["doc_id", "text_hash", "collapsed"])


def collapsed_texts(docs: DataFrame, runs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text that has runs, with only the first period of every run left: doc_id, text_hash, collapsed.

    A word stays unless some run contains it after that run's first period.  Kept words are joined by one space.
    """
    repeating = runs.where(F.size("runs") > 0).select("doc_id", "text_hash", "runs")
    chosen = join_identified(identified(docs, doc_id, text), repeating, "inner")
    return chosen.mapInArrow(_collapse, chosen.drop("text", "runs").schema.add("collapsed", "string"))


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs of each text, its longest run, and digests of all runs and of the collapsed text.

    Among runs of greatest length the one that starts first counts, then the one with the shortest period.  A text
    without runs has nulls for the longest one.  Rows with the same id and text give one row.
    """
    found = stored(periodic_runs(docs, doc_id, text), "periodic-runs")
    collapsed = collapsed_texts(docs, found, doc_id, text).select("doc_id", "text_hash", F.sha2("collapsed", 256).alias("collapsed_sha256"))
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    report = join_identified(found.withColumn("top", F.array_min(order)), collapsed.distinct(), "left")
    length, period = -F.col("top.l"), F.col("top.p")
    return report.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.s").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * -top.l div top.p").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.coalesce("collapsed_sha256", "plain_sha256").alias("collapsed_sha256"),
    )
