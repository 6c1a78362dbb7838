"""Removing long passages that repeat across documents.

Windows of `WINDOW` words are the edges of a De Bruijn graph of the corpus, and a
document is a walk over them.  Consecutive windows with the same anchor form a path,
five windows on average.  An anchor whose occurrences all carry the same path does not
branch: that path is compacted, compared and removed as one edge.  Only where an anchor
branches are paths opened into single windows.  Paths and windows meet in
Spark joins, and the positions they carry lead back to the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.tables import stored, table
from daycast.llm.words import SpanHashes, anchored_runs, slices, words_of

WINDOW = 13
_GRAM = 5


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts, with a text hash that tells apart different texts of one id."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("print", F.xxhash64("text"))


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """Paths of every document: anchor, hash of all its words, first window and number of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            runs = anchored_runs(words, window, _GRAM)
            if len(runs.anchors):
                begin, last = runs.starts[runs.first[:-1]], runs.starts[runs.first[1:] - 1]
                rows = words.rows()[begin]
                path = SpanHashes(words.hashes)(begin, last + window)
                columns = [runs.anchors.view(np.int64), path.view(np.int64), (begin - words.first[rows]).astype(np.int32), runs.counts.astype(np.int32)]
                owner = pa.array(rows)
                yield pa.record_batch([batch.column("id").take(owner), batch.column("print").take(owner), *map(pa.array, columns)], ["id", "print", "anchor", "path", "start", "windows"])

    return _texts(docs).filter("id is not null").select("id", "print", "text").mapInArrow(run, "id long, print long, anchor long, path long, start int, windows int")


def _opened(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Single windows (id, print, start, hash) of the given paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            spans = batch.column("spans").flatten()
            owner = np.repeat(np.arange(batch.num_rows), batch.column("spans").value_lengths())
            begin, windows = np.asarray(spans.field("start")), np.asarray(spans.field("windows"))
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            start, row = np.repeat(begin, windows) + step, np.repeat(owner, windows)
            at = words.first[row] + start
            hashes = SpanHashes(words.hashes)(at, at + window)
            yield pa.record_batch([batch.column("id").take(pa.array(row)), batch.column("print").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))], ["id", "print", "start", "hash"])

    spans = paths.groupBy("id", "print").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    texts = _texts(docs).join(spans, ["id", "print"]).select("id", "print", "text", "spans")
    return texts.mapInArrow(run, "id long, print long, start int, hash long")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller id: id, print, start, windows."""
    paths = _paths(docs, window)
    anchors = paths.groupBy("anchor").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min("path").alias("low"), F.max("path").alias("high"))
    shared = stored(anchors.filter("first_id < last_id").select("anchor", "first_id", (F.col("low") != F.col("high")).alias("branches")), "shared-anchors")
    met = stored(paths.join(shared, "anchor").filter("branches or id > first_id").drop("anchor", "first_id"), "shared-paths")

    branching = met.filter("branches")
    firsts = branching.groupBy("path").agg(F.min("id").alias("path_id"))
    branching = stored(branching.join(firsts, "path").select("id", "print", "start", "windows", (F.col("id") > F.col("path_id")).alias("again")), "branching-paths")
    opened = stored(_opened(docs, branching.filter("not again"), window), "windows")
    known = opened.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    single = opened.join(known, "hash").filter("id > first_id").select("id", "print", "start", F.lit(1).alias("windows"))

    spans = ["id", "print", "start", "windows"]
    return met.filter("not branches").select(spans).union(branching.filter("again").select(spans)).union(single)


def _without(text: bytes, column: pa.Array, spans: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """A text without the words its windows cover, its number of words and of removed words."""
    words = words_of(column)
    n = len(words.starts)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, spans[0], 1)
    np.add.at(change, spans[0] + spans[1] + window - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    # A removed word takes the white space after it along.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    cuts = np.append(words.starts, len(text))[edges].tolist()
    kept = [text[a:b] for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(text)], strict=True)]
    return b"".join(kept), n, int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window of words that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space and compare exactly.  All windows
    are judged on the given texts, so the first document by id keeps its passage and
    every later one loses it, whole or in part.  Returns all columns and rows of
    `docs`, with `text` cut (white space between kept words stays), and n_words and n_removed,
    which replace columns of those names.  Null texts stay null with 0 words; a text
    of fewer words than a window, or with a null id, keeps all; copies within one document stay.
    """
    spans = repeated_spans(docs, window).groupBy("id", "print").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            counts = words_of(column).counts.astype(np.int64)
            removed, texts = np.zeros(batch.num_rows, np.int64), column
            marked = np.flatnonzero(np.asarray(batch.column("spans").is_valid()))
            if len(marked):
                texts = column.to_pylist()
                for i in marked:
                    own = batch.column("spans").slice(i, 1).flatten()
                    cut, counts[i], removed[i] = _without(texts[i].encode(), column.slice(i, 1), np.stack([np.asarray(own.field(0)), np.asarray(own.field(1))]).astype(np.int64), window)
                    texts[i] = cut.decode()
                texts = pa.array(texts, pa.string())
            yield pa.record_batch([batch.column("row"), texts, pa.array(counts), pa.array(removed)], ["row", "text", "n_words", "n_removed"])

    own = docs.select(F.struct(*(docs[c] for c in others)).alias("row"), F.col("text").cast("string"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("print"))
    marked = own.join(spans, ["id", "print"], "left").select("row", "text", "spans")
    row_type = marked.schema["row"].dataType.simpleString()
    cut = marked.mapInArrow(run, f"row {row_type}, text string, n_words long, n_removed long")
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages known from earlier documents are removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    line = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(line, F.lit("")).cast("binary"), 256).alias("kept_sha256"))
