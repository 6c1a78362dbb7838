"""Benchmark decontamination by winnowed word fingerprints.

Documents and benchmark items are cut into windows of `WINDOW` words.  Each window
keeps its lowest short-run hash as its fingerprint, so two texts that share a window
share a fingerprint, and neighbouring windows mostly have the same one.  Documents
meet items on fingerprints first; only there are the windows themselves compared,
which extends each hit to the whole shared span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import stored, table
from daycast.llm.words import ALPHANUMERIC, anchored_runs, slices, words_of

WINDOW = 13
_GRAM = 5
#: A document is contaminated if at least one of this many of its words is hit.
HIT_SHARE = 20


def _gram(width: int) -> int:
    return max(1, min(_GRAM, width // 2))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct (width, hash, anchor, item_id) of the items' windows; short items are one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for i in range(batch.num_rows):
                words = words_of(batch.column("text").slice(i, 1), ALPHANUMERIC, fold=True)
                if width := min(window, len(words.starts)):
                    runs = anchored_runs(words, width, _gram(width))
                    n = len(runs.hashes)
                    ids = pa.array([batch.column("item_id")[i].as_py()] * n, pa.string())
                    yield pa.record_batch([pa.array(np.full(n, width, np.int32)), pa.array(runs.hashes.view(np.int64)), pa.array(np.repeat(runs.anchors, runs.counts).view(np.int64)), ids], ["width", "hash", "anchor", "item_id"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "width int, hash long, anchor long, item_id string").distinct()


def _document_runs(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Runs of windows of every document, and one row without anchor that carries its word count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC, fold=True)
            rows, n = words.rows(), batch.num_rows
            empty = pa.nulls(n, pa.int64())
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.nulls(n, pa.int32()), empty, empty, pa.nulls(n, pa.list_(pa.int64()))], names)
            for width in widths:
                runs = anchored_runs(words, width, _gram(width))
                if len(runs.anchors):
                    at = runs.starts[runs.first[:-1]]
                    owner = pa.array(rows[at])
                    hashes = pa.ListArray.from_arrays(pa.array(runs.first.astype(np.int32)), pa.array(runs.hashes.view(np.int64)))
                    yield pa.record_batch([batch.column("row").take(owner), batch.column("doc_id").take(owner), pa.nulls(len(at), pa.int64()), pa.array(np.full(len(at), width, np.int32)), pa.array(runs.anchors.view(np.int64)), pa.array(at - words.first[rows[at]]), hashes], names)

    names = ["row", "doc_id", "n_words", "width", "anchor", "start", "hashes"]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "row long, doc_id long, n_words long, width int, anchor long, start long, hashes array<long>")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the words of each document that lie inside a window of a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z as a-z.
    A window is `window` consecutive item words, or the whole of a shorter item.
    Returns one row per document row: doc_id, n_words, n_hit, item_ids (sorted as
    strings) and contaminated (some word is hit, and at least one in twenty).  Null and
    wordless texts have no words and match nothing; a null item id matches but is not
    listed.  Repeated rows, repeated ids and extra columns do no harm.
    """
    windows = stored(_item_windows(items, window), "benchmark-windows")
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    anchors = windows.select("width", "anchor").distinct().withColumn("known", F.lit(True))
    met = _document_runs(docs, widths).join(anchors, ["width", "anchor"], "left").filter("anchor is null or known")
    opened = met.select("row", "doc_id", "n_words", "width", "start", F.posexplode_outer("hashes").alias("step", "hash"))
    items_by_window = windows.select("width", "hash", "item_id", F.lit(True).alias("hit"))
    hits = opened.join(items_by_window, ["width", "hash"], "left").filter("hash is null or hit")
    hits = hits.withColumns({"begin": F.col("start") + F.col("step"), "end": F.col("start") + F.col("step") + F.col("width")})
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    per_document = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "covered"))), F.lit(0)).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    return per_document.drop("row").withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: hit words, matching items and a verdict."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
