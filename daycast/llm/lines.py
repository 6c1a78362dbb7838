"""Removing lines that an earlier document already has.

Only line hashes travel.  They are range-partitioned and sorted by hash, document
and position, so one pass over each range sees every line's first document first.
What comes back is not text but, per document, a run-length compressed bitmap of
the lines to keep.  Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import identified, join_identified, stored, table

#: Shorter lines, such as bullets and closing brackets, repeat by chance and always stay.
MIN_CHARS = 10
#: A line that very many documents share is first thinned out in this many separate groups.
SLICES = 256

_WHITE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay.  Pure ASCII text takes the faster function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Line count of each document and (position, two hashes) of its lines of `min_chars` or more."""
    lines = docs.withColumn("line", F.explode(F.array(F.split(ascii_lower(F.col("text")), "\n"))))
    keys = F.transform("line", lambda line, i: F.struct(i.alias("position"), F.btrim(line, F.lit(_WHITE)).alias("key")))
    long_keys = F.filter(keys, lambda k: F.char_length(k["key"]) >= min_chars)
    hashes = F.transform(
        long_keys,
        lambda k: F.struct(k["position"].alias("position"), F.xxhash64(k["key"]).alias("hash"), F.hash(k["key"]).alias("check")),
    )
    return lines.select("doc_id", "text_hash", F.size("line").alias("n_lines"), hashes.alias("lines"))


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Of each distinct line, the rows of the smallest document id that holds it."""
    line = ["hash", "check"]
    # A line in a third of all documents leaves one document for each slice and input partition.
    slices = Window.partitionBy(*line, F.pmod(F.col("text_hash"), F.lit(SLICES))).orderBy(F.col("doc_id").asc_nulls_first())
    thinned = lines.withColumn("_rank", F.rank().over(slices)).where("_rank = 1").drop("_rank")
    stream = Window.partitionBy(*line).orderBy(F.col("doc_id").asc_nulls_first(), "position")
    first = F.first("doc_id").over(stream.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return thinned.repartitionByRange("hash").withColumn("_first", first).where(F.col("doc_id").eqNullSafe(F.col("_first")))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of each document stay when every repeated line stays in its first document only.

    Lines are compared without outer ASCII white space and with A-Z in lower case.  A line of `min_chars` or more
    characters that several documents hold stays, with all its repeats, in the one with the smallest id.

    Returns doc_id, text_hash (xxhash64 of the text), n_lines, n_dropped and keep_runs, one row per input row.
    keep_runs is the bitmap, compressed to its runs of ones: from line `start` up to, but not including, line `end`.

    A null text is one empty line.  A null id counts as the smallest.  Rows that share an id are one document: they
    never take lines from each other.  Other columns are ignored.  An empty table gives an empty result.
    """
    hashed = stored(_hashed_lines(identified(docs, doc_id, text), min_chars), "line-hashes")
    first = _first_occurrences(hashed.select("doc_id", "text_hash", F.inline("lines")))
    kept = first.groupBy("doc_id", "text_hash").agg(F.collect_list("position").alias("kept"))
    joined = join_identified(hashed, kept, "left").select(
        "doc_id",
        "text_hash",
        "n_lines",
        F.array_except("lines.position", F.coalesce("kept", F.array().cast("array<int>"))).alias("dropped"),
    )
    runs = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform("dropped", lambda i: i + 1)).alias("start"),
        F.concat("dropped", F.array("n_lines")).alias("end"),
    )
    return joined.select(
        "doc_id",
        "text_hash",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.filter(runs, lambda r: r["end"] > r["start"]).alias("keep_runs"),
    )


def kept_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply keep bitmaps to their documents: doc_id, n_lines, n_dropped and the kept text, one row per input row."""
    docs = identified(docs, doc_id, text)
    bitmaps = bitmaps.dropDuplicates(["doc_id", "text_hash"])
    split = F.when(F.col("n_dropped") > 0, F.split("text", "\n"))
    joined = join_identified(docs, bitmaps, "inner").withColumn("lines", F.explode(F.array(split)))
    kept = F.flatten(F.transform("keep_runs", lambda r: F.slice("lines", r["start"] + 1, r["end"] - r["start"])))
    return joined.select(
        "doc_id", "n_lines", "n_dropped", F.when(F.col("n_dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    docs = table(spark, folder, "documents")
    result = kept_lines(docs, stored(keep_bitmaps(docs), "keep-bitmaps"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
