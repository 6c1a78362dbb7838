"""Mixing sources to target weights, cut exactly at each source's word budget.

Every document gets a hash-random key.  Inside a source, documents are taken in key
order until their running word count reaches the source's budget; a budget above
the source's size takes whole passes first.  The running count is a distributed
prefix sum: keys are uniform, so equal key ranges split any source, however large,
into even buckets; bucket totals give each bucket its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import stored, table
from daycast.operators.split import global_rank

WEIGHTS = (3, 1, 2)
#: Words of the whole mix as a share of all words.
SHARE = 1.5
#: Passes over a source at most.
MAX_PASSES = 2.0
#: Documents per key range.
BUCKET_ROWS = 20_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: float = MAX_PASSES) -> DataFrame:
    """Add each source's target words to a table (source, source_size, documents).

    Sources in code-point order, null last, take the weights in turn.  A target stops
    at `max_passes` times its source; what is left over goes to the others by weight,
    again and again, until no target is above its limit.
    """
    ranked = global_rank(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank", None)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    known = stored(ranked.select("source", "source_size", "documents", weight.alias("_weight"), (F.col("source_size") * max_passes).alias("_limit")), "mix-sources")
    total = (known.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, -1
    while True:
        capped = F.col("_limit") < F.col("_weight") * per_weight
        held, free, now = known.agg(F.sum(F.when(capped, F.col("_limit"))), F.sum(F.when(~capped, F.col("_weight"))), F.count_if(capped)).first()
        if now == full or not free:
            break
        per_weight, full = (total - (held or 0.0)) / free, now
    return known.withColumn("target", F.least("_limit", F.col("_weight") * per_weight)).drop("_weight", "_limit")


def mix(docs: DataFrame, size: Column, seed: int = 0, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: float = MAX_PASSES) -> DataFrame:
    """Decide how many words of each document the mix takes.

    `docs` has doc_id and source; other columns are carried along, and those named
    like a result are replaced.  Adds size, source_size, target (of the source) and
    taken: whole passes over the document plus, for the last pass, its words up to the
    source's budget, so that a source's taken words add up to its target rounded.  Empty
    documents take 0.  Repeated rows count each.  Null sources form one source and null
    ids are ordinary ids.  The same rows and seed give the same mix.
    """
    results = ["size", "source_size", "target", "taken"]
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c not in results)).alias("_row"),
        F.col("doc_id").alias("_id"), F.col("source").cast("string").alias("source"), size.cast("long").alias("size"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(sizes, weights, share, max_passes).withColumnRenamed("source", "_source"), "mix-targets")
    key = F.xxhash64("_id", F.lit(seed))
    place = key.cast("double") / 2.0**64 + 0.5
    keyed = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumns(
        {"_key": key, "_bucket": F.floor(place * F.ceil(F.col("documents") / BUCKET_ROWS)).cast("int")}
    )
    totals = keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("_source"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("source", "_bucket").orderBy("_key", "_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = keyed.drop("_source").withColumn("_sum", F.sum("size").over(inside))
    placed = summed.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - (F.col("_offset") + F.col("_sum") - F.col("size"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return placed.select("_row.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document, with sources weighted 3, 1, 2 in turn."""
    docs = table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "mix-sizes")
    return mix(sized, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")
