"""Stages that turn raw documents into a training corpus, one operator each.

Every stage takes (spark, docs, folder) and returns a DataFrame.  All but the last return
the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm import decontamination, language, mixing, repeats, simhash
from daycast.llm.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null, empty and letterless texts."""
    reader = language.train_reader(docs)
    return language.identify(docs, reader).filter(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate group, and one row for each id.

    Documents without an id come after all others and are told apart by their texts.
    """
    unnamed = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND((1 << 62) - 1)
    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), unnamed).alias("id"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    groups = simhash.near_duplicates(rows.select(F.col("id").alias("doc_id"), "doc.text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    order = Window.partitionBy("id").orderBy(F.xxhash64("doc.text"))
    return rows.join(first, "id", "left_semi").withColumn("place", F.row_number().over(order)).filter("place = 1").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages known from earlier documents; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(length).select(docs.columns) if length else cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a telling share of a benchmark's words."""
    found = decontamination.contamination(docs, table(spark, folder, "benchmark")).filter("contaminated")
    return docs.join(found.select(F.col("doc_id").alias("_hit")), F.col("doc_id").eqNullSafe(F.col("_hit")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: one row for each pass over a document, with its `taken` words as text.

    Adds size, source_size, target, taken (words of this pass) and pass, from 1.  The one
    document at a source's budget ends with the words that still fit.
    """
    mixed = mixing.mix(docs, mixing.word_count(F.col("text"))).filter("taken > 0")
    passes = mixed.withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    now = F.least("size", F.col("taken") - (F.col("pass") - 1) * F.col("size"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words, 1, F.col("taken").cast("int")), " ")).otherwise(F.col("text"))
    return passes.withColumn("taken", now).withColumn("text", cut)
