"""Reading text tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.session import new_work_dir

#: Spark setting that removes a query's shuffle files as soon as the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def picked(df: DataFrame, **names: str) -> DataFrame:
    """Only the given columns (new name = old name), matched by exact case.

    Other columns may have any name, even one that differs from these only in case.
    """
    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"_{df.columns.index(old)}").alias(new) for new, old in names.items()])


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, text (null: empty) and text_hash, a digest that tells apart texts that share an id."""
    named = picked(docs, doc_id=doc_id, text=text).withColumn("text", F.coalesce("text", F.lit("")))
    return named.withColumn("text_hash", F.xxhash64("text"))


def join_identified(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join by doc_id and text_hash, which the result has once; a null id equals a null id."""
    right = right.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return left.join(right, same, how).drop("_id", "_hash")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one task and not the whole
    history, and it gives the next join the table's true size.  Shuffle files of
    the write are removed when it ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    path = new_work_dir(spark, label)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: Column, modulus: int) -> Column:
    """Number of a row's fold: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(column.cast("string").cast("binary")) % modulus


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
