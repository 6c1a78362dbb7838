"""Chronological splits with exact counts and no single-partition ranking.

Rows are ranked by (date, key).  A plain ``row_number()`` over an unpartitioned
window would move every row into one task.  Instead :func:`global_rank`

1. range-partitions and sorts the rows by the ranking columns, so even a date
   holding a large share of the rows is spread over several partitions;
2. checkpoints that sorted layout to the shared checkpoint folder, which
   fixes partition contents and order and cuts the lineage;
3. counts rows per partition (one row per partition), turns the counts into
   running offsets, and broadcasts that table, whose size is bounded by the
   number of partitions;
4. ranks each row as its partition's offset plus its position inside the
   partition.

The result equals a global ``row_number()`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import shared_dir

SPLIT_ORDER = ("transaction_date", "feature_uid")
TRAIN_FRACTION = Fraction(4, 5)


def global_rank(
    df: DataFrame,
    order: Sequence[str] = SPLIT_ORDER,
    rank_col: str = "rank",
    total_col: str | None = "_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank by ``order`` (ascending, nulls first) and the row total.

    ``order`` should be a total order (the last column a unique key) for the
    ranks to be reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    laid_out = df.repartitionByRange(max(1, partitions), *sort_cols).sortWithinPartitions(*sort_cols)
    frozen = laid_out.checkpoint(eager=True)
    indexed = frozen.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(everything).alias("_n"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ranked = indexed.join(F.broadcast(offsets), "_pid").withColumn(rank_col, (F.col("_offset") + position + 1).cast("long"))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_n").cast("long"))
    return ranked.drop("_pid", "_mid", "_offset", "_n")


def cut(n: Column, fraction: Fraction | float = TRAIN_FRACTION) -> Column:
    """floor(n * fraction) in exact integer arithmetic."""
    f = Fraction(fraction).limit_denominator(10**9) if not isinstance(fraction, Fraction) else fraction
    return F.floor((n.cast("long") * F.lit(f.numerator)) / F.lit(f.denominator)).cast("long")


def chronological_split(
    df: DataFrame,
    order: Sequence[str] = SPLIT_ORDER,
    fraction: Fraction | float = TRAIN_FRACTION,
    split_col: str = "split",
) -> DataFrame:
    """Ranks 1..floor(fraction * n) are 'train', the rest 'test'."""
    ranked = global_rank(df, order)
    t = cut(F.col("_total"), fraction)
    return ranked.withColumn(split_col, F.when(F.col("rank") <= t, "train").otherwise("test")).drop("rank", "_total")


def train_validation_test_split(
    df: DataFrame,
    order: Sequence[str] = SPLIT_ORDER,
    fraction: Fraction | float = TRAIN_FRACTION,
    split_col: str = "split",
) -> DataFrame:
    """The fractional cut applied twice: 64 / 16 / 20 percent for 0.8.

    With t = floor(0.8 n): ranks 1..floor(0.8 t) 'train', up to t
    'validation', the rest 'test'.  One ranking serves both cuts.
    """
    ranked = global_rank(df, order)
    t = cut(F.col("_total"), fraction)
    v = cut(t, fraction)
    label = F.when(F.col("rank") <= v, "train").when(F.col("rank") <= t, "validation").otherwise("test")
    return ranked.withColumn(split_col, label).drop("rank", "_total")


def split_counts(split: DataFrame, split_col: str = "split") -> DataFrame:
    """One row: total, training, validation and testing record counts."""
    s = F.col(split_col)
    return split.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.coalesce(F.sum((s == "train").cast("long")), F.lit(0)).cast("long").alias("training_records"),
        F.coalesce(F.sum((s == "validation").cast("long")), F.lit(0)).cast("long").alias("validation_records"),
        F.coalesce(F.sum((s == "test").cast("long")), F.lit(0)).cast("long").alias("testing_records"),
    )


def approx_split_cut(
    df: DataFrame,
    date: str = "transaction_date",
    fraction: Fraction | float = TRAIN_FRACTION,
    accuracy: int = 10000,
) -> DataFrame:
    """Estimated first dates of the validation and test splits, without ranking.

    A row count, then one ``percentile_approx`` pass over the day numbers:
    the date at rank floor(f * floor(f n)) + 1 starts validation and the date
    at rank floor(f n) + 1 starts the test split.  Rank error is at most
    n / ``accuracy``.
    """
    f = Fraction(fraction).limit_denominator(10**9) if not isinstance(fraction, Fraction) else fraction
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], "validation_start date, test_start date")
    t = (n * f.numerator) // f.denominator
    v = (t * f.numerator) // f.denominator
    q_val = min(1.0, (v + 1) / n)
    q_test = min(1.0, (t + 1) / n)
    days = df.select(F.unix_date(F.col(date)).alias("_d")).where(F.col("_d").isNotNull())
    est = days.agg(F.percentile_approx("_d", [q_val, q_test], accuracy).alias("_q"))
    return est.select(
        F.date_from_unix_date(F.col("_q")[0]).alias("validation_start"),
        F.date_from_unix_date(F.col("_q")[1]).alias("test_start"),
    )
