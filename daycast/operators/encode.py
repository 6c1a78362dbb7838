"""One-hot vocabularies, encoded vectors and the design matrix.

A vocabulary is learnt from the training split only: the distinct non-null
values of each categorical column, compared exactly and sorted by code
point (Spark compares strings by their UTF-8 bytes, which is code-point
order).  Its size is bounded by the number of categories, not by the data,
so the fitted vocabulary is the one thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.scalar import clean_column_name

CATEGORICAL_COLUMNS = ("product_name", "destination_city")
NUMERIC_FEATURES = (
    "avg_unit_price",
    "total_inventory",
    "day_of_week",
    "month",
    "demand_lag_1",
    "demand_lag_7",
    "moving_avg_7",
)

class ColumnNameCollision(ValueError):
    """Two column names become equal once spaces are replaced."""


def vocabulary_frame(train: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows (column_name, category, position, encoded_name), positions 0-based in code-point order."""
    parts = [
        train.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
        for c in columns
    ]
    vocab = parts[0]
    for p in parts[1:]:
        vocab = vocab.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.col("category").asc())
    return vocab.select(
        "column_name",
        "category",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.regexp_replace(F.concat(F.col("column_name"), F.lit("_"), F.col("category")), " ", "_").alias("encoded_name"),
    )


def collect_vocabulary(vocab: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> dict[str, list[str]]:
    """The fitted vocabulary as ``{column: [values in position order]}``."""
    rows = vocab.select("column_name", "category", "position").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["position"])):
        out.setdefault(r["column_name"], []).append(r["category"])
    return out


def _slots(size: int, pos: Column) -> Column:
    """``size`` zeros with a one at ``pos``; all zeros where that is null."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    return F.when(pos.isNull(), zeros(F.lit(size))).otherwise(F.concat(zeros(pos), F.array(F.lit(1.0)), zeros(F.lit(size - 1) - pos)))


def add_one_hot_vectors(
    df: DataFrame,
    vocab: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 0/1 array per categorical column from a fitted vocabulary table.

    The vocabulary is joined to the rows by exact value, so the plan has one
    size for any number of categories; Spark broadcasts the vocabulary when its
    measured size allows and otherwise shuffles, with adaptive skew handling for
    a dominant category.  Unseen or null values give all zeros.
    """
    names = dict(names or {})
    sizes = {r["column_name"]: r["n"] for r in vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in columns:
        target = names.get(c, f"{c}_vector")
        size = int(sizes.get(c, 0))
        if size == 0:
            out = out.withColumn(target, F.array().cast("array<double>"))
        else:
            v = vocab.where(F.col("column_name") == c).select(F.col("category").alias("__cat"), F.col("position").alias("__pos"))
            out = out.join(v, out[c] == v["__cat"], "left").withColumn(target, _slots(size, F.col("__pos"))).drop("__cat", "__pos")
    return out


def encoded_column_names(base_columns: Sequence[str], vocab: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Columns of the encoded table as rows (column_name, clean_name).

    They are the base columns less the categoricals, then one per vocabulary
    value.  Raises if two names become equal once spaces are replaced.
    """
    kept = vocab.sparkSession.createDataFrame([(c,) for c in base_columns if c not in columns], "column_name string")
    names = kept.union(vocab.select(F.concat("column_name", F.lit("_"), "category")))
    pairs = names.withColumn("clean_name", F.replace("column_name", F.lit(" "), F.lit("_")))
    clash = pairs.groupBy("clean_name").agg(F.min("column_name").alias("a"), F.max("column_name").alias("b")).where("a <> b").first()
    if clash is not None:
        raise ColumnNameCollision(f"columns {clash['a']!r} and {clash['b']!r} both become {clash['clean_name']!r}")
    return pairs


def clean_names(names: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs (name, cleaned name); raises if two cleaned names collide."""
    pairs = [(n, clean_column_name(n)) for n in names]
    seen: dict[str, str] = {}
    for original, clean in pairs:
        if clean in seen and seen[clean] != original:
            raise ColumnNameCollision(f"columns {seen[clean]!r} and {original!r} both become {clean!r}")
        seen[clean] = original
    return pairs


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with spaces replaced by underscores."""
    return df.toDF(*[clean for _, clean in clean_names(df.columns)])


def design_matrix(
    df: DataFrame,
    vocab: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    key: str = "feature_uid",
    label: str = "total_demand",
) -> DataFrame:
    """Rows (key, label, features) with features = numeric values then one-hot slots.

    A null numeric feature stays null in its place.
    """
    encoded = add_one_hot_vectors(df, vocab, columns)
    return encoded.select(
        F.col(key),
        F.col(label).cast("double").alias("label"),
        F.concat(F.array(*[F.col(c).cast("double") for c in numeric]), *[F.col(f"{c}_vector") for c in columns]).alias("features"),
    )
