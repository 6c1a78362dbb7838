"""Checks on daily series: outliers, missing days, and names spelled in several ways.

A series is one exact (product, city) pair.  Its window holds at most one row per
calendar day.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from daycast.functions.scalar import total_to_cents
from daycast.operators.aggregate import DATE_COLUMN, SERIES_COLUMNS
from daycast.operators.features import series_window


def outlier_days(
    daily: DataFrame, value: str = "total_demand", rows: int = 28, min_rows: int = 7, reach: float = 3.0
) -> DataFrame:
    """Daily rows whose value lies far outside the range of the ``rows`` rows before them.

    The range runs from the lower quartile less ``reach`` times the distance between the quartiles to the upper one
    plus as much.  Quartiles are exact, interpolated between neighbours.  A row with fewer than ``min_rows`` rows
    before it is not judged.  Earlier outliers stay in the range.  Rows without a date or value are left out first.
    """
    known = daily.where(F.col(DATE_COLUMN).isNotNull() & F.col(value).isNotNull())
    before = series_window().rowsBetween(-rows, -1)
    quartiles = known.select(
        DATE_COLUMN,
        *SERIES_COLUMNS,
        value,
        F.count(value).over(before).alias("_n"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).over(before).alias("_q"),
    )
    low, high = F.col("_q")[0], F.col("_q")[1]
    bounds = quartiles.where(F.col("_n") >= min_rows).withColumns(
        {"lower_bound": low - reach * (high - low), "upper_bound": high + reach * (high - low)}
    )
    return bounds.where((F.col(value) < F.col("lower_bound")) | (F.col(value) > F.col("upper_bound"))).drop("_n", "_q")


def missing_days(daily: DataFrame) -> DataFrame:
    """Calendar days between a series' first and last day on which it has no row."""
    following = F.lead(DATE_COLUMN).over(series_window())
    gaps = daily.where(F.col(DATE_COLUMN).isNotNull()).select(*SERIES_COLUMNS, F.col(DATE_COLUMN).alias("_day"), following.alias("_next"))
    inside = gaps.where(F.datediff("_next", "_day") > 1)
    return inside.select(*SERIES_COLUMNS, F.explode(F.sequence(F.date_add("_day", 1), F.date_sub("_next", 1))).alias("missing_date"))


def stock_cover(daily: DataFrame, rows: int = 7) -> DataFrame:
    """How many days of deliveries each series' latest stock lasts at its mean demand over the latest ``rows`` rows.

    Days without deliveries are not counted.  The cover is null without stock figures, or without positive demand.
    """
    newest_first = Window.partitionBy(*SERIES_COLUMNS).orderBy(F.col(DATE_COLUMN).desc())
    known = daily.where(F.col(DATE_COLUMN).isNotNull()).withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") <= rows)
    latest = known.groupBy(*SERIES_COLUMNS).agg(
        F.max(DATE_COLUMN).alias(DATE_COLUMN),
        F.max(F.when(F.col("_age") == 1, F.col("total_inventory"))).alias("total_inventory"),
        F.avg("total_demand").alias("avg_demand"),
    )
    return latest.withColumn("days_of_cover", F.when(F.col("avg_demand") > 0, F.col("total_inventory") / F.col("avg_demand")))


def monthly_report(daily: DataFrame) -> DataFrame:
    """Monthly demand by series, product, city and in total, each next to the same month a year earlier.

    ``level`` tells a name that is null from one that is summed over.  Daily rows without a date are left out.
    """
    product, city = SERIES_COLUMNS
    months = daily.where(F.col(DATE_COLUMN).isNotNull()).withColumn("month_start", F.trunc(DATE_COLUMN, "month"))
    month = F.col("month_start")
    levels = months.groupingSets([[month, F.col(product), F.col(city)], [month, F.col(product)], [month, F.col(city)], [month]], month, product, city)
    sums = levels.agg(total_to_cents("total_demand").alias("_total"), F.grouping(product).alias("_p"), F.grouping(city).alias("_c"))
    level = F.when(F.expr("_p + _c = 0"), "series").when(F.expr("_c = 1 AND _p = 0"), "product").when(F.expr("_p = 1 AND _c = 0"), "city").otherwise("total")
    named = sums.select("month_start", level.alias("level"), product, city, F.col("_total").alias("total_demand"))
    number = F.year("month_start") * 12 + F.month("month_start")
    year_before = Window.partitionBy("level", product, city).orderBy(number).rangeBetween(-12, -12)
    return named.withColumn("year_earlier_demand", F.max("total_demand").over(year_before))


@pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form and lower case, with single spaces between their words."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()))


def name_map(df: DataFrame, columns: Sequence[str] = SERIES_COLUMNS) -> DataFrame:
    """Every spelling of each name, how many rows have it, and the spelling to use instead.

    Spellings are one name if they differ only in case, white space or Unicode form.  The one that most rows have is
    preferred; among equals, the smallest by code point.  Null names are left out.  Only distinct spellings are
    compared, so the number of rows doesn't matter to the Python function.
    """
    named = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])))
    counts = named.select("col.*").where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    same_name = Window.partitionBy("column_name", plain_name("spelling")).orderBy(F.col("row_count").desc(), "spelling")
    return counts.select("column_name", "spelling", F.first("spelling").over(same_name).alias("preferred_spelling"), "row_count")
