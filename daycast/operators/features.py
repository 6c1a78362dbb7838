"""Per-series time features over the daily table.

A series is one exact (product, city) pair, nulls included as values, with
rows ordered by date ascending, the null date first.  Lags count rows, not
days; gaps of days are not filled.  All window columns share one window
specification, so Spark plans a single exchange, sort and window operator.

The window runs over daily rows, so a partition holds at most one row per
calendar day of its series: its size is bounded by the calendar, however
skewed the raw records are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.scalar import day_of_week, mean_to_cents, month_of_date
from daycast.operators.aggregate import DATE_COLUMN, SERIES_COLUMNS

GOLD_FEATURE_COLUMNS = (
    "transaction_date",
    "product_name",
    "destination_city",
    "total_demand",
    "avg_unit_price",
    "total_inventory",
    "day_of_week",
    "month",
    "demand_lag_1",
    "demand_lag_7",
    "moving_avg_7",
)


def series_window(date: str = DATE_COLUMN, series: Sequence[str] = SERIES_COLUMNS) -> Window:
    return Window.partitionBy(*series).orderBy(F.col(date).asc_nulls_first())


def row_lag(value: str, offset: int, date: str = DATE_COLUMN, series: Sequence[str] = SERIES_COLUMNS) -> Column:
    """``value`` of the row ``offset`` rows earlier in the series; null before the start."""
    return F.lag(F.col(value), offset).over(series_window(date, series))


def moving_average(
    value: str,
    rows: int = 7,
    include_current: bool = True,
    date: str = DATE_COLUMN,
    series: Sequence[str] = SERIES_COLUMNS,
) -> Column:
    """Rounded mean of non-null ``value`` over ``rows`` rows of the series.

    With ``include_current`` the frame is the current row and the ``rows-1``
    before it (the current day's own demand is part of the mean); otherwise
    it is the ``rows`` rows strictly before, which does not leak the label.
    """
    w = series_window(date, series)
    frame = w.rowsBetween(-(rows - 1), 0) if include_current else w.rowsBetween(-rows, -1)
    return mean_to_cents(value, frame)


def calendar_lag(value: str, days: int, date: str = DATE_COLUMN, series: Sequence[str] = SERIES_COLUMNS) -> Column:
    """``value`` of the same series' row dated exactly ``days`` days earlier.

    A range frame over the day number picks that single row, sharing the
    sort with the row-based features; no self-join.  Null when the series has
    no row on that date; a null date gets null and is never a target.
    """
    w = (
        Window.partitionBy(*series)
        .orderBy(F.unix_date(F.col(date)).asc_nulls_first())
        .rangeBetween(-days, -days)
    )
    return F.when(F.col(date).isNull(), F.lit(None).cast("double")).otherwise(F.max(F.col(value)).over(w))


def add_demand_features(
    daily: DataFrame,
    value: str = "total_demand",
    date: str = DATE_COLUMN,
    series: Sequence[str] = SERIES_COLUMNS,
) -> DataFrame:
    """Daily table plus day_of_week, month, demand_lag_1, demand_lag_7, moving_avg_7."""
    return daily.select(
        *[F.col(c) for c in daily.columns],
        day_of_week(date).alias("day_of_week"),
        month_of_date(date).alias("month"),
        row_lag(value, 1, date, series).alias("demand_lag_1"),
        row_lag(value, 7, date, series).alias("demand_lag_7"),
        moving_average(value, 7, True, date, series).alias("moving_avg_7"),
    )


def gold_features(daily: DataFrame) -> DataFrame:
    """The daily feature table in its published column order."""
    return add_demand_features(daily).select(*GOLD_FEATURE_COLUMNS)
