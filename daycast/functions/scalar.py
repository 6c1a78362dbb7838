"""Column expressions for rounding, feature keys and calendar parts.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal form, so 91.125 gives
    91.13 and -2.345 gives -2.35, which is how every daily measure and
    feature is rounded.  Null stays null.
    """
    return F.round(_col(c), scale)


def to_exact(c: str | Column) -> Column:
    """A measure's shortest decimal form with 18 places, so that sums are exact in any order.

    Null, NaN and infinite values, and those of 10**20 and more, give null.
    """
    return _col(c).cast("double").try_cast("decimal(38,18)")


def ratio_to_cents(total: str | Column, count: str | Column | int = 1) -> Column:
    """``total / count`` of an exact sum as a double rounded to cents, halves away from zero.

    Null when ``count`` is 0 or the sum is null.
    """
    den = F.lit(count) if isinstance(count, int) else _col(count)
    return F.round(_col(total) / F.nullif(den.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")), 2).cast("double")


def _cents(value: str, mean: bool, frame: WindowSpec | None) -> Column:
    def over(aggregate: Column) -> Column:
        return aggregate if frame is None else aggregate.over(frame)

    exact, plain = to_exact(value), _col(value).cast("double")
    n = over(F.count(plain))
    total = over(F.try_sum(exact))
    den = F.nullif(n, F.lit(0)) if mean else F.lit(1)
    all_exact = total.isNotNull() & (over(F.count(exact)) == n)
    return F.when(all_exact, ratio_to_cents(total, den)).otherwise(F.round(over(F.sum(plain)) / den, 2))


def total_to_cents(value: str, frame: WindowSpec | None = None) -> Column:
    """Sum of the non-null values as a double rounded to cents, halves away from zero; null if there are none.

    The sum is exact and so independent of row order.  Where a value or the sum is too large for that (10**20), it is
    the plain sum of doubles.  A NaN among the values gives NaN; infinite values count as such.
    With ``frame`` this is a window function.
    """
    return _cents(value, False, frame)


def mean_to_cents(value: str, frame: WindowSpec | None = None) -> Column:
    """Mean of the non-null values, computed and rounded like :func:`total_to_cents`."""
    return _cents(value, True, frame)


def feature_uid(date: str | Column = "transaction_date", *series: str | Column) -> Column:
    """Feature key ``<yyyy-mm-dd>_<product>_<city>``; null if any part is null.

    Parts are joined exactly as stored (spaces, case and Unicode form kept).
    ``concat`` rather than ``concat_ws`` so that a null part nulls the key.
    """
    if not series:
        series = ("product_name", "destination_city")
    parts: list[Column] = [_col(date).cast("date").cast("string")]
    for s in series:
        parts.extend([F.lit("_"), _col(s)])
    return F.concat(*parts)


def day_of_week(c: str | Column = "transaction_date") -> Column:
    """Day of week, 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_col(c))


def month_of_date(c: str | Column = "transaction_date") -> Column:
    """Month number 1-12."""
    return F.month(_col(c))


def clean_column_name(name: str) -> str:
    """Replace every space (U+0020) in a column name by an underscore."""
    return name.replace(" ", "_")
