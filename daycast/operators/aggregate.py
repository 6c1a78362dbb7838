"""Daily aggregation of deduplicated transactions.

One row per exact (date, product, city).  Spark aggregates partially on the
map side, so a city or product that holds a large share of the records only
contributes one partial row per group and input partition to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.functions.scalar import mean_to_cents, total_to_cents

SERIES_COLUMNS = ("product_name", "destination_city")
DATE_COLUMN = "transaction_date"
DAILY_COLUMNS = (
    "transaction_date",
    "product_name",
    "destination_city",
    "total_demand",
    "avg_unit_price",
    "total_inventory",
)


def daily_demand(
    silver: DataFrame,
    date: str = DATE_COLUMN,
    series: Sequence[str] = SERIES_COLUMNS,
    quantity: str = "demand_quantity",
    price: str = "unit_price_usd",
    inventory: str = "available_inventory",
) -> DataFrame:
    """Aggregate records to the daily grain.

    Sums and means are exact and independent of the order rows arrive in, so a
    rerun gives the same cents even where a mean lies on a half cent.  Values too
    large for exact sums are added as doubles; NaN makes its group's figure NaN.

    ``total_demand`` is the rounded sum of quantities, ``avg_unit_price`` the
    rounded plain mean of prices and ``total_inventory`` the sum of inventory.
    Nulls are skipped, an all-null group gives null, and a null key part is a
    group of its own.  The date is cast so a timestamp input keeps the daily
    grain.
    """
    keyed = silver.select(
        F.col(date).cast("date").alias(date),
        *[F.col(s) for s in series],
        quantity,
        price,
        F.col(inventory).cast("long").alias(inventory),
    )
    return keyed.groupBy(date, *series).agg(
        total_to_cents(quantity).alias("total_demand"),
        mean_to_cents(price).alias("avg_unit_price"),
        F.sum(inventory).cast("long").alias("total_inventory"),
    )
