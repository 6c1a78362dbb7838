"""Connected components of a graph held in a DataFrame, by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each node `a`, the smaller of itself and its lowest neighbour `b`."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node it knows."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    return both.filter("b > a").join(_lowest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them; links run from high to low."""
    low = _lowest_neighbour(links)
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of a graph with links (a, b) of longs.

    `root` is the lowest node of the component.  Links to oneself, repeated and
    reversed links are fine; a null end drops the link; no links give no rows.
    Every round groups by node with map-side minima, so a node with a large share of all
    links is reduced before the shuffle.  Rounds grow with the logarithm of the
    longest chain, and each is written to the shared folder.
    """
    real = links.filter("a is not null and b is not null and a <> b")
    links = stored(real.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b"), F.col("b")).distinct())
