"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(doc, component) for every end of the links ``a``-``b``; the component is its smallest end.

    A step joins every node's neighbours to the smallest of them (Kiveris et al. 2014), which takes a
    number of rounds near the logarithm of the longest path. Each round is written to the shared
    folder; no neighbourhood is ever gathered in one place.
    """
    def both(x: DataFrame) -> DataFrame:
        return x.unionByName(x.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def least(x: DataFrame) -> DataFrame:
        return x.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    # From here on b is the smaller end.
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = _summary(links)
    while before[0]:
        near = both(links)
        large = near.join(least(near), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x"))
        links = materialize(small.select("x.*").filter("a > b").distinct(), "small-star")
        after = _summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("doc"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("doc"), F.col("b").alias("component")).distinct())
