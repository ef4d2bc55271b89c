"""Ranks within groups of any size: no group is sorted by one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def rank_rows(df: DataFrame, family: list[str], order: list[str | Column], out: str = "rank", total: str | None = None,
              ties_last: bool = False) -> DataFrame:
    """Numbers the rows of each family from 1 in the given order; ``total`` names a column for its size.

    The rows are cut into consecutive ranges of family and order, which are written, so that a lost
    executor can't change the cuts. Each range is ranked by itself and starts after the rows of the
    ranges before it. With ``ties_last``, equal rows share the number of the last of them.
    """
    ranges = materialize(df.repartitionByRange(*family, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(*family)
    sizes = ranges.groupBy(*family, "_range").agg(F.count(F.lit(1)).alias("_size")).select(
        *family, "_range", (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(whole).alias("_total"))
    inside = Window.partitionBy(*family, "_range").orderBy(*order)
    place = F.count(F.lit(1)).over(inside) if ties_last else F.row_number().over(inside)
    ranked = ranges.join(sizes, [*family, "_range"]).withColumn(out, F.col("_before") + place)
    if total:
        ranked = ranked.withColumn(total, F.col("_total"))
    return ranked.drop("_range", "_before", "_total")
