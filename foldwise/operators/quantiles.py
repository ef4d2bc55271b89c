"""Exact quantiles that never gather a whole group into one task.

Values are first split into buckets at approximate quantiles, so each bucket holds a small
share of a group; only the bucket that holds the requested rank is sorted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import rank_rows


def exact_median(df: DataFrame, keys: list[str], x: str, out: str = "median") -> DataFrame:
    """Median of every group, the mean of the two middle values for an even number; NULLs are left out.

    A sketch with a known error brackets the middle first. Then the values below are only counted, and
    the few between, equal ones together, are put in order.
    """
    accuracy = 10_000
    rows = df.filter(F.col(x).isNotNull()).select(*keys, F.col(x).alias("_x"))
    bracket = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(
        "_x", [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy).alias("_b"))
    low, high = F.get("_b", F.lit(0)), F.get("_b", F.lit(1))
    near = rows.join(bracket, keys).filter(F.col("_x") <= high).groupBy(
        *keys, "_n", F.when(F.col("_x") >= low, F.col("_x")).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_x").asc_nulls_first()))
    near = near.withColumn("_upto", upto)
    middle = [F.min(F.when(F.col("_upto") >= F.floor((F.col("_n") + k) / 2), F.col("_x"))) for k in (1, 2)]
    return near.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(out))


def weighted_quantile(df: DataFrame, keys: list[str], x: str, w: str | None, prob: float,
                      buckets: int = 256, out: str = "quantile") -> DataFrame:
    """Weighted quantile with weights normalised to sum to the group size.

    With sorted distinct values and cumulative weights ``c``, ``q(v)`` is the smallest value
    whose cumulative weight reaches ``v``; the result interpolates ``q(low)`` and ``q(high)`` at
    ``order = 1 + (n - 1) prob``, as for an ordinary type-7 quantile when all weights are 1.
    """
    weight = F.lit(1.0) if w is None else F.col(w).cast("double")
    base = df.select(*keys, F.col(x).cast("double").alias("_x"), weight.alias("_w")).filter(
        F.col("_x").isNotNull() & F.col("_w").isNotNull()
    )
    base = materialize(base, "quantile_input")
    probs = [i / buckets for i in range(1, buckets)]
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_w").alias("_sw"),
        F.percentile_approx("_x", probs, 10000).alias("_b"),
    ).withColumn("_order", F.lit(1.0) + (F.col("_n") - 1) * F.lit(prob))
    stats = stats.withColumn("_low", F.greatest(F.floor("_order"), F.lit(1)).cast("double")).withColumn(
        "_high", F.least(F.col("_low") + 1, F.col("_n").cast("double"))
    ).withColumn("_frac", F.col("_order") - F.floor("_order"))
    tagged = base.join(stats.select(*keys, "_n", "_sw", "_b"), keys).select(
        *keys, "_x", (F.col("_w") * F.col("_n") / F.col("_sw")).alias("_wn"),
        F.size(F.filter(F.col("_b"), lambda t: t < F.col("_x"))).alias("_bucket"),
    )
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(F.sum("_wn").alias("_bw"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_after", F.sum("_bw").over(wb)).withColumn(
        "_before", F.col("_after") - F.col("_bw")
    )
    targets = stats.select(*keys, F.explode(F.array(
        F.struct(F.lit("low").alias("which"), F.col("_low").alias("v")),
        F.struct(F.lit("high").alias("which"), F.col("_high").alias("v")),
    )).alias("t")).select(*keys, "t.which", "t.v")
    # Bucket holding each target; beyond the last cumulative weight, the last bucket.
    located = targets.join(per_bucket, keys).filter(
        (F.col("_before") < F.col("v")) | (F.col("_bucket") == 0)
    ).groupBy(*keys, "which", "v").agg(F.max_by(F.struct("_bucket", "_before"), "_bucket").alias("b")).select(
        *keys, "which", "v", F.col("b._bucket").alias("_bucket"), F.col("b._before").alias("_before")
    )
    inside = tagged.join(located, [*keys, "_bucket"])
    wv = Window.partitionBy(*keys, "which").orderBy("_x")
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_wn").over(wv))
    reach = inside.groupBy(*keys, "which").agg(
        F.min(F.when(F.col("_cum") >= F.col("v") - 1e-9, F.col("_x"))).alias("_q"), F.max("_x").alias("_qmax")
    ).withColumn("_q", F.coalesce("_q", "_qmax"))
    lo = reach.filter(F.col("which") == "low").select(*keys, F.col("_q").alias("_qlo"))
    hi = reach.filter(F.col("which") == "high").select(*keys, F.col("_q").alias("_qhi"))
    return stats.select(*keys, "_frac").join(lo, keys).join(hi, keys).select(
        *keys, ((F.lit(1.0) - F.col("_frac")) * F.col("_qlo") + F.col("_frac") * F.col("_qhi")).alias(out)
    )


def trimmed_mean(df: DataFrame, keys: list[str], x: str, trim: float, out: str = "trimmed_mean") -> DataFrame:
    """Mean after dropping ``floor(n * trim)`` values from each end (R's ``mean(x, trim=)``)."""
    ranked = rank_rows(df.select(*keys, x).filter(F.col(x).isNotNull()), keys, [x], out="_r", total="_n").withColumn(
        "_k", F.floor(F.col("_n") * F.lit(trim)))
    return ranked.filter((F.col("_r") > F.col("_k")) & (F.col("_r") <= F.col("_n") - F.col("_k"))).groupBy(*keys).agg(
        F.avg(x).alias(out)
    )
