"""Benjamini-Hochberg adjustment and independent filtering.

A test family is one contrast or term in one cohort. It may hold any number of features: ranks and
minima are found within narrow ranges of p-values and carried from range to range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import rank_rows


def _p_range(p: str) -> Column:
    """A number that grows with p: steps of 1/256, and of one power of two below the first step."""
    return F.when(F.col(p) >= 1 / 256, F.floor(F.col(p) * 256)).otherwise(F.coalesce(F.floor(F.log2(p)), F.lit(-2000)))


def adjust_fdr(df: DataFrame, family: list[str], p: str = "p_value", out: str = "p_adj") -> DataFrame:
    """BH: ``q_(k) = min(1, min_{r >= k} n p_(r) / r)``, n = non-null p-values of the family.

    NULL p-values keep a NULL adjusted value and are excluded from n and from the ranks. Equal
    p-values have equal results, so each is worked out once.
    """
    values = df.filter(F.col(p) <= 1).groupBy(*family, p).agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", _p_range(p))
    whole, inside = Window.partitionBy(*family), Window.partitionBy(*family, "_range")
    ranges = values.groupBy(*family, "_range").agg(F.sum("_c").alias("_c")).select(
        *family, "_range", (F.sum("_c").over(whole.orderBy("_range")) - F.col("_c")).alias("_before"),
        F.sum("_c").over(whole).alias("_n"))
    rank = F.col("_before") + F.sum("_c").over(inside.orderBy(p))
    ratios = values.join(ranges, [*family, "_range"]).withColumn("_q", F.col("_n") * F.col(p) / rank)
    above = whole.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    later = ratios.groupBy(*family, "_range").agg(F.min("_q").alias("_q")).select(
        *family, "_range", F.min("_q").over(above).alias("_later"))
    adjusted = ratios.join(later, [*family, "_range"]).select(
        *family, p, F.least(F.lit(1.0), "_later", F.min("_q").over(inside.orderBy(F.desc(p)))).alias(out))
    return df.join(adjusted, [*family, p], "left").select(*df.columns, out)


def independent_filter(df: DataFrame, family: list[str], alpha: float = 0.1, n_theta: int = 50,
                       filter_col: str = "base_mean", p: str = "p_value", out: str = "p_adj") -> DataFrame:
    """Choose the filter cutoff that maximises BH rejections at ``alpha``; NULL ``out`` below it.

    Cutoffs are the quantiles of ``filter_col`` at ``n_theta`` equally spaced probabilities from
    the share of zero means up to 0.95. Features with ``filter_col >= cutoff`` are adjusted
    together; ties between cutoffs go to the lowest. Adds ``filter_threshold``.

    The rejections at one cutoff are ``max{r : n p_(r) / r < alpha}``, with ``n`` the tested features
    kept by it. They are read from a table that counts the p-values below ``alpha`` by range of p and by
    the cutoffs that keep them; only ranges in which the limit may lie are put in order.
    """
    stats = df.groupBy(*family).agg(
        F.avg((F.col(filter_col) == 0).cast("double")).alias("_lower")
    ).withColumn("_upper", F.when(F.col("_lower") < 0.95, F.lit(0.95)).otherwise(F.lit(1.0)))
    thetas = stats.select(
        *family,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(n_theta - 1)),
                lambda k: F.col("_lower") + (F.col("_upper") - F.col("_lower")) * k / F.lit(n_theta - 1),
            )
        ).alias("_k", "_theta"),
    )
    # Cutoffs are one row per family and theta: a small table, whatever the feature count. It
    # feeds three branches, so it is written once instead of recomputing its windows.
    cuts = materialize(_cutoffs(df, thetas, family, filter_col), "filter_cutoffs")
    rejections = _rejections(df, cuts, family, filter_col, p, alpha)
    best = rejections.groupBy(*family).agg(
        F.min_by("_k", F.struct(-F.col("_rej"), F.col("_k"))).alias("_k")
    )
    # One row per family, read by every branch of the adjustment below.
    threshold = materialize(cuts.join(best, [*family, "_k"]).select(
        *family, F.col("_cutoff").alias("filter_threshold")), "filter_thresholds")
    at_best = df.select(*family, "feature_id", filter_col, p).join(threshold, family).filter(
        F.col(filter_col) >= F.col("filter_threshold"))
    chosen = adjust_fdr(at_best, family, p=p, out=out).select(*family, "feature_id", out)
    return df.join(chosen, [*family, "feature_id"], "left").join(threshold, family, "left")


def _rejections(df: DataFrame, cuts: DataFrame, family: list[str], filter_col: str, p: str, alpha: float) -> DataFrame:
    """BH rejections ``_rej`` of every family at every cutoff ``_k``."""
    limits = cuts.groupBy(*family).agg(F.sort_array(F.collect_list("_cutoff")).alias("_cutoffs"))
    # A feature is kept by the first `_kept` cutoffs.
    kept = F.size(F.filter("_cutoffs", lambda c: c <= F.col(filter_col)))
    rows = df.filter(F.col(p).isNotNull()).join(limits, family).select(
        *family, F.col(p).alias("_p"), _p_range(p).alias("_range"), kept.alias("_kept"))
    counts = materialize(rows.groupBy(*family, "_kept", F.when(F.col("_p") < alpha, F.col("_range")).alias("_range")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_p").alias("_least"), F.max("_p").alias("_most")), "p_value_counts")
    each = counts.filter("_kept > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("_kept") - 1)).alias("_k"))
    sizes = each.groupBy(*family, "_k").agg(F.sum("_c").alias("_n"))
    ranges = each.filter("_range IS NOT NULL").groupBy(*family, "_k", "_range").agg(
        F.sum("_c").alias("_c"), F.min("_least").alias("_least"), F.max("_most").alias("_most"))
    upto = F.sum("_c").over(Window.partitionBy(*family, "_k").orderBy("_range"))
    ranges = ranges.withColumn("_upto", upto).join(sizes, [*family, "_k"])
    whole = F.col("_n") * F.col("_most") / F.col("_upto") < alpha
    sure = ranges.filter(whole).select(*family, "_k", F.col("_upto").alias("_rej"))
    open_ranges = ranges.filter(~whole & (F.col("_n") * F.col("_least") / F.col("_upto") < alpha)).select(
        *family, "_k", "_range", "_n", (F.col("_upto") - F.col("_c")).alias("_before"))
    values = rows.filter(F.col("_p") < alpha).join(open_ranges, [*family, "_range"]).filter("_k < _kept").groupBy(
        *family, "_k", "_range", "_n", "_before", "_p").agg(F.count(F.lit(1)).alias("_c"))
    rank = F.col("_before") + F.sum("_c").over(Window.partitionBy(*family, "_k", "_range").orderBy("_p"))
    inside = values.withColumn("_rej", rank).filter(F.col("_n") * F.col("_p") / F.col("_rej") < alpha).select(*family, "_k", "_rej")
    found = sure.unionByName(inside).groupBy(*family, "_k").agg(F.max("_rej").alias("_rej"))
    return sizes.join(found, [*family, "_k"], "left").select(*family, "_k", F.coalesce("_rej", F.lit(0)).alias("_rej"))


def _cutoffs(df: DataFrame, thetas: DataFrame, family: list[str], filter_col: str) -> DataFrame:
    """Quantile of ``filter_col`` per family at each theta, by ranks (type 7)."""
    ranked = rank_rows(df.select(*family, filter_col), family, [filter_col], out="_r", total="_n").withColumn(
        "_r", (F.col("_r") - 1).cast("double"))
    pos = thetas.join(ranked.select(*family, "_n").distinct(), family).withColumn(
        "_h", F.col("_theta") * (F.col("_n") - 1)
    ).withColumn("_lo", F.floor("_h").cast("double")).withColumn("_hi", F.ceil("_h").cast("double"))
    lo = ranked.select(*family, F.col("_r").alias("_lo"), F.col(filter_col).alias("_vlo"))
    hi = ranked.select(*family, F.col("_r").alias("_hi"), F.col(filter_col).alias("_vhi"))
    return (
        pos.join(lo, [*family, "_lo"]).join(hi, [*family, "_hi"])
        .select(*family, "_k", "_theta",
                (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("_cutoff"))
    )
