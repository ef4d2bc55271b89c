"""Size factors, normalisation, library totals, feature moments and prevalence filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .quantiles import exact_median


def median_of_ratios(long: DataFrame, value: str, sizes: DataFrame, out: str = "size_factor") -> DataFrame:
    """Median-of-ratios factors ``cohort_id, sample_id, <out>``.

    ``long`` has ``cohort_id, sample_id, feature_id, <value>`` (absent rows count as 0) and
    ``sizes`` has ``cohort_id, n`` (samples per cohort). Reference features are positive in
    every sample of the cohort; ``s_j = exp(median_i(ln x_ij - mean_j ln x_ij))``. The mean is
    a window over one feature's samples; the median is exact, but no task holds all features of a sample.
    """
    w = Window.partitionBy("cohort_id", "feature_id")
    pos = long.filter(F.col(value) > 0).select("cohort_id", "sample_id", "feature_id", F.log(F.col(value)).alias("lx"))
    ref = (
        pos.withColumn("n_pos", F.count(F.lit(1)).over(w))
        .withColumn("mean_lx", F.avg("lx").over(w))
        .join(sizes, "cohort_id")
        .filter(F.col("n_pos") == F.col("n"))
    )
    ratios = materialize(ref.select("cohort_id", "sample_id", (F.col("lx") - F.col("mean_lx")).alias("ratio")), "log_ratios")
    return exact_median(ratios, ["cohort_id", "sample_id"], "ratio").select("cohort_id", "sample_id", F.exp("median").alias(out))


def unit_factors(long: DataFrame, value: str, sizes: DataFrame, out: str = "size_factor") -> DataFrame:
    """The ``none`` normaliser: factor 1.0 for every sample."""
    return long.select("cohort_id", "sample_id").distinct().withColumn(out, F.lit(1.0))


Normaliser = Callable[[DataFrame, str, DataFrame, str], DataFrame]


def missing_factor_cohorts(factors: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cohorts for which no factor could be estimated (no feature positive in every sample)."""
    return sizes.select("cohort_id").join(factors.select("cohort_id").distinct(), "cohort_id", "left_anti").withColumn(
        "problem", F.lit("no_reference_feature")
    )


def normalize(long: DataFrame, factors: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Divide each ``value`` column by its factor column: ``(value, factor, out)`` triples."""
    joined = long.join(factors, ["cohort_id", "sample_id"])
    for value, factor, out in pairs:
        joined = joined.withColumn(out, F.col(value) / F.col(factor))
    return joined


def library_totals(norm: DataFrame) -> DataFrame:
    """``cohort_id, sample_id, raw_total, norm_total``."""
    return norm.groupBy("cohort_id", "sample_id").agg(
        F.sum("raw_count").cast("bigint").alias("raw_total"), F.sum("norm_count").alias("norm_total")
    )


def feature_moments(norm: DataFrame) -> DataFrame:
    """``cohort_id, feature_id, base_mean, variance, all_zero`` over the dense matrix."""
    return norm.groupBy("cohort_id", "feature_id").agg(
        F.avg("norm_count").alias("base_mean"),
        F.var_samp("norm_count").alias("variance"),
        F.bool_and(F.col("raw_count") == 0).alias("all_zero"),
    )


def prevalence_filter(obs: DataFrame, sizes: DataFrame, value: str = "est_counts",
                      min_value: float = 5, min_prop: float = 0.47) -> DataFrame:
    """Share of a cohort's samples with ``value >= min_value``; absent rows count as 0.

    Returns ``cohort_id, feature_id, n_samples, n_passing, passes``.
    """
    agg = obs.groupBy("cohort_id", "feature_id").agg(
        F.count(F.when(F.col(value) >= min_value, True)).alias("n_passing")
    )
    return agg.join(sizes, "cohort_id").select(
        "cohort_id",
        "feature_id",
        F.col("n").cast("bigint").alias("n_samples"),
        F.col("n_passing").cast("bigint").alias("n_passing"),
        ((F.col("n_passing") / F.col("n")) >= F.lit(min_prop)).alias("passes"),
    )


def custom_filter(packed: DataFrame, predicate) -> DataFrame:
    """Pluggable feature filter over one feature's values across samples.

    ``predicate`` maps the packed ``values`` array column to a boolean Column (for example
    ``lambda v: F.aggregate(v, F.lit(0), lambda a, x: a + (x >= 5).cast("int")) >= 3``).
    Returns ``cohort_id, feature_id, passes``.
    """
    return packed.select("cohort_id", "feature_id", predicate(F.col("values")).alias("passes"))
