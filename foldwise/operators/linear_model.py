"""Measurement-error linear model of log abundances (Pimentel et al. 2017).

``y = ln(normalised estimated counts + 0.5)``. Per feature and model, ordinary least squares
gives ``b`` and ``rss``; the raw biological variance is ``rss / (m - p)`` minus the
bootstrap technical variance. A smooth trend of biological variance against the mean
(LOESS of the fourth root, fitted on features inside their bin's interquartile range)
shrinks small variances upwards; tests use ``final + technical`` variance.

The fit is closed-form: the packed ``y`` array of a feature is combined with its cohort's
``H`` and ``X`` by higher-order array functions, so no Python runs per feature.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import materialize
from .ranking import rank_rows


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda s, t: s + t)


def fit_models(packed_y: DataFrame, models: DataFrame, tech: DataFrame) -> DataFrame:
    """Per cohort, model and feature: coefficients, rss, mean, variance and raw biological variance.

    ``packed_y``: ``cohort_id, feature_id, y`` (array in sample-id order); ``tech``:
    ``cohort_id, feature_id, tech_var``.
    """
    df = packed_y.join(models.filter("full_rank"), "cohort_id")
    b = F.transform(F.col("h"), lambda hr: _dot(hr, F.col("y")))
    df = df.withColumn("b", b)
    fitted = F.transform(F.col("x"), lambda xr: _dot(xr, F.col("b")))
    rss = F.aggregate(F.zip_with(F.col("y"), fitted, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda s, t: s + t)
    mean = F.aggregate(F.col("y"), F.lit(0.0), lambda s, t: s + t) / F.col("m")
    df = df.withColumn("rss", rss).withColumn("mean_obs", mean)
    var = F.aggregate(F.col("y"), F.lit(0.0), lambda s, t: s + (t - F.col("mean_obs")) * (t - F.col("mean_obs"))) / (
        F.col("m") - 1)
    df = df.withColumn("var_obs", var).join(tech, ["cohort_id", "feature_id"], "left").withColumn(
        "tech_var", F.coalesce("tech_var", F.lit(0.0)))
    df = df.withColumn("raw_var", F.col("rss") / (F.col("m") - F.col("p")) - F.col("tech_var"))
    return df.select("cohort_id", "model", "feature_id", "terms", "b", "rss", "m", "p", "mean_obs", "var_obs",
                     "tech_var", "raw_var", "xtx_inv")


def trend_support(fits: DataFrame, bins: int = 100, lower: float = 0.25, upper: float = 0.75) -> DataFrame:
    """Bin features by rank of mean; flag those whose floored raw variance lies inside their
    bin's interquartile range (zero variances are left out of the quartiles and unflagged)."""
    df = rank_rows(fits, ["cohort_id", "model"], ["mean_obs"], out="_r", total="_n", ties_last=True)
    df = df.withColumn("raw_var_pmax", F.greatest(F.col("raw_var"), F.lit(0.0))).withColumn(
        "bin", F.least(F.ceil(F.col("_r") / F.col("_n") * bins), F.lit(bins)).cast("int")).drop("_r", "_n")
    q = df.filter(F.col("raw_var_pmax") > 0).groupBy("cohort_id", "model", "bin").agg(
        F.percentile("raw_var_pmax", lower).alias("q_lo"), F.percentile("raw_var_pmax", upper).alias("q_hi"))
    df = df.join(q, ["cohort_id", "model", "bin"], "left")
    inside = (F.col("raw_var_pmax") > 0) & (F.col("raw_var_pmax") >= F.col("q_lo")) & (F.col("raw_var_pmax") <= F.col("q_hi"))
    return df.withColumn("in_iqr", F.coalesce(inside, F.lit(False))).drop("q_lo", "q_hi")


def variance_curve(support: DataFrame, span: float = 0.75, pieces: int = 16) -> DataFrame:
    """Smoothed fourth root of the floored raw variance against the mean, from the supporting features.

    The curve has a vertex at the means' smallest and largest value and at ``pieces - 1`` quantiles
    between. At each vertex a quadratic is fitted to the nearest ``span`` of all features, weighted by
    closeness (tricube). Its normal equations are plain sums, so every task adds up its own features.
    One row per cohort and model: positions ``vx``, values ``vf`` and slopes ``vs``.
    """
    model = ["cohort_id", "model"]
    points = support.filter("in_iqr").select(*model, F.col("mean_obs").alias("x"), F.pow("raw_var_pmax", 0.25).alias("y"))
    vertices = materialize(points.groupBy(*model).agg(F.array_distinct(F.percentile_approx(
        "x", [k / pieces for k in range(pieces + 1)], 10_000)).alias("v")), "curve_vertices")
    near = points.join(vertices, model).select(*model, "x", "y", F.explode("v").alias("v"))
    widths = near.groupBy(*model, "v").agg(F.percentile_approx(F.abs(F.col("x") - F.col("v")), span, 10_000).alias("h"))
    u = F.coalesce(F.try_divide(F.col("x") - F.col("v"), F.col("h")), F.lit(0.0))
    within = near.join(materialize(widths, "curve_widths"), [*model, "v"]).withColumn("u", u).filter(
        (F.abs("u") < 1) & ((F.col("h") > 0) | (F.col("x") == F.col("v"))))
    within = within.withColumn("w", F.pow(1 - F.pow(F.abs("u"), 3), 3))
    sums = within.groupBy(*model, "v", "h").agg(
        *[F.sum(F.col("w") * F.pow("u", F.lit(k))).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow("u", F.lit(k)) * F.col("y")).alias(f"t{k}") for k in range(3)])
    value, slope = _quadratic_at_zero(*[F.col(f"s{k}") / F.col("s0") for k in range(1, 5)],
                                      *[F.col(f"t{k}") / F.col("s0") for k in range(3)])
    fitted = sums.select(*model, F.struct("v", value.alias("f"), F.coalesce(F.try_divide(slope, F.col("h")), F.lit(0.0)).alias("s")).alias("p"))
    return fitted.groupBy(*model).agg(F.sort_array(F.collect_list("p")).alias("p")).select(
        *model, F.col("p.v").alias("vx"), F.col("p.f").alias("vf"), F.col("p.s").alias("vs"))


def _quadratic_at_zero(s1, s2, s3, s4, t0, t1, t2):
    """Value and slope at 0 of the least-squares quadratic with the given mean moments.

    Points at two places only get a line, points at one place their mean.
    """
    c11, c12, c22 = s2 - s1 * s1, s3 - s1 * s2, s4 - s2 * s2
    d1, d2 = t1 - s1 * t0, t2 - s2 * t0
    det = c11 * c22 - c12 * c12
    curved, sloped = det > 1e-10 * c11 * c22, c11 > 1e-12
    b = F.when(sloped & curved, F.try_divide(c22 * d1 - c12 * d2, det)).when(sloped, F.try_divide(d1, c11)).otherwise(0.0)
    c = F.when(sloped & curved, F.try_divide(c11 * d2 - c12 * d1, det)).otherwise(0.0)
    return t0 - b * s1 - c * s2, b


def evaluate_curve(df: DataFrame, curve: DataFrame, x: str = "mean_obs", out: str = "smooth_var") -> DataFrame:
    """Cubic Hermite interpolation of the curve at ``x``, raised to the fourth power.

    Means outside the vertex range take the nearest end value; a model without a curve gets 0.
    """
    j = df.join(curve, ["cohort_id", "model"], "left")
    j = j.withColumn("_x", F.least(F.greatest(F.col(x), F.get("vx", F.lit(0))), F.element_at("vx", -1)))
    j = j.withColumn("_k", F.greatest(F.least(F.size(F.filter("vx", lambda v: v <= F.col("_x"))), F.size("vx") - 1), F.lit(1)))
    (x0, f0, s0), (x1, f1, s1) = [[F.get(c, F.col("_k") - 1 + i) for c in ("vx", "vf", "vs")] for i in (0, 1)]
    h = x1 - x0
    t = (F.col("_x") - x0) / h
    t2, t3 = t * t, t * t * t
    val = (F.lit(2.0) * t3 - F.lit(3.0) * t2 + 1) * f0 + (t3 - F.lit(2.0) * t2 + t) * h * s0 + (
        F.lit(-2.0) * t3 + F.lit(3.0) * t2) * f1 + (t3 - t2) * h * s1
    return j.withColumn(out, F.pow(F.coalesce(val, f0, F.lit(0.0)), 4)).drop("_x", "_k", "vx", "vf", "vs")


def shrink_variance(smoothed: DataFrame) -> DataFrame:
    """``final_var = max(smooth, raw)``, ``total_var = final + technical``."""
    return smoothed.withColumn("final_var", F.greatest("smooth_var", "raw_var")).withColumn("total_var", F.col("final_var") + F.col("tech_var"))


def wald_tests(shrunk: DataFrame) -> DataFrame:
    """One test per non-intercept design column of the full model (natural-log effects)."""
    full = shrunk.filter(F.col("model") == "full")
    ex = full.select("*", F.posexplode("terms").alias("pos", "term")).filter(F.col("pos") > 0)
    b = F.element_at("b", F.col("pos") + 1)
    v = F.element_at(F.element_at("xtx_inv", F.col("pos") + 1), F.col("pos") + 1)
    se = F.sqrt(F.col("total_var") * v)
    ex = ex.withColumn("b_term", b).withColumn("se_b", C.nan_to_null(se))
    ex = ex.withColumn("wald_stat", C.nan_to_null(F.col("b_term") / F.col("se_b")))
    ex = ex.withColumn("p_value", C.normal_two_sided_p(F.col("wald_stat")))
    return ex.select("cohort_id", "term", "feature_id", F.col("b_term").alias("b"), "se_b", "wald_stat", "p_value",
                     "mean_obs", "var_obs", "tech_var", F.col("raw_var").alias("sigma_sq"),
                     F.col("smooth_var").alias("smooth_sigma_sq"), F.col("final_var").alias("final_sigma_sq"))


def level_contrast(shrunk: DataFrame, factor: str, numerator: str, denominator: str) -> DataFrame:
    """The full model's effect of one level of ``factor`` against another, with its error and p-value.

    A level without a term is the baseline, whose coefficient is 0.
    """
    full = shrunk.filter(F.col("model") == "full")
    signs = F.transform("terms", lambda t: F.when(t == factor + numerator, 1.0).when(t == factor + denominator, -1.0).otherwise(0.0))
    full = full.withColumn("_c", signs)
    spread = _dot(F.col("_c"), F.transform("xtx_inv", lambda row: _dot(row, F.col("_c"))))
    tested = full.select("cohort_id", "feature_id", _dot(F.col("_c"), F.col("b")).alias("b"), "smooth_var",
                         F.sqrt(F.col("total_var") * spread).alias("se_b"))
    return tested.withColumn("p_value", C.normal_two_sided_p(C.nan_to_null(F.try_divide("b", "se_b"))))


def likelihood_ratio_tests(shrunk: DataFrame) -> DataFrame:
    """Full against intercept-only model: ``2 (l_full - l_reduced)``, Gaussian likelihoods with
    each model's own total variance, chi-square with ``p_full - 1`` degrees of freedom."""
    ll = F.lit(-0.5) * F.col("m") * F.log(F.lit(2 * math.pi) * F.col("total_var")) - F.col("rss") / (
        F.lit(2.0) * F.col("total_var"))
    s = shrunk.withColumn("ll", ll)
    full = s.filter(F.col("model") == "full").select(
        "cohort_id", "feature_id", F.col("ll").alias("ll_full"), F.col("p").alias("p_full"), F.col("rss").alias("rss"),
        "m", "mean_obs", "var_obs", "tech_var", F.col("raw_var").alias("sigma_sq"),
        F.col("smooth_var").alias("smooth_sigma_sq"), F.col("final_var").alias("final_sigma_sq"))
    red = s.filter(F.col("model") == "reduced").select("cohort_id", "feature_id", F.col("ll").alias("ll_reduced"),
                                                        F.col("p").alias("p_reduced"))
    j = full.join(red, ["cohort_id", "feature_id"])
    stat = F.lit(2.0) * (F.col("ll_full") - F.col("ll_reduced"))
    j = j.withColumn("test_stat", C.nan_to_null(stat)).withColumn("degrees_free", (F.col("p_full") - F.col("p_reduced")).cast("int"))
    p = F.when(F.col("test_stat") < 0, F.lit(1.0)).otherwise(C.chi2_sf(F.col("test_stat"), F.col("degrees_free")))
    j = j.withColumn("p_value", F.when(F.col("degrees_free") < 1, F.lit(None).cast("double")).otherwise(p))
    return j.select("cohort_id", "feature_id", "test_stat", "degrees_free", "p_value", "rss", "mean_obs", "var_obs",
                    "tech_var", "sigma_sq", "smooth_sigma_sq", "final_sigma_sq")
