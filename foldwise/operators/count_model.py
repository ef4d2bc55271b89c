"""Negative-binomial count model on Spark: dispersions, fits, contrasts and the rlog.

Each iterative step shuffles once into packed rows (one per cohort and feature), attaches the
cohort's size factors and levels through a join with a one-row-per-cohort table, and runs
the NumPy kernels of :mod:`nb_kernels` over Arrow batches with ``mapInPandas``. The steps
between fits that need all features of a cohort (trend, prior, prior width of the rlog) are
ordinary Spark aggregations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

from ..functions import columns as C
from . import nb_kernels as K
from .matrix import unpack
from .quantiles import exact_median, trimmed_mean, weighted_quantile


def _shipped(df):
    ship_package(df.sparkSession)
    return df


def model_meta(index: DataFrame, factors: DataFrame, levels: DataFrame) -> DataFrame:
    """Per cohort: size factors and level numbers in matrix order, and the number of levels.

    ``places`` tells where the samples of ``index`` stand in the cohort's whole count rows.
    """
    rows = index.join(factors, ["cohort_id", "sample_id"]).join(
        levels.withColumnRenamed("level", "condition"), ["cohort_id", "condition"], "left"
    )
    e = F.sort_array(F.collect_list(F.struct("idx", "size_factor", "level_index", "place")))
    n_levels = levels.groupBy("cohort_id").agg(F.max("level_index").alias("n_levels"))
    return rows.groupBy("cohort_id").agg(e.alias("e")).join(n_levels, "cohort_id").select(
        "cohort_id",
        F.col("e.size_factor").alias("sf"),
        F.col("e.level_index").alias("lev"),
        F.col("e.place").alias("places"),
        F.col("n_levels").cast("int").alias("n_levels"),
    )


def model_rows(packed: DataFrame, meta: DataFrame) -> DataFrame:
    """The counts of the samples that take part in the model, per cohort and feature."""
    return packed.join(meta.select("cohort_id", "places"), "cohort_id").select(
        "cohort_id", "feature_id", F.transform("places", lambda p: F.get("counts", p)).alias("counts"))


def _by_cohort(pdf: pd.DataFrame):
    for cohort, part in pdf.groupby("cohort_id", sort=False):
        y = np.stack(part["counts"].to_numpy()).astype(float)
        first = part.iloc[0]
        s = np.asarray(first["sf"], dtype=float)
        lev = np.asarray(first["lev"], dtype=int)
        yield cohort, part, y, s, lev, int(first["n_levels"])


def blind_meta(meta: DataFrame) -> DataFrame:
    """The same cohorts with all samples in one level: the intercept-only design."""
    return meta.withColumn("lev", F.transform("lev", lambda _: F.lit(1))).withColumn("n_levels", F.lit(1))


def spread(packed: DataFrame) -> DataFrame:
    """Features dealt over all cores.

    Model fits are bound by computation, so a small table needs as many tasks as there are cores,
    which a division by bytes doesn't give.
    """
    spark = packed.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return packed.repartition(n, "cohort_id", "feature_id")


GENE_DISP_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("feature_id", T.StringType()),
    T.StructField("base_mean", T.DoubleType()), T.StructField("base_var", T.DoubleType()),
    T.StructField("all_zero", T.BooleanType()), T.StructField("disp_init", T.DoubleType()),
    T.StructField("disp_gene", T.DoubleType()),
    T.StructField("n_terms", T.IntegerType()),
])


def _gene_disp_batches(batches):
    for pdf in batches:
        for cohort, part, y, s, lev, nl in _by_cohort(pdf):
            ge, init, az, mean, var, p = K.gene_dispersion(y, s, lev, nl)
            if y.shape[1] < 2:
                var = np.full(len(part), np.nan)
            yield pd.DataFrame({
                "cohort_id": cohort, "feature_id": part["feature_id"].to_numpy(), "base_mean": mean,
                "base_var": var, "all_zero": az, "disp_init": init, "disp_gene": ge,
                "n_terms": p,
            })


def gene_dispersions(packed: DataFrame, meta: DataFrame) -> DataFrame:
    """Gene-wise dispersions for the design in ``meta``."""
    return packed.join(meta, "cohort_id").transform(_shipped).mapInPandas(_gene_disp_batches, GENE_DISP_SCHEMA).select(
        *[C.nan_to_null(F.col(c)).alias(c) if t.dataType == T.DoubleType() else F.col(c)
          for c, t in zip(GENE_DISP_SCHEMA.names, GENE_DISP_SCHEMA.fields)]
    )


def dispersion_trend(disp: DataFrame, column: str = "disp_gene", trim: float = 0.001,
                     out: str = "disp_trend") -> DataFrame:
    """The constant 'mean' trend: trimmed mean of estimates above ten times the lower bound."""
    usable = disp.filter(F.col(column) > 10 * K.MIN_DISP)
    return trimmed_mean(usable, ["cohort_id"], column, trim, out)


def dispersion_prior(disp: DataFrame, trend: DataFrame, sizes: DataFrame) -> DataFrame:
    """Width of the log-normal prior around the trend, per cohort.

    ``var_log_disp = (1.4826 * MAD of log residuals)^2`` over estimates at least 100 times the
    lower bound; ``prior_var = max(var_log_disp - trigamma((m - p) / 2), 0.25)``.
    """
    resid = disp.filter((~F.col("all_zero")) & (F.col("disp_gene") >= 100 * K.MIN_DISP)).join(trend, "cohort_id").select(
        "cohort_id", (F.log("disp_gene") - F.log("disp_trend")).alias("r")
    )
    off = resid.join(exact_median(resid, ["cohort_id"], "r", "med"), "cohort_id").select(
        "cohort_id", F.abs(F.col("r") - F.col("med")).alias("off"))
    mad = exact_median(off, ["cohort_id"], "off", "mad").select("cohort_id", (F.lit(1.4826) * F.col("mad")).alias("s_lr"))
    terms = disp.groupBy("cohort_id").agg(F.max("n_terms").alias("p"))
    df = mad.join(sizes, "cohort_id").join(terms, "cohort_id").withColumn("resid_df", F.col("n") - F.col("p"))
    expected = F.when(F.col("resid_df") > 0, C.trigamma(F.col("resid_df") / 2.0))
    return df.select(
        "cohort_id",
        "s_lr",
        (F.col("s_lr") * F.col("s_lr")).alias("var_log_disp"),
        F.greatest(F.coalesce(F.col("s_lr") * F.col("s_lr") - expected, F.lit(0.25)), F.lit(0.25)).alias("prior_var"),
        "resid_df",
    )


FIT_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("feature_id", T.StringType()),
    T.StructField("disp_map", T.DoubleType()), T.StructField("disp_final", T.DoubleType()),
    T.StructField("disp_outlier", T.BooleanType()), T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())), T.StructField("fit_status", T.StringType()),
    T.StructField("dispersion_design", T.StringType()), T.StructField("iterations", T.IntegerType()), T.StructField("max_cooks", T.DoubleType()),
    T.StructField("cooks_outlier", T.BooleanType()), T.StructField("replaced", T.BooleanType()),
    T.StructField("level_sums", T.ArrayType(T.DoubleType())),
    T.StructField("cooks", T.ArrayType(T.DoubleType())), T.StructField("action", T.ArrayType(T.IntegerType())),
])


def _clean_list(a):
    return [None if not np.isfinite(v) else float(v) for v in a]


def _status(found, fitted):
    return [K.FIT_STATUS[k] if ok else None for k, ok in zip(found, fitted)]


def _fit_batches(batches):
    for pdf in batches:
        for cohort, part, y, s, lev, nl in _by_cohort(pdf):
            first = part.iloc[0]
            ge = part["disp_gene"].to_numpy(dtype=float)
            trend, pv, vl = float(first["disp_trend"]), float(first["prior_var"]), float(first["var_log_disp"])
            mapd, final, outl = K.map_dispersion(y, s, lev, nl, ge, trend, pv, vl)
            fit = K.fit_cohort(y, s, lev, nl, final, ge, trend, pv, vl)
            sums = np.stack([y[:, lev == k].sum(axis=1) for k in range(1, nl + 1)], axis=1)
            n = len(part)
            ok = np.isfinite(fit["beta"]).all(axis=1)
            yield pd.DataFrame({
                "cohort_id": cohort, "feature_id": part["feature_id"].to_numpy(),
                "disp_map": mapd, "disp_final": fit["final_disp"], "disp_outlier": outl,
                "beta": [(_clean_list(fit["beta"][i]) if ok[i] else None) for i in range(n)],
                "cov": [(_clean_list(fit["cov"][i].ravel()) if ok[i] else None) for i in range(n)],
                "fit_status": _status(fit["status"], ok),
                "dispersion_design": "conditions" if y.shape[1] > nl else "intercept_only", "iterations": fit["iterations"].astype("int32"),
                "max_cooks": fit["max_cooks"], "cooks_outlier": fit["cooks_outlier"],
                "replaced": fit["replaced"], "level_sums": [list(map(float, r)) for r in sums],
                "cooks": [_clean_list(r) for r in fit["cooks"]], "action": fit["action"].tolist(),
            })


def fit_counts(packed: DataFrame, meta: DataFrame, disp: DataFrame, trend: DataFrame, prior: DataFrame) -> DataFrame:
    """MAP dispersions, GLM coefficients (log2) with covariance, Cook's distances per feature.

    ``fit_status`` says how the coefficients were reached (``nb_kernels.FIT_STATUS``, NULL without
    counts). ``dispersion_design`` is ``intercept_only`` for a cohort without replicates, whose
    dispersions take the differences between conditions for noise.
    """
    rows = (
        packed.join(meta, "cohort_id")
        .join(disp.select("cohort_id", "feature_id", "disp_gene"), ["cohort_id", "feature_id"])
        .join(trend, "cohort_id")
        .join(prior.select("cohort_id", "prior_var", "var_log_disp"), "cohort_id")
    )
    out = rows.transform(_shipped).mapInPandas(_fit_batches, FIT_SCHEMA)
    return out.select(
        *[C.nan_to_null(F.col(c)).alias(c) if f.dataType == T.DoubleType() else F.col(c)
          for c, f in zip(FIT_SCHEMA.names, FIT_SCHEMA.fields)]
    )


def outlying_counts(fits: DataFrame, meta: DataFrame) -> DataFrame:
    """Counts with a large Cook's distance and what was done about each, by its level's replicates."""
    found = fits.filter(F.exists("action", lambda a: a > 0)).select("cohort_id", "feature_id", "cooks", "action")
    names = F.array(*map(F.lit, K.OUTLIER_ACTIONS))
    return unpack(found, meta, ["cooks", "action"]).filter("action > 0").withColumn(
        "action", F.element_at(names, F.col("action") + 1)).withColumnRenamed("cooks", "cooks_distance")


def _coef(beta: str, level: str):
    return F.when(F.col(level) == 1, F.lit(0.0)).otherwise(F.element_at(F.col(beta), F.col(level)))


def _cov(p: str, a: str, b: str):
    return F.when((F.col(a) == 1) | (F.col(b) == 1), F.lit(0.0)).otherwise(
        F.element_at(F.col("cov"), (F.col(a) - 1) * F.col(p) + F.col(b))
    )


def contrast_tests(fits: DataFrame, moments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Wald test of every condition pair from the cohort-wide fit (numerator over denominator).

    ``log2_fc = beta_num - beta_den`` (baseline coefficient 0), ``lfc_se = sqrt(c' S c)``,
    two-sided normal p. A feature with a Cook's outlier gets a NULL p-value; when both levels
    have only zero counts, but another has not, the effect is 0 and p is 1. A feature without any
    count has no fit: all its statistics are NULL. ``fit_status`` and ``dispersion_design`` are those of
    :func:`fit_counts`.
    """
    df = fits.join(pairs, "cohort_id").join(moments.select("cohort_id", "feature_id", "base_mean"),
                                            ["cohort_id", "feature_id"])
    df = df.withColumn("_p", F.size("beta"))
    lfc = _coef("beta", "num_index") - _coef("beta", "den_index")
    var = _cov("_p", "num_index", "num_index") + _cov("_p", "den_index", "den_index") - F.lit(2.0) * _cov(
        "_p", "num_index", "den_index")
    both_zero = (F.element_at("level_sums", F.col("num_index")) == 0) & (F.element_at("level_sums", F.col("den_index")) == 0)
    df = df.withColumn("_both_zero", both_zero).withColumn("_lfc", lfc).withColumn("_var", var)
    df = df.withColumn("log2_fc", F.when(F.col("_both_zero"), F.lit(0.0)).otherwise(F.col("_lfc"))).withColumn(
        "lfc_se", F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))))
    df = df.withColumn("_ratio", F.try_divide(F.col("log2_fc"), F.col("lfc_se")))
    df = df.withColumn("stat", F.when(F.col("_both_zero"), F.lit(0.0)).otherwise(C.nan_to_null(F.col("_ratio"))))
    df = df.withColumn("_p_raw", C.normal_two_sided_p(F.col("stat")))
    p = F.when(F.col("_both_zero"), F.lit(1.0)).otherwise(F.col("_p_raw"))
    df = df.withColumn("p_value", F.when(F.col("cooks_outlier"), F.lit(None).cast("double")).otherwise(p))
    fitted = [F.when(F.col("beta").isNotNull(), F.col(c)).alias(c) for c in ("log2_fc", "lfc_se", "stat", "p_value")]
    return df.select("cohort_id", "numerator", "denominator", "feature_id", "base_mean", *fitted,
                     "fit_status", "dispersion_design")


# rlog ---------------------------------------------------------------------------------------

QNORM_975 = 1.959963984540054  # standard normal 97.5% quantile


def rlog_prior_var(long_norm: DataFrame, moments: DataFrame, blind_trend: DataFrame) -> DataFrame:
    """Prior variance of the sample effects: weighted 95% quantile of |LFC| matched to a normal."""
    df = long_norm.join(moments.filter(~F.col("all_zero")).select("cohort_id", "feature_id", "base_mean"),
                        ["cohort_id", "feature_id"]).join(blind_trend, "cohort_id")
    df = df.select(
        "cohort_id",
        F.abs(F.log2(F.col("norm_count") + 0.5) - F.log2(F.col("base_mean") + 0.5)).alias("x"),
        (F.lit(1.0) / (F.lit(1.0) / F.col("base_mean") + F.col("disp_trend"))).alias("w"),
    )
    q = weighted_quantile(df, ["cohort_id"], "x", "w", 0.95, out="q")
    return q.select("cohort_id", F.pow(F.col("q") / F.lit(QNORM_975), 2).alias("beta_prior_var"))


RLOG_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("feature_id", T.StringType()),
    T.StructField("rlog", T.ArrayType(T.DoubleType())), T.StructField("fit_status", T.StringType()),
])


def _rlog_batches(batches):
    for pdf in batches:
        for cohort, part, y, s, lev, nl in _by_cohort(pdf):
            first = part.iloc[0]
            vals, found = K.rlog_fit(y, s, float(first["disp_trend"]), float(first["beta_prior_var"]))
            yield pd.DataFrame({"cohort_id": cohort, "feature_id": part["feature_id"].to_numpy(),
                                "rlog": [list(map(float, r)) for r in vals], "fit_status": _status(found, y.sum(axis=1) > 0)})


def regularized_log(packed: DataFrame, meta: DataFrame, blind_trend: DataFrame, prior: DataFrame) -> DataFrame:
    """Packed rlog values (log2 scale) per cohort and feature, and how their fit ended (NULL without counts)."""
    rows = packed.join(meta, "cohort_id").join(blind_trend, "cohort_id").join(prior, "cohort_id")
    return rows.transform(_shipped).mapInPandas(_rlog_batches, RLOG_SCHEMA)


SHRINK_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("feature_id", T.StringType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("cov", T.ArrayType(T.DoubleType())),
    T.StructField("fit_status", T.StringType()),
])


def _shrink_batches(batches):
    for pdf in batches:
        for cohort, part, y, s, lev, nl in _by_cohort(pdf):
            pv = np.asarray(part.iloc[0]["prior_vars"], dtype=float)
            disp = part["disp_final"].to_numpy(dtype=float)
            ok = np.isfinite(disp) & (y.sum(axis=1) > 0)
            n = len(part)
            beta = np.full((n, nl), np.nan)
            cov = np.full((n, nl, nl), np.nan)
            conv = np.full(n, 2)
            if ok.any():
                b, c, cv = K.ridge_refit(y[ok], s, lev, nl, disp[ok], pv)
                beta[ok], cov[ok], conv[ok] = b, c, cv
            yield pd.DataFrame({
                "cohort_id": cohort, "feature_id": part["feature_id"].to_numpy(),
                "beta": [(_clean_list(beta[i]) if ok[i] else None) for i in range(n)],
                "cov": [(_clean_list(cov[i].ravel()) if ok[i] else None) for i in range(n)],
                "fit_status": _status(conv, ok),
            })


def effect_prior_vars(fits: DataFrame, moments: DataFrame, trend: DataFrame) -> DataFrame:
    """Per cohort and coefficient, the normal prior variance matched to the 95% quantile of
    |MLE log2 coefficient| (weights 1 / (1/mean + trend))."""
    df = fits.filter(F.col("beta").isNotNull()).join(moments.select("cohort_id", "feature_id", "base_mean"),
                                                    ["cohort_id", "feature_id"]).join(trend, "cohort_id")
    df = df.select("cohort_id", "base_mean", "disp_trend", F.posexplode("beta").alias("pos", "b")).filter(
        F.col("pos") > 0
    )
    df = df.select("cohort_id", "pos", F.abs("b").alias("x"),
                   (F.lit(1.0) / (F.lit(1.0) / F.col("base_mean") + F.col("disp_trend"))).alias("w"))
    q = weighted_quantile(df, ["cohort_id", "pos"], "x", "w", 0.95, out="q")
    q = q.select("cohort_id", "pos", F.pow(F.col("q") / F.lit(QNORM_975), 2).alias("v"))
    return q.groupBy("cohort_id").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("e")).select(
        "cohort_id", F.col("e.v").alias("prior_vars")
    )


def shrink_effects(packed: DataFrame, meta: DataFrame, fits: DataFrame, prior_vars: DataFrame) -> DataFrame:
    """Refit with a zero-centred normal prior on the log2 effects (``beta``, ``cov`` replaced)."""
    rows = packed.join(meta, "cohort_id").join(
        fits.select("cohort_id", "feature_id", "disp_final"), ["cohort_id", "feature_id"]
    ).join(prior_vars, "cohort_id")
    shrunk = rows.transform(_shipped).mapInPandas(_shrink_batches, SHRINK_SCHEMA)
    keep = fits.drop("beta", "cov", "fit_status")
    return keep.join(shrunk, ["cohort_id", "feature_id"])
