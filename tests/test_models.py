"""Linear-model fixtures, PCA against NumPy, and recovery of planted effects."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators import linear_model as LM
from foldwise.operators.design import encode_design, model_matrices
from foldwise.plans import queries as Q
from foldwise.plans.oracles import ORACLES

from .compare import duck


def _fixture_fits(spark):
    samples = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B"), ("b2", "B")], "sample_id string, condition string")
    members = samples.select(F.lit("c").alias("cohort_id"), "sample_id")
    models = model_matrices(encode_design(members, samples, ["condition"]))
    y = spark.createDataFrame([("c", "f", [1.0, 1.2, 2.0, 2.4])], "cohort_id string, feature_id string, y array<double>")
    tech = spark.createDataFrame([("c", "f", 0.01)], "cohort_id string, feature_id string, tech_var double")
    return LM.fit_models(y, models, tech)


def test_linear_fit_fixture(spark):
    rows = {r.model: r for r in _fixture_fits(spark).collect()}
    full, red = rows["full"], rows["reduced"]
    assert np.allclose(full.b, [1.1, 1.1]) and math.isclose(full.rss, 0.1, rel_tol=1e-9)
    assert math.isclose(full.raw_var, 0.04, rel_tol=1e-9) and math.isclose(red.rss, 1.31, rel_tol=1e-9)


def test_wald_and_lrt_fixture(spark):
    fits = _fixture_fits(spark)
    smooth = F.when(F.col("model") == "full", F.lit(0.08)).otherwise(F.lit(1.31 / 3 - 0.01))
    shrunk = LM.shrink_variance(fits.withColumn("smooth_var", smooth))
    w = LM.wald_tests(shrunk).first()
    assert math.isclose(w.se_b, 0.3, rel_tol=1e-9) and math.isclose(w.wald_stat, 3.666667, rel_tol=1e-6)
    assert math.isclose(w.p_value, 0.000245733, rel_tol=1e-5)
    lr = LM.likelihood_ratio_tests(shrunk).first()
    assert math.isclose(lr.test_stat, 8.206331, rel_tol=1e-6) and lr.degrees_free == 1
    assert math.isclose(lr.p_value, 0.00417445, rel_tol=1e-5)


def _tpm_matrix(data_dir):
    cols, rows = duck(data_dir, ORACLES["normalized_write"])
    samples = sorted({r[0] for r in rows})
    feats = sorted({r[1] for r in rows if r[4]})
    si, fi = {s: k for k, s in enumerate(samples)}, {f: k for k, f in enumerate(feats)}
    z = np.zeros((len(samples), len(feats)))
    for s, f, _e, tpm, ok in rows:
        if ok:
            z[si[s], fi[f]] = tpm
    return samples, z


def test_planted_effects_have_the_right_sign(spark, data_root):
    wald = Q.abundance_wald_analysis(spark, os.path.join(data_root, "sf0.01"))
    hits = wald.filter(F.col("q_value") <= 0.1).groupBy("term").agg(
        F.sum((F.col("b") > 0).cast("int")).alias("up"), F.sum((F.col("b") < 0).cast("int")).alias("down")).collect()
    by = {r.term: r for r in hits}
    assert by["conditionknockdown"].down > by["conditionknockdown"].up
    assert "conditionhypoxia" not in by or by["conditionhypoxia"].up >= by["conditionhypoxia"].down


def test_contrast_reversal_negates_effect(spark, data_root):
    from foldwise.operators import count_model as CM
    from foldwise.plans.count_analysis import CountAnalysis

    a = CountAnalysis.from_dir(spark, os.path.join(data_root, "sf0.01"))
    pairs = a.pairs
    rev = pairs.select("cohort_id", F.col("denominator").alias("numerator"), F.col("den_index").alias("num_index"),
                       F.col("numerator").alias("denominator"), F.col("num_index").alias("den_index"))
    fwd = CM.contrast_tests(a.fits, a.moments, pairs)
    bwd = CM.contrast_tests(a.fits, a.moments, rev)
    j = fwd.alias("f").join(bwd.alias("b"), (F.col("f.cohort_id") == F.col("b.cohort_id")) & (
        F.col("f.numerator") == F.col("b.denominator")) & (F.col("f.denominator") == F.col("b.numerator")) & (
        F.col("f.feature_id") == F.col("b.feature_id")))
    bad = j.filter((F.abs(F.col("f.log2_fc") + F.col("b.log2_fc")) > 1e-9) | (
        F.abs(F.col("f.p_value") - F.col("b.p_value")) > 1e-12)).count()
    assert j.count() > 0 and bad == 0


def test_variance_curve_matches_a_dense_fit(spark):
    rng = np.random.default_rng(8)
    x, n = np.round(rng.gamma(3.0, 2.0, 400), 3), 400
    v = (0.3 + 0.5 * np.exp(-x / 4) + rng.uniform(0, 0.1, n)) ** 4
    rows = [("c", "full", float(a), float(b), True) for a, b in zip(x, v)] + [("c", "full", 3.0, 99.0, False)]
    rows += [("flat", "full", 2.0, 1.0, True), ("flat", "full", 2.0, 16.0, True)]
    support = spark.createDataFrame(rows, "cohort_id string, model string, mean_obs double, raw_var_pmax double, in_iqr boolean")
    curve = LM.variance_curve(support)
    got = {r.cohort_id: r for r in curve.collect()}
    for at, value, slope in zip(got["c"].vx, got["c"].vf, got["c"].vs):
        d = np.abs(x - at)
        w = np.clip(1 - (d / np.sort(d)[int(n * 0.75) - 1]) ** 3, 0, None) ** 1.5
        a = np.stack([np.ones(n), x - at, (x - at) ** 2], axis=1)
        want = np.linalg.lstsq(a * w[:, None], v ** 0.25 * w, rcond=None)[0]
        assert np.allclose([value, slope], want[:2], rtol=1e-6, atol=1e-8)
    assert len(got["c"].vx) == 17 and (got["c"].vx[0], got["c"].vx[-1]) == (x.min(), x.max())
    asked = spark.createDataFrame([("c", "full", got["c"].vx[4]), ("c", "full", 1e9), ("flat", "full", 5.0), ("none", "full", 1.0)],
                                  "cohort_id string, model string, mean_obs double")
    smooth = {(r.cohort_id, r.mean_obs): r.smooth_var for r in LM.evaluate_curve(asked, curve).collect()}
    assert math.isclose(smooth["c", got["c"].vx[4]], got["c"].vf[4] ** 4) and math.isclose(smooth["c", 1e9], got["c"].vf[-1] ** 4)
    assert math.isclose(smooth["flat", 5.0], 1.5 ** 4) and smooth["none", 1.0] == 0


def test_volcano_table_stacks_both_analyses(spark, data_root):
    rows = Q.volcano_table(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r.analysis for r in rows} == {"count", "abundance"}
    tested = [r for r in rows if r.analysis == "abundance" and r.neg_log10_q is not None]
    assert tested and all((r.tier == "significant") == (r.neg_log10_q >= 1) for r in tested)
