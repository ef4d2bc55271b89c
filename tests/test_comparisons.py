"""Ranks over several ranges, numeric covariates, and comparisons of effects, on small invented studies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.functions.text import number
from foldwise.operators.comparisons import combine_cohorts, compare_with_abundances
from foldwise.operators.covariates import explained_by_covariates
from foldwise.operators.design import encode_design
from foldwise.operators.ranking import rank_rows
from foldwise.plans.abundance_analysis import AbundanceAnalysis

CONTRAST = ("cohort_id string, numerator string, denominator string, feature_id string, log2_fc double, lfc_se double, "
            "p_adj double")


@pytest.fixture
def many_ranges(spark):
    """Small shuffles stay in several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_over_several_ranges(many_ranges):
    rng = np.random.default_rng(5)
    rows = [("big" if i % 10 else "small", f"f{i:03}", None if i % 7 == 0 else float(rng.integers(0, 20))) for i in range(600)]
    df = many_ranges.createDataFrame(rows, "family string, feature_id string, x double")
    order = [F.col("x").asc_nulls_last(), "feature_id"]
    got = {(r.family, r.feature_id): (r["rank"], r.n) for r in rank_rows(df, ["family"], order, total="n").collect()}
    shared = {(r.family, r.x): r["rank"] for r in rank_rows(df.dropna(), ["family"], ["x"], ties_last=True).collect()}
    for family in ("big", "small"):
        own = sorted((r for r in rows if r[0] == family), key=lambda r: (r[2] is None, r[2] or 0.0, r[1]))
        assert [got[family, r[1]] for r in own] == [(k, len(own)) for k in range(1, len(own) + 1)]
        values = [r[2] for r in own if r[2] is not None]
        assert all(shared[family, x] == sum(v <= x for v in values) for x in values)


def test_numbers_in_text(spark):
    texts = [" 7.5 ", "-1e2", ".5", "3.", "7.5f", "NaN", "inf", "1e999", "", None, "0x1p3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(number("t").alias("v"))
    assert [r.v for r in df.collect()] == [7.5, -100.0, 0.5, 3.0, None, None, None, None, None, None, None]


def test_design_columns_follow_the_formula(spark):
    samples = spark.createDataFrame([("s1", "b", "x", 7.5), ("s2", "a", "y", 6.0), ("s3", "c", "y", 9.0)],
                                    "sample_id string, treatment string, cell string, quality double")
    members = samples.select(F.lit("c").alias("cohort_id"), "sample_id")
    design = encode_design(members, samples, ["treatment", "quality", "cell", "treatment:quality"], ("quality",))
    terms = {r.pos: r.term for r in design.collect()}
    assert [terms[k] for k in sorted(terms)] == ["(Intercept)", "treatmentb", "treatmentc", "quality", "celly",
                                                 "treatmentb:quality", "treatmentc:quality"]
    assert {r.sample_id: r.value for r in design.collect() if r.term == "treatmentb:quality"} == {"s1": 7.5, "s2": 0, "s3": 0}


def test_untestable_designs_are_errors(spark):
    sheet = spark.createDataFrame([(f"s{i}", f"q/s{i}", "ab"[i % 2], "xy"[i % 2]) for i in range(6)],
                                  "sample string, path string, condition string, twin string")
    with pytest.raises(ValueError, match="depend on each other"):
        AbundanceAnalysis(sheet, None, formula="condition + twin").models
    with pytest.raises(ValueError, match="more than the intercept"):
        AbundanceAnalysis(sheet, None, formula="1").wald


def test_covariates_that_explain_a_component(spark):
    score = [1.0, 2.0, 4.0, 3.0, 9.0]
    scores = spark.createDataFrame([(f"s{i}", 1, v) for i, v in enumerate(score)], "sample_id string, component int, score double")
    samples = spark.createDataFrame([("s0", "a", "k", "1"), ("s1", "a", "k", "2"), ("s2", "b", "k", "3"), ("s3", "b", "k", "n/a"),
                                     ("s4", None, "k", "5")], "sample_id string, g string, same string, q string")
    got = {r.covariate: r for r in explained_by_covariates(scores, samples, ["g", "same"], ["q"]).collect()}
    g, same, q = got["g"], got["same"], got["q"]
    assert (g.n_samples, g.df) == (4, 1) and math.isclose(g.r_squared, 0.8)
    # With 1 and 2 degrees of freedom, F = 8 is t = sqrt(8): p = 1 - t / sqrt(t * t + 2).
    assert math.isclose(g.p_value, 1 - math.sqrt(0.8), rel_tol=1e-9)
    assert (same.n_samples, same.df, same.r_squared, same.p_value) == (5, 0, None, None)
    r = np.corrcoef([1, 2, 3, 5], [1, 2, 4, 9])[0, 1]
    assert (q.n_samples, q.df) == (4, 1) and math.isclose(q.r_squared, r * r, rel_tol=1e-9)


def test_effects_combined_over_cohorts(spark):
    rows = [("serie=1", "a", "b", "f", 2.0, 0.5, 0.01), ("serie=2", "a", "b", "f", 1.0, 1.0, 0.04),
            ("serie=1", "a", "b", "g", 2.0, 0.5, 0.01), ("serie=2", "a", "b", "g", -2.0, 0.5, 0.01),
            ("serie=3", "a", "b", "g", 2.0, 0.5, 0.01), ("serie=3", "a", "b", "f", None, None, None),
            ("time_point=1", "a", "b", "f", 2.0, 0.5, None)]
    got = {(r.grouping, r.feature_id): r for r in combine_cohorts(spark.createDataFrame(rows, CONTRAST)).collect()}
    f = got["serie", "f"]
    assert f.n_cohorts == 2 and f.replicated and math.isclose(f.log2_fc, 1.8) and math.isclose(f.lfc_se, 1 / math.sqrt(5))
    assert math.isclose(f.heterogeneity, 4 * 0.04 + 0.64)
    assert math.isclose(f.p_value, math.erfc(1.8 * math.sqrt(5) / math.sqrt(2)), rel_tol=1e-6)
    assert not got["serie", "g"].replicated
    alone = got["time_point", "f"]
    assert (alone.n_cohorts, alone.heterogeneity, alone.replicated) == (1, 0.0, False)


def test_effects_of_counts_and_abundances(spark):
    rows = [("c", "a", "b", "g1", 1.5, 0.5, 0.01), ("c", "a", "b", "g2", 1.0, 0.5, 0.2), ("c", "a", "b", "g9", 1.0, 0.5, 0.2),
            ("c", "a", "x", "g1", 1.0, 0.5, 0.2), ("c", "a", "b", "g3", None, None, None)]
    genes = spark.createDataFrame([("g1", "s1", 7.5), ("g1", "s2", 3.5), ("g1", "s3", 0.5), ("g2", "s3", 1.5), ("g3", "s1", 1.0)],
                                  "gene_id string, sample_id string, est_counts double")
    members = spark.createDataFrame([("c", "s1", "a"), ("c", "s2", "a"), ("c", "s3", "b"), ("c", "s4", "b")],
                                    "cohort_id string, sample_id string, condition string")
    matched, one_sided, without = compare_with_abundances(spark.createDataFrame(rows, CONTRAST), genes, members)
    got = {r.gene_id: r for r in matched.collect()}
    assert set(got) == {"g1", "g2"}
    assert math.isclose(got["g1"].abundance_log2_fc, 2.5 - (0 - 1) / 2) and got["g1"].same_direction
    assert math.isclose(got["g2"].abundance_log2_fc, -1 - (1 - 1) / 2) and not got["g2"].same_direction
    assert {tuple(r) for r in one_sided.collect()} == {("g9", "counts"), ("g3", "abundances")}
    assert [(r.numerator, r.denominator) for r in without.collect()] == [("a", "x")]
