"""Small hand-built cases with values derived from the published formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import fdr, reports
from foldwise.operators import nb_kernels as K
from foldwise.operators import qc
from foldwise.operators.normalization import median_of_ratios
from foldwise.operators.quantiles import weighted_quantile
from foldwise.sources import abundances


def test_bh_with_tie_and_null(spark):
    ps = [0.005, 0.01, 0.03, 0.03, 0.04, 0.5, None]
    df = spark.createDataFrame([("f", f"g{i}", p) for i, p in enumerate(ps)], "fam string, feature_id string, p_value double")
    got = {r.feature_id: r.p_adj for r in fdr.adjust_fdr(df, ["fam"]).collect()}
    want = [0.03, 0.03, 0.045, 0.045, 0.048, 0.5, None]
    for i, w in enumerate(want):
        g = got[f"g{i}"]
        assert (g is None and w is None) or abs(g - w) < 1e-12


def test_bh_matches_bruteforce_on_random_families(spark):
    rng = np.random.default_rng(3)
    rows = [(f"fam{k}", f"g{i}", float(rng.uniform() ** 3)) for k in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "fam string, feature_id string, p_value double")
    got = {(r.fam, r.feature_id): r.p_adj for r in fdr.adjust_fdr(df, ["fam"]).collect()}
    for k in range(3):
        fam = [(f, p) for (fm, f, p) in rows if fm == f"fam{k}"]
        n = len(fam)
        for f, p in fam:
            q = min(1.0, min(n * p2 / sum(1 for _, p3 in fam if p3 <= p2) for _, p2 in fam if p2 >= p))
            assert abs(got[(f"fam{k}", f)] - q) < 1e-12


def test_size_factors_small_case(spark):
    counts = {"g1": [10, 20, 40, 80], "g2": [100, 200, 400, 800], "g3": [5, 10, 20, 40], "g4": [10, 20, 160, 320],
              "g5": [0, 3, 0, 6], "g6": [0, 0, 0, 0]}
    rows = [("c", f"s{j + 1}", g, float(v[j])) for g, v in counts.items() for j in range(4)]
    long = spark.createDataFrame(rows, "cohort_id string, sample_id string, feature_id string, raw_count double")
    sizes = spark.createDataFrame([("c", 4)], "cohort_id string, n int")
    got = {r.sample_id: r.size_factor for r in median_of_ratios(long, "raw_count", sizes).collect()}
    for s, w in zip(["s1", "s2", "s3", "s4"], [0.353553, 0.707107, 1.414214, 2.828427]):
        assert abs(got[s] - w) < 1e-6


@pytest.mark.parametrize("lfc,padj,tier", [
    (1.0, 0.05, "significant"), (-1.0, 0.05, "significant"), (0.584963, 0.1, "sub_significant"),
    (math.log2(1.5), 0.1, "none"), (0.7, 0.05, "none"), (2.0, 0.07, "none"), (3.0, 1e-8, "significant"),
])
def test_tier_boundaries(spark, lfc, padj, tier):
    df = spark.createDataFrame([(lfc, padj)], "log2_fc double, p_adj double")
    assert df.select(reports.tier().alias("t")).first().t == tier


def test_off_scale_clamp(spark):
    rows = [("c", "a", "b", "f1", 3.0, 1e-8), ("c", "a", "b", "f2", 3.0, 1e-12), ("c", "a", "b", "f3", 0.7, 1e-12)]
    df = spark.createDataFrame(rows, "cohort_id string, numerator string, denominator string, feature_id string, log2_fc double, p_adj double")
    got = reports.off_scale_hits(df).collect()
    assert [r.feature_id for r in got] == ["f2"] and got[0].p_adj == 1e-8 and got[0].p_adj_exact < 1e-8


def test_volcano_heights_of_abundance_tests(spark):
    rows = [("c", "t", "ERCC-1", 2.0, 1e-3), ("c", "t", "f2", -1.0, 0.0), ("c", "t", "f3", 0.0, 1.0), ("c", "t", "f4", None, None)]
    df = spark.createDataFrame(rows, "cohort_id string, term string, feature_id string, b double, q_value double")
    got = {r.feature_id: r for r in reports.volcano_table_abundance(df).collect()}
    heights = [got[f].neg_log10_q for f in ("ERCC-1", "f2", "f3", "f4")]
    assert heights[:3] == pytest.approx([3, 300, 0]) and heights[3] is None
    assert [got[f].direction for f in ("ERCC-1", "f2", "f3", "f4")] == ["up", "down", None, None]
    assert [got[f].spike_in for f in ("ERCC-1", "f2", "f3", "f4")] == [True, False, False, False]


def test_nb_fit_and_contrast_fixture():
    y = np.array([[10, 20, 50, 70]])
    x = K.design_from_levels(np.array([1, 1, 2, 2]), 2)
    beta, cov, _, _, status, _ = K.fit_glm(y, np.ones(4), x, np.array([0.1]))
    lfc = -(beta[0, 1] / K.LN2)
    se = math.sqrt(cov[0, 1, 1]) / K.LN2
    assert abs(lfc + 2.0) < 1e-6 and abs(se - 0.543011) < 1e-5 and K.FIT_STATUS[status[0]] == "reweighting"
    assert abs(math.erfc(abs(lfc / se) / math.sqrt(2)) - 0.000230353) < 1e-8


def test_gene_dispersion_is_the_grid_maximum():
    rng = np.random.default_rng(1)
    y = rng.negative_binomial(5, 5 / (5 + 50.0), size=(20, 6)).astype(float)
    s = np.ones(6)
    lev = np.array([1, 1, 1, 2, 2, 2])
    est, init, *_ = K.gene_dispersion(y, s, lev, 2)
    x = K.design_from_levels(lev, 2)
    mu = np.maximum(K.group_mean_mu(y, s, lev, 2), K.MIN_MU)
    grid = np.linspace(math.log(1e-9), math.log(10), 4000)
    vals = np.stack([K.adjusted_profile_ll(np.full(20, g), y, mu, x) for g in grid], axis=1)
    at_est = K.adjusted_profile_ll(np.log(est), y, mu, x)
    # The estimate reaches the grid maximum, or keeps the initial value when the gain is negligible.
    reached = at_est >= vals.max(axis=1) - 1e-6 * np.abs(vals.max(axis=1))
    kept = np.isclose(est, init)
    assert np.all(reached | kept)


def test_distances_and_clustering(spark):
    vals = {"a": [0.0, 0.0], "b": [3.0, 4.0], "c": [12.0, 5.0]}
    packed = spark.createDataFrame([("c1", "f1", [0.0, 3.0, 12.0]), ("c1", "f2", [0.0, 4.0, 5.0])],
                                   "cohort_id string, feature_id string, rlog array<double>")
    meta = spark.createDataFrame([("c1", list(vals))], "cohort_id string, sample_ids array<string>")
    d = qc.distances(qc.gram(packed, "rlog"), meta)
    got = {(r.sample_a, r.sample_b): r.distance for r in d.collect()}
    assert abs(got[("a", "b")] - 5) < 1e-9 and abs(got[("a", "c")] - 13) < 1e-9 and abs(got[("b", "c")] - 9.055385) < 1e-6
    merges = qc.cluster_samples(d).orderBy("step").collect()
    assert [round(m.height, 6) for m in merges] == [5.0, 13.0]
    assert merges[-1].leaf_order in ("c,a,b", "a,b,c")


def test_pca_eigenvalues_scaled(spark):
    packed = spark.createDataFrame([("c1", "f1", [0.0, 3.0, 12.0]), ("c1", "f2", [0.0, 4.0, 5.0])],
                                   "cohort_id string, feature_id string, v array<double>")
    pcs = qc.principal_components(qc.gram(packed, "v", scale=True)).select("component", "eigenvalue").distinct().collect()
    ev = sorted((r.eigenvalue / 3 for r in pcs), reverse=True)
    assert abs(ev[0] - 1.817057) < 1e-6 and abs(ev[1] - 0.182943) < 1e-6


def test_weighted_quantile_matches_bruteforce(spark):
    rng = np.random.default_rng(5)
    x = rng.exponential(size=3000)
    w = rng.uniform(0.1, 2.0, size=3000)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, w)], "k string, x double, w double")
    got = weighted_quantile(df, ["k"], "x", "w", 0.95, buckets=32).first()["quantile"]
    order = np.argsort(x)
    xs, ws = x[order], w[order] * len(x) / w.sum()
    cw = np.cumsum(ws)
    pos = 1 + (len(x) - 1) * 0.95
    lo, hi = max(math.floor(pos), 1), min(math.floor(pos) + 1, len(x))
    def q(v):
        return xs[np.searchsorted(cw, v - 1e-9)]

    want = (1 - (pos % 1)) * q(lo) + (pos % 1) * q(hi)
    assert abs(got - want) < 1e-12


def _bh(p):
    """Benjamini-Hochberg by the definition, ties broken by position."""
    n = len(p)
    order = np.argsort(p, kind="stable")
    q = np.empty(n)
    running = 1.0
    for r in range(n, 0, -1):
        i = order[r - 1]
        running = min(running, n * p[i] / r)
        q[i] = running
    return q


def _independent_filter_bruteforce(means, ps, alpha=0.1, n_theta=50):
    """Every cutoff evaluated in full: BH on the features at or above it, most rejections win."""
    means = np.asarray(means, dtype=float)
    lower = float(np.mean(means == 0))
    upper = 0.95 if lower < 0.95 else 1.0
    best = None
    for k in range(n_theta):
        theta = lower + (upper - lower) * k / (n_theta - 1)
        cut = float(np.quantile(means, theta))
        keep = [i for i in range(len(means)) if means[i] >= cut and ps[i] is not None]
        q = _bh(np.array([ps[i] for i in keep])) if keep else np.array([])
        rej = int(np.sum(q < alpha))
        if best is None or rej > best[0]:
            best = (rej, cut, dict(zip(keep, q)))
    return best


def test_independent_filter_matches_bruteforce(spark):
    rng = np.random.default_rng(11)
    rows, want = [], {}
    for fam in range(4):
        n = 150
        means = np.round(rng.gamma(0.6, 40, n), 2)
        means[rng.uniform(size=n) < 0.15] = 0.0
        means[:3] = means[3]  # tied means at a possible cutoff
        signal = rng.uniform(size=n) < 0.25
        ps = np.where(signal, rng.uniform(size=n) ** 6, rng.uniform(size=n)).tolist()
        ps = [None if (i % 17 == 0) else p for i, p in enumerate(ps)]
        if fam == 3:
            ps = [None if p is None else 0.5 + p / 2 for p in ps]  # nothing to reject
        rej, cut, q = _independent_filter_bruteforce(means, ps)
        for i in range(n):
            rows.append((f"fam{fam}", f"g{i:03d}", float(means[i]), ps[i]))
            want[(f"fam{fam}", f"g{i:03d}")] = (q.get(i), cut)
    df = spark.createDataFrame(rows, "fam string, feature_id string, base_mean double, p_value double")
    got = fdr.independent_filter(df, ["fam"], alpha=0.1).collect()
    assert len(got) == len(rows)
    for r in got:
        q, cut = want[(r.fam, r.feature_id)]
        assert r.filter_threshold == pytest.approx(cut, rel=1e-12, abs=1e-12)
        if q is None:
            assert r.p_adj is None
        else:
            assert r.p_adj == pytest.approx(q, rel=1e-12)


def test_bootstrap_ingest_keeps_copies_once_and_rejects_differing_rows(spark):
    from foldwise.sources.abundances import read_bootstraps

    sheet = spark.createDataFrame([("S1", "q/S1"), ("S2", "q/S2")], "sample_id string, path string")
    rows = [
        ("q/S1", 0, "T1", 5.0, 10.0), ("q/S1", 0, "T1", 5.0, 10.0),  # exact copy: kept once
        ("q/S1", 0, "T2", 1.0, 2.0), ("q/S1", 0, "T2", 1.5, 2.0),  # differing rows: rejected
        ("q/S1", 1, "T1", 6.0, None), ("q/S1", 1, "T1", 6.0, 3.0),  # NULL against a value: rejected
        ("q/S2", 0, "T1", 0.0, None), ("q/S2", 0, "T1", 0.0, None),  # copies with a NULL: kept once
        ("q/S2", 1, "T1", 2.0, 4.0),
        ("q/S9", 0, "T1", 1.0, 1.0),  # a folder no sheet row names
    ]
    df = spark.createDataFrame(rows, "sample_dir string, bootstrap_id int, target_id string, est_counts double, tpm double")
    ing = read_bootstraps(sheet, df)
    got = sorted(tuple(r) for r in ing.clean.select("sample_id", "bootstrap_id", "feature_id", "est_counts", "tpm").collect())
    assert got == [("S1", 0, "T1", 5.0, 10.0), ("S2", 0, "T1", 0.0, None), ("S2", 1, "T1", 2.0, 4.0)]
    rej = sorted((r.reason, r.sample_dir, r.bootstrap_id, r.feature_id, r.est_counts) for r in ing.rejected.collect())
    assert rej == [("conflicting_rows", "q/S1", 0, "T2", 1.0), ("conflicting_rows", "q/S1", 0, "T2", 1.5),
                   ("conflicting_rows", "q/S1", 1, "T1", 6.0), ("conflicting_rows", "q/S1", 1, "T1", 6.0),
                   ("directory_without_sample", "q/S9", 0, "T1", 1.0)]


def test_replicates_are_read_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(abundances, "TASK_ROWS", 10)
    samples = spark.createDataFrame([("s", "d")], "sample_id string, path string")
    rows = spark.createDataFrame([("d", i % 5, f"t{i // 5}", 1.0, 2.0) for i in range(200)],
                                 "sample_dir string, bootstrap_id int, target_id string, est_counts double, tpm double")
    clean = abundances.read_bootstraps(samples, rows).clean
    assert clean.count() == 200 and clean.rdd.getNumPartitions() >= 20


def test_count_ingest_reasons(spark):
    from foldwise.sources.counts import read_counts

    sheet = spark.createDataFrame([("L1", "a.txt ", "ctrl", "day1", "R1")],
                                  "sample_name string, file_name string, condition string, time_point string, serie string")
    lines = [("a.txt", "G1", 4), ("a.txt", "G1", 4), ("a.txt", "G2", 1), ("a.txt", "G2", 2),
             ("a.txt", "G3", None), ("a.txt", "G3", None), ("a.txt", "G4", -1), ("a.txt", "G5", 3),
             ("a.txt", "G5", None), ("a.txt", "__too_low_aQual", 9), ("b.txt", "G1", 1)]
    df = spark.createDataFrame(lines, "file_name string, feature_id string, raw_count bigint")
    ing = read_counts(sheet, df)
    assert sorted(tuple(r) for r in ing.counts.select("sample_id", "feature_id", "raw_count").collect()) == [
        ("L1", "G1", 4)]
    reasons = {(r.feature_id, r.reason) for r in ing.rejected.collect()}
    assert reasons == {("G2", "conflicting_lines"), ("G3", "unreadable_count"), ("G4", "negative_count"),
                       ("G5", "conflicting_lines"), ("__too_low_aQual", "summary_row"), ("G1", "unknown_file")}
