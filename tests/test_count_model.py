"""The count model on a small made-up study, against dense searches and brute force."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import nb_kernels as K
from foldwise.operators import qc
from foldwise.operators.quantiles import exact_median
from foldwise.plans.count_analysis import CountAnalysis

# Counts so uneven that reweighting swings between two points: samples, dispersion, size factors.
HARD = [([7431, 12553, 0, 108219, 2, 480999], 0.01738595561568112, [0.587, 1.584, 2.868, 2.143, 0.872, 0.156]),
        ([0, 2563, 1648, 10, 0, 3558], 3.5146830125982764, [1.078, 1.315, 3.034, 1.163, 0.289, 0.316])]


def _likelihood(beta, y, s, x, alpha):
    mu = s * np.exp(x @ beta)
    return float((y * np.log(mu) - (y + 1 / alpha) * np.log1p(alpha * mu)).sum() - 0.5 * K.RIDGE_LOG2 / K.LN2**2 * (beta**2).sum())


@pytest.mark.parametrize("y, alpha, s", HARD)
def test_a_hard_feature_reaches_the_best_point_of_a_dense_search(y, alpha, s):
    y, s, x = np.array(y, float), np.array(s), K.design_from_levels(np.array([1, 1, 1, 2, 2, 2]), 2)
    beta, _cov, _hat, _mu, status, _ = K.fit_glm(y[None], s, x, np.array([alpha]))
    assert K.FIT_STATUS[status[0]] == "newton"
    best, width = np.array([8.0, 0.0]), 16.0
    while width > 1e-7:
        grid = [best + width * np.array(d) for d in itertools.product(np.linspace(-1, 1, 21), repeat=2)]
        best = max(grid, key=lambda b: _likelihood(b, y, s, x, alpha))
        width /= 4
    assert np.allclose(beta[0], best, atol=1e-4)
    assert _likelihood(beta[0], y, s, x, alpha) >= _likelihood(best, y, s, x, alpha) - 1e-7


def test_regularised_logs_are_the_maximum_of_their_likelihood():
    rng = np.random.default_rng(3)
    y = np.vstack([rng.poisson(60, (4, 6)), [0, 0, 9000, 1, 0, 400000], [0] * 6]).astype(float)
    s, disp, prior = np.array([0.5, 1.0, 1.5, 1.0, 0.8, 1.2]), 0.2, 0.7
    values, status = K.rlog_fit(y, s, disp, prior)
    assert set(status) <= {0, 1} and status[4] == 1 and (values[5] == 0).all()
    lam = 1 / prior / K.LN2**2
    for row, got in zip(y[:5], values[:5] * K.LN2):
        slope = (row - s * np.exp(got)) / (1 + disp * s * np.exp(got))
        start = got.mean() - slope.sum() / lam / len(row)  # the intercept, from the sum of the sample effects
        assert np.allclose(slope, lam * (got - start), atol=1e-3 * max(1, np.abs(slope).max()))


def _study(spark, conditions):
    rng = np.random.default_rng(5)
    sheet = [(f"L{i}", f"f{i}", c, "day1", None) for i, c in enumerate(conditions)]
    means = np.exp(rng.normal(5, 1, 60))
    lines = [(f"f{i}", f"g{k:02d}", int(rng.poisson(m * (4 if c == "b" and k < 5 else 1) * rng.gamma(10, 0.1))))
             for i, c in enumerate(conditions) for k, m in enumerate(means)]
    lines += [(f"f{i}", "none", 0) for i in range(len(conditions))]
    return CountAnalysis(
        spark.createDataFrame(sheet, "sample_name string, file_name string, condition string, time_point string, serie string"),
        spark.createDataFrame(lines, "file_name string, feature_id string, raw_count bigint"))


def test_a_sample_without_condition_stays_out_of_the_model(spark):
    a = _study(spark, ["a", "a", " ", "a", "b", "b", "b"])
    assert [(r.sample_id, r.reason) for r in a.unlabelled.collect()] == [("L2", "no_condition")]
    y = np.array([r.counts for r in a.packed.orderBy("feature_id").collect()], float)[:, [0, 1, 3, 4, 5, 6]]
    s = np.array([r.size_factor for r in a.size_factors.orderBy("sample_id").collect()])[[0, 1, 3, 4, 5, 6]]
    want, _, _, _, _, _ = K.gene_dispersion(y, s, np.array([1, 1, 1, 2, 2, 2]), 2)
    got = [r.disp_gene for r in a.gene_dispersions.orderBy("feature_id").collect()]
    assert np.allclose([math.nan if g is None else g for g in got], want, equal_nan=True)
    assert {r.sample_id for r in a.rlog.select("sample_id").distinct().collect()} == {f"L{i}" for i in (0, 1, 3, 4, 5, 6)}
    rows = a.results.collect()
    assert {(r.fit_status, r.dispersion_design) for r in rows if r.feature_id != "none"} == {("reweighting", "conditions")}
    assert [r.fit_status for r in rows if r.feature_id == "none"] == [None]


def test_a_cohort_without_replicates_is_marked_and_its_pair_listed(spark):
    a = _study(spark, ["a", "b"])
    assert {r.dispersion_design for r in a.results.collect()} == {"intercept_only"}
    overview = a.hit_overview.collect()
    assert [(r.numerator, r.denominator) for r in overview] == [("a", "b")] and overview[0].n_significant is not None


def test_regularised_totals_leave_out_features_that_are_not_expressed(spark):
    a = _study(spark, ["a", "a", "b", "b"])
    values = {(r.feature_id, r.sample_id): r.rlog for r in a.rlog.collect()}
    samples = sorted({s for _, s in values})
    shown = [f for f in {f for f, _ in values} if sum(values[f, s] for s in samples) > 0]
    totals = {r.sample_id: r.rlog_total for r in a.rlog_totals.collect()}
    assert len(shown) == 60 and np.allclose([totals[s] for s in samples], [sum(values[f, s] for f in shown) for s in samples])


def _merges(points, names):
    """Complete linkage by brute force: heights and the samples of every merged cluster."""
    clusters, out = [frozenset([n]) for n in names], []
    d = {(a, b): float(np.linalg.norm(points[i] - points[j])) for i, a in enumerate(names) for j, b in enumerate(names)}
    while len(clusters) > 1:
        height, x, y = min(((max(d[a, b] for a in x for b in y), x, y) for x, y in itertools.combinations(clusters, 2)), key=lambda t: t[0])
        clusters = [c for c in clusters if c not in (x, y)] + [x | y]
        out.append((height, x | y, {x, y}))
    return out


def test_clustering_merges_one_closest_pair_after_another(spark):
    rng = np.random.default_rng(9)
    cohorts = {"c1": rng.normal(size=(17, 3)), "c2": rng.normal(size=(5, 2)), "line": np.cumsum(1.1 ** np.arange(9))[:, None], "one": np.zeros((1, 1))}
    rows = [(c, f"s{i:02d}", f"s{j:02d}", float(np.linalg.norm(p[i] - p[j]))) for c, p in cohorts.items() for i in range(len(p)) for j in range(len(p))]
    found = qc.cluster_samples(spark.createDataFrame(rows, "cohort_id string, sample_a string, sample_b string, distance double")).collect()
    for c, p in cohorts.items():
        want = _merges(p, [f"s{i:02d}" for i in range(len(p))])
        got = sorted((r for r in found if r.cohort_id == c), key=lambda r: r.step)
        made = {f"cluster{r.step}": frozenset(r.leaf_order.split(",")) for r in got}
        assert [r.step for r in got] == list(range(1, len(p)))
        for r, (height, members, parts) in zip(got, want):
            assert math.isclose(r.height, height) and made[f"cluster{r.step}"] == members
            assert {made.get(x, frozenset([x])) for x in (r.left_id, r.right_id)} == parts


def test_main_components_of_many_samples_match_numpy(spark):
    rng = np.random.default_rng(11)
    z = rng.normal(size=(300, 40)) + np.outer(rng.normal(size=300), np.linspace(-2, 2, 40)) + np.outer(rng.normal(size=300), np.sin(np.arange(40)))
    packed = spark.createDataFrame([("c", f"f{i}", r.tolist()) for i, r in enumerate(z)], "cohort_id string, feature_id string, v array<double>").repartition(5)
    pcs = {r.component: r for r in qc.principal_components(qc.gram(packed, "v")).collect()}
    z = z - z.mean(axis=1, keepdims=True)
    values, vectors = np.linalg.eigh(z.T @ z)
    for k in (1, 2):
        u = vectors[:, -k] * np.sign(vectors[np.abs(vectors[:, -k]).argmax(), -k])
        assert math.isclose(pcs[k].eigenvalue, values[-k], rel_tol=1e-9)
        assert np.allclose(pcs[k].scores, u * math.sqrt(values[-k]), atol=1e-7)
    shares = [r.percent for r in qc.explained_variance(qc.gram(packed, "v")).orderBy("component").collect()]
    assert len(shares) == 39 and np.allclose(shares, 100 * values[::-1][:39] / values.sum())


def test_medians_of_large_and_tied_groups_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {"wide": rng.normal(size=60_001), "even": rng.normal(size=50_000), "tied": rng.integers(0, 3, 30_000).astype(float),
              "two": np.array([1.0, 4.0]), "one": np.array([7.0])}
    rows = spark.createDataFrame([(k, float(x)) for k, v in groups.items() for x in v] + [("none", None)], "k string, x double").repartition(7)
    got = {r.k: r.median for r in exact_median(rows, ["k"], "x").collect()}
    assert got == {k: float(np.median(v)) for k, v in groups.items()}
    assert rows.filter(F.col("k") == "none").transform(exact_median, ["k"], "x").count() == 0
