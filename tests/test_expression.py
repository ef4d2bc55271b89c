"""Questions about genes, and saved analyses, against NumPy on the sf0.01 study and its odd copy."""

import itertools
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.abundance import gene_bootstraps, technical_variance
from foldwise.operators.design import encode_design, model_matrices
from foldwise.operators.expression import nearest_genes, without_factor_effects
from foldwise.plans import queries as Q
from foldwise.plans.abundance_analysis import AbundanceAnalysis
from foldwise.plans.oracles import ORACLES

from .compare import duck

BLANKS = " \t\r\n"


@pytest.fixture(params=["sf0.01", "odd"])
def study(request, data_root):
    return os.path.join(data_root, request.param)


def _sheet(study, column):
    """Column of each accepted sample: those with one distinct row."""
    cols, rows = duck(study, "SELECT * FROM abundance_sheet")
    rows = {tuple((v or "").strip(BLANKS) or None for v in r) for r in rows}
    by = defaultdict(list)
    for r in rows:
        by[r[cols.index("sample")]].append(r[cols.index(column)])
    return {s: v[0] for s, v in sorted(by.items(), key=lambda e: str(e[0])) if s is not None and len(v) == 1}


def _pairs(condition, least=1):
    names = [c for c in sorted(set(condition.values()) - {None}) if sum(v == c for v in condition.values()) >= least]
    return list(itertools.combinations(names, 2))


def _adjusted(p):
    order = sorted(p, key=p.get, reverse=True)
    out, low = {}, 1.0
    for k, key in enumerate(order):
        low = out[key] = min(low, p[key] * len(p) / (len(p) - k))
    return out


def _t_tail(t, df):
    """Two-sided tail of Student's t: the integral of cos^(df-1) from the angle of t on."""
    def area(low):
        a = np.linspace(low, math.pi / 2, 20001)
        return np.trapezoid(np.cos(a) ** (df - 1), a)

    return area(math.atan(abs(t) / math.sqrt(df))) / area(0.0)


def test_transcript_usage_shifts(spark, study):
    gene = {f: g for f, g, *_ in duck(study, ORACLES["annotation_ingest"])[1]}
    cols, rows = duck(study, ORACLES["abundance_ingest"])
    rows = [(r[cols.index("sample_id")], r[cols.index("feature_id")], r[cols.index("tpm")]) for r in rows]
    condition, tpm = _sheet(study, "condition"), defaultdict(dict)
    for s, f, x in rows:
        if gene.get(f) is not None:
            tpm[gene[f], f][s] = x
    members = defaultdict(list)
    for g, f in tpm:
        members[g].append(f)
    want = {}
    for g, own in members.items():
        total = {s: sum(tpm[g, f].get(s, 0) for f in own) for s in condition}
        for (a, b), f in itertools.product(_pairs(condition), own if len(own) > 1 else []):
            x, y = [np.array([tpm[g, f].get(s, 0) / total[s] for s in condition if condition[s] == c and total[s] > 0]) for c in (a, b)]
            if len(x) and len(y):
                p = None
                if len(x) > 1 and len(y) > 1 and max(np.ptp(x), np.ptp(y)) > 1e-12:
                    u, v = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
                    p = _t_tail((x.mean() - y.mean()) / math.sqrt(u + v), (u + v) ** 2 / (u * u / (len(x) - 1) + v * v / (len(y) - 1)))
                want[a, b, f] = (g, x.mean(), y.mean(), p)
    got = {(r.numerator, r.denominator, r.feature_id): r for r in Q.transcript_usage_shifts(spark, study).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    q = {k: v for pair in _pairs(condition) for k, v in _adjusted({k: w[3] for k, w in want.items() if k[:2] == pair and w[3] is not None}).items()}
    for k, (g, x, y, p) in want.items():
        r = got[k]
        assert r.gene_id == g and np.allclose([r.numerator_share, r.denominator_share, r.difference], [x, y, x - y], atol=1e-12)
        assert (r.p_value is None) == (p is None) and (p is None or np.allclose([r.p_value, r.q_value], [p, q[k]], atol=1e-6))


def _genes(study):
    """Log abundances of the genes that pass, in order of sample id."""
    samples = sorted(_sheet(study, "condition"))
    found = defaultdict(lambda: dict.fromkeys(samples, 0.0))
    for g, s, counts, _tpm, passes in duck(study, ORACLES["gene_aggregation"])[1]:
        if passes and g is not None:
            found[g][s] = counts
    return samples, {g: np.log(np.array(list(v.values())) + 0.5) for g, v in found.items()}


def test_factor_effects_are_removed_where_the_features_are(spark):
    samples = [("s1", "a", "x"), ("s2", "a", "y"), ("s3", "b", "x"), ("s4", "b", "y"), ("s5", "b", "z"), ("s6", "a", "z")]
    sheet = spark.createDataFrame(samples, "sample_id string, condition string, batch string").withColumn("cohort_id", F.lit("all"))
    model = model_matrices(encode_design(sheet, sheet, ["condition", "batch"])).filter("model = 'full'")
    values = np.random.default_rng(3).normal(size=(5, 6))
    values[1] = 2.0
    ids = ["f1", "f2", None, "f3", "f3"]  # without an id, and twice
    rows = spark.createDataFrame([("all", f, v.tolist()) for f, v in zip(ids, values)] + [(None, "f4", [1.0] * 6)],
                                 "cohort_id string, feature_id string, y array<double>")
    adjusted = without_factor_effects(rows, model, "batch")
    plan = adjusted._jdf.queryExecution().optimizedPlan().toString()
    # The cohort's one row goes to the features, however many there are.
    assert plan.count("rightHint=(strategy=broadcast)") == 1
    x = np.array([[c == "a", c == "b", b == "x", b == "y", b == "z"] for _s, c, b in samples], float)
    effects = np.linalg.lstsq(x, values.T, rcond=None)[0][2:]
    want = values - (x[:, 2:] @ (effects - effects.mean(axis=0))).T
    got = sorted((str(r.feature_id), r.y, r.adjusted) for r in adjusted.collect())
    expected = sorted((str(f), v.tolist(), w.tolist()) for f, v, w in zip(ids, values, want))
    assert [g[:2] for g in got] == [e[:2] for e in expected] and np.allclose([g[2] for g in got], [e[2] for e in expected])
    assert without_factor_effects(rows.limit(0), model, "batch").count() == 0


def test_neighbours_are_found_across_blocks(spark):
    y = np.random.default_rng(8).normal(size=(60, 6))
    y[11] = 3.0
    rows = spark.createDataFrame([(f"g{k:02d}", v.tolist()) for k, v in enumerate(y)], "gene_id string, y array<double>").repartition(4)
    r = np.corrcoef(np.delete(y, 11, axis=0))
    np.fill_diagonal(r, -2)
    got = {(x.gene_id, x["rank"]): x.correlation for x in nearest_genes(rows, 3).collect()}
    names = [f"g{k:02d}" for k in range(60) if k != 11]
    assert len(got) == 177 and all(math.isclose(got[g, n + 1], np.sort(r[k])[-1 - n]) for k, g in enumerate(names) for n in range(3))


def test_a_saved_analysis_answers_without_its_inputs(spark, data_root, tmp_path):
    a = AbundanceAnalysis.from_dir(spark, os.path.join(data_root, "sf0.01"))
    a.save(str(tmp_path / "first"), results=False)
    (tmp_path / "first").rename(tmp_path / "moved")
    b = AbundanceAnalysis.load(spark, str(tmp_path / "moved"))
    assert b.sheet is None and sorted(map(str, b.wald.collect())) == sorted(map(str, a.wald.collect()))
    forth, back = [{r.feature_id: r for r in b.contrast(*pair).collect()} for pair in (("hypoxia", "knockdown"), ("knockdown", "hypoxia"))]
    assert all(r.b == -back[f].b and r.q_value == back[f].q_value for f, r in forth.items()) and forth
    against_baseline = {r.feature_id: r for r in b.contrast("hypoxia", "ctrl").collect()}
    for r in a.wald.filter("term = 'conditionhypoxia'").collect():
        assert np.allclose([r.b, r.se_b, r.p_value], [getattr(against_baseline[r.feature_id], c) for c in ("b", "se_b", "p_value")])
    with pytest.raises(ValueError, match="nothing"):
        b.contrast("hypoxia", "nothing")


def test_replicates_of_genes_are_summed_once(spark):
    boot = spark.createDataFrame([("all", "s", i, t, v) for i in (1, 2) for t, v in (("a", 2.0 * i), ("b", 3.0), ("c", 9.0))],
                                 "cohort_id string, sample_id string, bootstrap_id int, feature_id string, value double")
    rows = spark.createDataFrame([("all", "s", "a", 100.0), ("all", "s", "b", 300.0), ("all", "s", "c", 50.0)],
                                 "cohort_id string, sample_id string, feature_id string, eff_length double")
    genes = spark.createDataFrame([("a", "g"), ("b", "g"), ("c", None)], "feature_id string, gene_id string")
    sums = gene_bootstraps(boot, rows, genes)
    assert {(r.bootstrap_id, r.feature_id): r.value for r in sums.collect()} == pytest.approx({(1, "g"): 6.0, (2, "g"): 10.0})
    assert all("gene_replicates" in f for f in sums.inputFiles())  # readers don't join and sum the replicates again


def test_replicates_combine_before_features_are_looked_up(spark, capsys):
    boot = spark.createDataFrame([("all", "s", i, f, float(i)) for i in range(3) for f in "ab"],
                                 "cohort_id string, sample_id string, bootstrap_id int, feature_id string, value double")
    features = spark.createDataFrame([("all", "a")], "cohort_id string, feature_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more features than a broadcast takes
    try:
        found = technical_variance(boot, features)
        found.explain()
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.feature_id, r.tech_var) for r in rows] == [("a", pytest.approx(np.var(np.log([0.5, 1.5, 2.5]), ddof=1)))]
    plan = capsys.readouterr().out
    assert 0 < plan.index("LeftSemi") < plan.index("var_samp")
