"""Outlying counts, replicate reductions, time points and the order of written tables."""
from __future__ import annotations

import numpy as np

from foldwise.operators.nb_kernels import OUTLIER_ACTIONS, fit_cohort
from foldwise.sinks import writers as W
from foldwise.sources import abundances as A


def _fit(small_level_outlier: bool, large_level_outlier: bool):
    """One made-up feature with 7 and 4 replicates per level and up to one extreme count in each."""
    y = np.array([[98, 103, 95, 110, 101, 99, 104, 97, 105, 100, 102]], dtype=float)
    if large_level_outlier:
        y[0, 2] = 60000
    if small_level_outlier:
        y[0, 8] = 60000
    level = np.array([1] * 7 + [2] * 4)
    disp = np.array([0.01])
    return fit_cohort(y, np.ones(11), level, 2, disp, disp, 0.01, 0.25, 0.25)


def test_outlier_in_small_level_removes_the_p_value_also_beside_a_replaced_one():
    assert not _fit(False, False)["cooks_outlier"][0]
    alone, both, large = _fit(True, False), _fit(True, True), _fit(False, True)
    assert alone["cooks_outlier"][0] and not alone["replaced"][0]
    assert both["cooks_outlier"][0] and both["replaced"][0]
    assert large["replaced"][0] and not large["cooks_outlier"][0]
    actions = [OUTLIER_ACTIONS[a] for a in both["action"][0]]
    assert actions[2] == "replaced" and actions[8] == "p_value_removed"


def test_cap_keeps_the_smallest_replicate_numbers_of_each_directory(spark):
    rows = [("d1", b, "t", float(b)) for b in (9, 0, 4, 7)] + [("d2", 3, "t", 1.0)]
    boot = spark.createDataFrame(rows, "sample_dir string, bootstrap_id int, target_id string, est_counts double")
    samples = spark.createDataFrame([("s1", "d1"), ("s2", "d2")], "sample_id string, path string")
    kept = A.sample_replicates(samples, A.cap_bootstraps(boot, 2)).collect()
    assert sorted((r.sample_id, r.bootstrap_id) for r in kept) == [("s1", 0), ("s1", 4), ("s2", 3)]


def test_time_points_come_from_the_count_sheet(spark):
    sheet = spark.createDataFrame([("a ", "p1"), ("b", "p2"), ("c", "p3")], "sample string, path string")
    counts = spark.createDataFrame([("a", "f1", "x", "day1 ", "R1"), ("b", "f2", "x", None, "R1")],
                                   "sample_name string, file_name string, condition string, time_point string, serie string")
    got = {r.path: r.time_point for r in A.with_time_points(sheet, counts).collect()}
    assert got == {"p1": "day1", "p2": None, "p3": None}


def test_tables_are_written_in_order_over_several_files(spark, tmp_path):
    rows = spark.range(5000).selectExpr("'all' AS cohort_id", "lpad(cast((id * 7919) % 5000 AS string), 5, '0') AS feature_id",
                                        "cast(id AS double) AS rss").repartition(8)
    back = W.write_fit_summary(rows, str(tmp_path))
    assert sorted(back.collect()) == sorted(rows.collect())
    lines = [line.split("\t")[1] for f in sorted((tmp_path / "fits_summary").glob("part-*"))
             for line in f.read_text().splitlines()[1:]]
    assert lines == sorted(lines) and len(lines) == 5000


def test_report_rows_are_ranked_and_empty_tiers_are_titled(spark, tmp_path):
    rows = spark.range(300).selectExpr(
        "'c' AS cohort_id", "'x' AS numerator", "'y' AS denominator", "'all' AS section", "cast(300 - id AS int) AS rank",
        "concat('g', id) AS feature_id", *[f"0.5D AS {c}" for c in ("base_mean", "log2_fc", "lfc_se", "stat", "p_value", "p_adj")])
    pairs = spark.createDataFrame([("c", "x", "y"), ("c", "x", "z")], "cohort_id string, numerator string, denominator string")
    W.write_contrast_report(rows.repartition(8), pairs, str(tmp_path))
    part, = (tmp_path / "rows/cohort_id=c/pair=x_vs_y/section=all").glob("part-*")
    assert [int(line.split("\t")[0]) for line in part.read_text().splitlines()[1:]] == list(range(1, 301))
    titles, = (tmp_path / "titles/cohort_id=c/pair=x_vs_y").glob("part-*")
    assert len(titles.read_text().splitlines()) == 4
    titles, = (tmp_path / "titles/cohort_id=c/pair=x_vs_z").glob("part-*")  # a pair without any complete result
    assert [line.split("\t")[-1] for line in titles.read_text().splitlines()[1:]] == ["0", "0", "0"]
