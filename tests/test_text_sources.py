"""Text readers: small study files written by the test, read back through Spark."""

import os

from foldwise.plans.count_analysis import CountAnalysis
from foldwise.sources import text_files as TF


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_sample_sheet_splits_on_runs_of_blanks(spark, tmp_path):
    p = str(tmp_path / "sheet.txt")
    _write(p, "sample_name  file_name\tcondition time_point serie\n"
              "L1 a.txt ctrl day1 R1\n"
              "\n"
              "L2\t\tsub/b.txt   hypoxia day7  R2  \n")
    got = sorted(tuple(r) for r in TF.read_sample_sheet(spark, p).collect())
    assert got == [("L1", "a.txt", "ctrl", "day1", "R1"), ("L2", "sub/b.txt", "hypoxia", "day7", "R2")]


def test_count_files_keep_relative_names_and_odd_lines(spark, tmp_path):
    base = str(tmp_path / "counts")
    _write(f"{base}/a.txt", "G1\t10\r\nG2\t0\r\n__no_feature\t5\r\n")
    _write(f"{base}/sub/b.txt", "G1\t7\nG2\tNA\nG2\tNA\nG3\t2.5\n")
    got = sorted(TF.read_count_files(spark, base).collect(), key=lambda r: (r.file_name, r.feature_id, str(r.raw_count)))
    assert [tuple(r) for r in got] == [
        ("a.txt", "G1", 10), ("a.txt", "G2", 0), ("a.txt", "__no_feature", 5),
        ("sub/b.txt", "G1", 7), ("sub/b.txt", "G2", None), ("sub/b.txt", "G2", None), ("sub/b.txt", "G3", None),
    ]
    only_a = TF.read_count_files(spark, base, pattern="a.txt").select("file_name").distinct().collect()
    assert [r.file_name for r in only_a] == ["a.txt"]


def test_quantification_dirs(spark, tmp_path):
    base = str(tmp_path / "study")
    head = "target_id\tlength\teff_length\test_counts\ttpm\n"
    _write(f"{base}/quant/S1/abundance.tsv", head + "T1\t100\t80.5\t12\t600000\nERCC-1\t50\t30\t0\t400000\n")
    _write(f"{base}/quant/S2/abundance.tsv", head + "T1\t100\t81\t3.5\t1000000\n")
    for k, c in [(0, 11), (1, 13), (10, 9)]:
        _write(f"{base}/quant/S1/bs_abundance_{k}.tsv", head + f"T1\t100\t80.5\t{c}\t1000000\n")
    _write(f"{base}/quant/S1/run_info.json", "{}")
    ab = sorted(tuple(r) for r in TF.read_abundance_dirs(spark, base).collect())
    assert ab == [("quant/S1", "ERCC-1", 50, 30.0, 0.0, 400000.0), ("quant/S1", "T1", 100, 80.5, 12.0, 600000.0),
                  ("quant/S2", "T1", 100, 81.0, 3.5, 1000000.0)]
    bs = sorted(tuple(r) for r in TF.read_bootstrap_dirs(spark, base).collect())
    assert bs == [("quant/S1", 0, "T1", 11.0, 1e6), ("quant/S1", 1, "T1", 13.0, 1e6), ("quant/S1", 10, "T1", 9.0, 1e6)]


def test_annotation_keeps_text_columns(spark, tmp_path):
    p = str(tmp_path / "t2g.tsv")
    _write(p, "target_id\tens_gene\ttranscript_name\tgene_name\nT1.1\tG1\tA-201\tA\nT2.1\tG1\tA-202\t\n")
    got = sorted(tuple(r) for r in TF.read_annotation(spark, p).collect())
    assert got == [("T1.1", "G1", "A-201", "A"), ("T2.1", "G1", "A-202", None)]


def test_count_ingest_is_the_same_from_text_and_from_tables(spark, tmp_path):
    genes = [f"G{i}" for i in range(6)]
    files = {"L1": "a.txt", "L2": "b.txt", "L3": "deep/c.txt", "L4": "d.txt"}
    sheet_rows = [("L1", "a.txt", "ctrl", "day1", "R1"), ("L2", "b.txt", "ctrl", "day1", "R2"),
                  ("L3", "deep/c.txt", "hypoxia", "day1", "R1"), ("L4", "d.txt", "hypoxia", "day1", "R2")]
    lines = []
    for j, (s, f) in enumerate(files.items()):
        for i, g in enumerate(genes):
            if (i + j) % 5 != 4:  # some features absent from some files
                lines.append((f, g, (i + 1) * (j + 2)))
        lines.append((f, "__ambiguous", 3))
    lines.append(("b.txt", "G0", 99))  # a second, different line for one feature
    base = str(tmp_path / "counts")
    for f in files.values():
        _write(f"{base}/{f}", "".join(f"{g}\t{c}\n" for ff, g, c in lines if ff == f))
    sheet_path = str(tmp_path / "sheet.txt")
    _write(sheet_path, "sample_name file_name condition time_point serie\n"
           + "".join(" ".join(r) + "\n" for r in sheet_rows))
    from_text = CountAnalysis(TF.read_sample_sheet(spark, sheet_path), TF.read_count_files(spark, base))
    sheet_df = spark.createDataFrame(sheet_rows, "sample_name string, file_name string, condition string, "
                                                 "time_point string, serie string")
    lines_df = spark.createDataFrame(lines, "file_name string, feature_id string, raw_count bigint")
    from_tables = CountAnalysis(sheet_df, lines_df)
    cols = ["sample_id", "feature_id", "raw_count"]
    a = sorted(tuple(r) for r in from_text.counts.select(*cols).collect())
    b = sorted(tuple(r) for r in from_tables.counts.select(*cols).collect())
    assert a == b and len(a) > 0
    assert ("L2", "G0") not in {(s, g) for s, g, _ in a}


def test_study_tables_read_from_a_uri(spark, tmp_path):
    from foldwise.sources import tables as TB

    df = spark.createDataFrame([("L1", "a.txt")], "sample_name string, file_name string")
    df.write.parquet(str(tmp_path / "count_sheet.parquet"))
    df.write.parquet(str(tmp_path / "count_lines"))
    uri = "file://" + str(tmp_path)
    assert TB.read_table(spark, uri, TB.COUNT_SHEET).count() == 1
    assert TB.read_table(spark, uri, TB.COUNT_LINES).count() == 1
    assert TB.read_table(spark, str(tmp_path), TB.COUNT_LINES).count() == 1
