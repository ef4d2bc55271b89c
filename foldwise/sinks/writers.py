"""Writers for the analyses' outputs.

Text outputs are tab-separated with a header, missing values written as empty fields, one
folder per partition value (cohort, pair, term or section) instead of one file per loop
iteration. Every writer returns what it wrote, read back from storage.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import SUB_LFC

TSV = {"sep": "\t", "header": "true", "nullValue": "", "emptyValue": "", "quote": "\u0000"}

SECTION_TITLES = {
    "significant": "Significant: |log2 fold change| from 1, adjusted p up to 0.05",
    "sub_significant": f"Sub-significant: |log2 fold change| from {SUB_LFC} to 1, adjusted p from 0.05 to 0.1",
    "all": "All tested features",
}


def _write_tsv(df: DataFrame, path: str, partitions: list[str], order: list[str], one_file: bool = False) -> None:
    """Writes rows in ``order``: within every file and, by file name, across the files of a folder.

    With ``one_file`` each folder has a single file, for reports that people open.
    """
    dealt = df.repartition(*partitions) if one_file else df.repartitionByRange(*partitions, *order)
    dealt.sortWithinPartitions(*partitions, *order).write.mode("errorifexists").options(**TSV).partitionBy(
        *partitions).csv(path)


def _read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**TSV).schema(schema).csv(path)


def write_contrast_report(report: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """One three-section report per cohort and pair; a tier without rows keeps its title.

    ``pairs`` lists all pairs, so one without a complete result has a report too, of titles alone.

    Rows go to ``rows/cohort_id=/pair=/section=``; ``titles/cohort_id=/pair=`` lists the pair's
    sections with title and row count, so an empty tier is titled without a table.
    """
    spark = report.sparkSession
    keyed = report.withColumn("pair", F.concat_ws("_vs_", "numerator", "denominator"))
    body = keyed.select("cohort_id", "pair", "section", "rank", "feature_id", "base_mean", "log2_fc", "lfc_se",
                        "stat", "p_value", "p_adj")
    _write_tsv(body, os.path.join(out_dir, "rows"), ["cohort_id", "pair", "section"], ["rank"], one_file=True)
    pairs = pairs.select("cohort_id", F.concat_ws("_vs_", "numerator", "denominator").alias("pair"))
    sections = spark.createDataFrame(list(SECTION_TITLES.items()), "section string, title string")
    counts = keyed.groupBy("cohort_id", "pair", "section").agg(F.count(F.lit(1)).alias("n_rows"))
    titles = pairs.withColumn("_k", F.lit(1)).join(sections.withColumn("_k", F.lit(1)), "_k").drop("_k").join(
        counts, ["cohort_id", "pair", "section"], "left").fillna(0, ["n_rows"])
    _write_tsv(titles, os.path.join(out_dir, "titles"), ["cohort_id", "pair"], ["section"], one_file=True)
    return spark.read.options(**TSV).option("inferSchema", "false").csv(os.path.join(out_dir, "rows"))


def write_test_results(wald: DataFrame, lrt: DataFrame | None, out_dir: str) -> DataFrame:
    """One table per Wald term (``wald/term=...``) and one for the LRT (``lrt``)."""
    spark = wald.sparkSession
    _write_tsv(wald, os.path.join(out_dir, "wald"), ["term"], ["cohort_id", "feature_id"])
    if lrt is not None:
        _write_tsv(lrt, os.path.join(out_dir, "lrt"), [], ["cohort_id", "feature_id"])
    return _read_tsv(spark, os.path.join(out_dir, "wald"), wald.drop("term").schema.add("term", "string"))


def write_normalized(norm: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """All normalised observations, and those of features passing the filter."""
    spark = norm.sparkSession
    _write_tsv(norm, os.path.join(out_dir, "obs_normalised"), [], ["sample_id", "feature_id"])
    _write_tsv(norm.filter("passes"), os.path.join(out_dir, "obs_normalised_filtered"), [], ["sample_id", "feature_id"])
    return (_read_tsv(spark, os.path.join(out_dir, "obs_normalised"), norm.schema),
            _read_tsv(spark, os.path.join(out_dir, "obs_normalised_filtered"), norm.schema))


def write_fit_summary(summary: DataFrame, out_dir: str) -> DataFrame:
    _write_tsv(summary, os.path.join(out_dir, "fits_summary"), [], ["cohort_id", "feature_id"])
    return _read_tsv(summary.sparkSession, os.path.join(out_dir, "fits_summary"), summary.schema)


def write_component_description(desc: DataFrame, out_dir: str) -> DataFrame:
    _write_tsv(desc, os.path.join(out_dir, "pca_dim_description"), ["cohort_id"], ["component", "rank"], one_file=True)
    return _read_tsv(desc.sparkSession, os.path.join(out_dir, "pca_dim_description"),
                     desc.drop("cohort_id").schema.add("cohort_id", "string"))


def save_analysis(tables: dict[str, DataFrame], params: dict, out_dir: str) -> None:
    """Write every table as Parquet, plus the list of tables and a one-row parameters table."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string").write.mode(
        "errorifexists").parquet(os.path.join(out_dir, "_parameters"))
    spark.createDataFrame([(name,) for name in tables], "table string").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "_manifest"))


def load_analysis(spark: SparkSession, out_dir: str) -> tuple[dict[str, DataFrame], dict]:
    """Read back a saved analysis, also from a folder that was moved: its tables by name and its parameters."""
    names = [r["table"] for r in spark.read.parquet(os.path.join(out_dir, "_manifest")).collect()]
    params = json.loads(spark.read.parquet(os.path.join(out_dir, "_parameters")).first()["params"])
    return {name: spark.read.parquet(os.path.join(out_dir, name)) for name in names}, params
