"""Count sample sheet and per-library gene count lines.

The count sheet names one count file per library with its condition, time point and series.
Count lines are the rows of those files (feature id and read count). Files end with summary
rows whose id starts with two underscores; those are not features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean

SHEET_COLUMNS = ["sample_name", "file_name", "condition", "time_point", "serie"]


@dataclass
class CountIngest:
    """Result of reading the count inputs."""

    samples: DataFrame  # sample_id, path, condition, time_point, series
    counts: DataFrame  # sample_id, feature_id, raw_count, condition, time_point, series
    rejected: DataFrame  # file_name, feature_id, raw_count, sample_id, reason


def clean_sheet(sheet: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Trim every field, keep exact copies once and reject keys with two different rows.

    Returns ``(accepted, conflicting_keys)``.
    """
    cleaned = sheet.select(*[clean(c).alias(c) for c in columns]).filter(F.col(key).isNotNull()).distinct()
    conflicts = cleaned.groupBy(key).count().filter(F.col("count") > 1).select(key)
    accepted = cleaned.join(conflicts, key, "left_anti")
    return accepted, conflicts


def count_samples(sheet: DataFrame) -> DataFrame:
    """Accepted rows of the count sheet with the library's canonical column names."""
    accepted, _ = clean_sheet(sheet, "sample_name", SHEET_COLUMNS)
    return accepted.select(
        F.col("sample_name").alias("sample_id"),
        F.col("file_name").alias("path"),
        "condition",
        "time_point",
        F.col("serie").alias("series"),
    )


def read_counts(sheet: DataFrame, lines: DataFrame, with_summary: bool = False) -> CountIngest:
    """Clean count table: one row per (sample, feature) that has exactly one valid line.

    Lines join the sheet on the trimmed file name. Summary rows are dropped, exact copies of a
    line count once, and a (sample, feature) with several different lines, a missing count or
    a negative count is rejected as a whole. Absent features are not filled here. ``with_summary``
    keeps the summary rows, under the same rules.
    """
    samples = count_samples(sheet)
    tidy = lines.select(
        clean("file_name").alias("file_name"),
        clean("feature_id").alias("feature_id"),
        F.col("raw_count").cast("bigint").alias("raw_count"),
    )
    is_feature = F.col("feature_id").isNotNull() & (F.lit(with_summary) | ~F.col("feature_id").startswith("__"))
    features = tidy.filter(is_feature)
    joined = features.join(
        samples.select("sample_id", F.col("path").alias("file_name")), "file_name", "inner"
    )
    # One aggregation per key: its lines are exact copies when every count is present and
    # the smallest equals the largest, or when every count is missing. Copies are absorbed
    # by partial aggregation before the one shuffle.
    keyed = joined.groupBy("sample_id", "feature_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("raw_count").alias("n_readable"),
        F.min("raw_count").alias("min_count"),
        F.max("raw_count").alias("raw_count"),
    )
    one_line = ((F.col("n_readable") == F.col("n_lines")) & (F.col("min_count") == F.col("raw_count"))) | (
        F.col("n_readable") == 0)
    good = (F.col("n_readable") == F.col("n_lines")) & (F.col("min_count") == F.col("raw_count")) & (
        F.col("min_count") >= 0)
    counts = (
        keyed.filter(good)
        .select("sample_id", "feature_id", "raw_count")
        .join(samples.select("sample_id", "condition", "time_point", "series"), "sample_id")
    )
    bad_keys = keyed.filter(~good).select(
        "sample_id",
        "feature_id",
        F.when(~one_line, "conflicting_lines")
        .when(F.col("n_readable") == 0, "unreadable_count")
        .otherwise("negative_count")
        .alias("reason"),
    )
    rejected_keys = joined.join(bad_keys, ["sample_id", "feature_id"]).select(
        "file_name", "feature_id", "raw_count", "sample_id", "reason"
    ).distinct()
    summary = tidy.filter(~is_feature).select(
        "file_name", "feature_id", "raw_count", F.lit(None).cast("string").alias("sample_id"),
        F.when(F.col("feature_id").isNull(), "no_feature_id").otherwise("summary_row").alias("reason"),
    )
    unknown = features.join(samples.select(F.col("path").alias("file_name")), "file_name", "left_anti").distinct().select(
        "file_name", "feature_id", "raw_count", F.lit(None).cast("string").alias("sample_id"),
        F.lit("unknown_file").alias("reason"),
    )
    return CountIngest(samples, counts, rejected_keys.unionByName(summary).unionByName(unknown))
