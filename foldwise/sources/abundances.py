"""Abundance sample sheet, per-library transcript abundances, bootstrap replicates, annotation.

The abundance sheet names one quantification directory per library (``path``) with any
covariates. Abundance rows carry the directory in ``sample_dir``; bootstrap rows add the
replicate number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean
from .counts import clean_sheet, count_samples

ANNOTATION_COLUMNS = ["target_id", "ens_gene", "transcript_name", "gene_name"]
TASK_ROWS = 500_000


@dataclass
class Ingest:
    """Clean rows plus the rows that were set aside, each with a reason."""

    clean: DataFrame
    rejected: DataFrame


def abundance_samples(sheet: DataFrame) -> DataFrame:
    """Accepted sheet rows: ``sample_id``, ``path`` and every covariate, all trimmed."""
    columns = sheet.columns
    accepted, _ = clean_sheet(sheet, "sample", columns)
    rest = [c for c in columns if c not in ("sample", "path")]
    return accepted.select(F.col("sample").alias("sample_id"), "path", *rest)


def select_samples(samples: DataFrame, column: str, value: str) -> DataFrame:
    """Samples whose trimmed ``column`` equals ``value`` exactly (NULL never matches)."""
    if column not in samples.columns:
        raise ValueError(f"selection column {column!r} is not a sample covariate")
    if value is None:
        raise ValueError("a selection column needs a value")
    return samples.filter(F.col(column) == F.lit(value))


def _keyed_rows(rows: DataFrame, samples: DataFrame, key: list[str], values: list[str]) -> Ingest:
    """Attach rows to samples by directory; exact copies once; a key with two rows rejected.

    One aggregation per key decides both: a key is clean when every value column is either
    NULL in all its rows or, with no NULL, has one value (minimum equals maximum), that is when
    its rows are exact copies. The rows are shuffled once, to tasks that grow in number with the
    table and not in size; hardly any rows are copies, so combining them before would only fill memory.
    """
    dirs = samples.select("sample_id", F.col("path").alias("sample_dir"))
    full_key = ["sample_id", *key]
    joined = rows.join(dirs, "sample_dir", "inner").withColumnRenamed("target_id", "feature_id").repartition(
        rows.count() // TASK_ROWS + 1, *full_key)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in values:
        aggs += [F.min(v).alias(v), F.max(v).alias(f"_max_{v}"), F.count(v).alias(f"_cnt_{v}")]
    counted = joined.groupBy(*full_key).agg(*aggs)
    clean = F.lit(True)
    for v in values:
        one_value = (F.col(f"_cnt_{v}") == F.col("_n")) & (F.col(v) == F.col(f"_max_{v}"))
        clean = clean & ((F.col(f"_cnt_{v}") == 0) | one_value)
    counted = counted.withColumn("_clean", clean)
    good = counted.filter("_clean").select(*full_key, *values)
    bad = counted.filter(~F.col("_clean")).select(*full_key)
    conflicting = joined.join(bad, full_key).select(
        "sample_dir", *full_key, *values, F.lit("conflicting_rows").alias("reason")
    ).distinct()
    orphan = (
        rows.join(samples.select(F.col("path").alias("sample_dir")), "sample_dir", "left_anti").distinct()
        .withColumnRenamed("target_id", "feature_id")
        .select("sample_dir", F.lit(None).cast("string").alias("sample_id"), *key, *values,
                F.lit("directory_without_sample").alias("reason"))
    )
    return Ingest(good, conflicting.unionByName(orphan))


def read_abundances(samples: DataFrame, abundances: DataFrame) -> Ingest:
    """One row per (sample, transcript) with length, eff_length, est_counts and tpm unchanged."""
    values = ["length", "eff_length", "est_counts", "tpm"]
    return _keyed_rows(abundances, samples, ["feature_id"], values)


def read_bootstraps(samples: DataFrame, bootstraps: DataFrame) -> Ingest:
    """One row per (sample, replicate, transcript); every replicate number is kept."""
    rows = bootstraps.select("sample_dir", "bootstrap_id", "target_id", "est_counts", "tpm")
    return _keyed_rows(rows, samples, ["bootstrap_id", "feature_id"], ["est_counts", "tpm"])


def sample_replicates(samples: DataFrame, bootstraps: DataFrame) -> DataFrame:
    """Replicate rows under their sample, as they were read.

    For reductions that go over the replicates once: nothing is shuffled or written. Repeated rows
    are looked for by :func:`read_bootstraps`, not here.
    """
    dirs = samples.select("sample_id", F.col("path").alias("sample_dir"))
    return bootstraps.join(dirs, "sample_dir").select(
        "sample_id", "bootstrap_id", F.col("target_id").alias("feature_id"), "est_counts")


def with_time_points(sheet: DataFrame, count_sheet: DataFrame) -> DataFrame:
    """The abundance sheet with the ``time_point`` that the count sheet gives the same library."""
    times = count_samples(count_sheet).select(F.col("sample_id").alias("_library"), "time_point")
    return sheet.drop("time_point").join(times, clean("sample") == F.col("_library"), "left").drop("_library")


def replicate_counts(bootstraps: DataFrame) -> DataFrame:
    """Distinct replicate numbers per sample: ``sample_id, n_replicates``."""
    return bootstraps.groupBy("sample_id").agg(F.countDistinct("bootstrap_id").alias("n_replicates"))


def cap_bootstraps(bootstraps: DataFrame, max_replicates: int | None) -> DataFrame:
    """Keep each directory's replicates among its ``max_replicates`` smallest replicate numbers.

    The ranking runs on the small (directory, replicate) table, and the big table is semi-joined
    to it, so no task ever holds a whole directory's rows.
    """
    if max_replicates is None:
        return bootstraps
    if max_replicates < 2:
        raise ValueError("at least two bootstrap replicates are needed")
    from pyspark.sql import Window

    ids = bootstraps.select("sample_dir", "bootstrap_id").distinct()
    keep = ids.withColumn(
        "rank", F.row_number().over(Window.partitionBy("sample_dir").orderBy("bootstrap_id"))
    ).filter(F.col("rank") <= max_replicates).drop("rank")
    return bootstraps.join(keep, ["sample_dir", "bootstrap_id"], "left_semi")


def read_annotation(annotation: DataFrame) -> Ingest:
    """Transcript-to-gene map with four columns; a transcript with two different rows is rejected."""
    missing = [c for c in ANNOTATION_COLUMNS if c not in annotation.columns]
    if missing:
        raise ValueError(f"annotation lacks required columns {missing}")
    cleaned = annotation.select(*[clean(c).alias(c) for c in ANNOTATION_COLUMNS]).distinct()
    cleaned = cleaned.filter(F.col("target_id").isNotNull())
    counts = cleaned.groupBy("target_id").count()
    renamed = cleaned.select(
        F.col("target_id").alias("feature_id"),
        F.col("ens_gene").alias("gene_id"),
        "transcript_name",
        "gene_name",
    )
    good_ids = counts.filter(F.col("count") == 1).select(F.col("target_id").alias("feature_id"))
    bad_ids = counts.filter(F.col("count") > 1).select(F.col("target_id").alias("feature_id"))
    good = renamed.join(good_ids, "feature_id", "left_semi")
    bad = renamed.join(bad_ids, "feature_id", "left_semi").withColumn("reason", F.lit("ambiguous_transcript"))
    return Ingest(good, bad)
