"""Preparation of abundances for the linear model: factors, log values, technical variance,
and the roll-up of transcripts to genes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .normalization import median_of_ratios

LOG_OFFSET = 0.5


def cohort_rows(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Attach each sample's rows to every cohort it belongs to."""
    return rows.join(index.select("cohort_id", "sample_id"), "sample_id")


def passing(passes: DataFrame) -> DataFrame:
    return passes.filter("passes").select("cohort_id", "feature_id")


def abundance_factors(cobs: DataFrame, passes: DataFrame, sizes: DataFrame, normaliser=median_of_ratios) -> DataFrame:
    """``cohort_id, sample_id, count_factor, tpm_factor`` estimated on passing features."""
    f = cobs.join(passing(passes), ["cohort_id", "feature_id"], "left_semi")
    cf = normaliser(f, "est_counts", sizes, "count_factor")
    tf = normaliser(f, "tpm", sizes, "tpm_factor")
    return cf.join(tf, ["cohort_id", "sample_id"], "full")


def normalized_rows(cobs: DataFrame, factors: DataFrame) -> DataFrame:
    """Rows with ``est_counts`` and ``tpm`` divided by the sample's factors."""
    return cobs.join(factors, ["cohort_id", "sample_id"]).withColumn(
        "est_counts", F.col("est_counts") / F.col("count_factor")).withColumn("tpm", F.col("tpm") / F.col("tpm_factor"))


def packed_values(norm: DataFrame, index: DataFrame, features: DataFrame, value: str, log: bool) -> DataFrame:
    """Packed arrays of a normalised value over the listed features (absent rows count 0),
    optionally as ``ln(value + 0.5)``."""
    p = _pack_cohort(norm, index, features, value)
    if log:
        return p.select("cohort_id", "feature_id", F.transform("values", lambda v: F.log(v + F.lit(LOG_OFFSET))).alias("y"))
    return p


def _pack_cohort(norm: DataFrame, index: DataFrame, features: DataFrame, value: str) -> DataFrame:
    obs = norm.select("cohort_id", "sample_id", "feature_id", F.col(value).cast("double").alias("_v")).join(
        index.select("cohort_id", "sample_id", "idx"), ["cohort_id", "sample_id"])
    obs = obs.join(features, ["cohort_id", "feature_id"], "left_semi")
    grouped = obs.groupBy("cohort_id", "feature_id").agg(F.map_from_entries(F.collect_list(F.struct("idx", "_v"))).alias("_m"))
    grouped = features.join(grouped, ["cohort_id", "feature_id"], "left")
    sizes = index.select("cohort_id", "n").distinct()
    return grouped.join(sizes, "cohort_id").select(
        "cohort_id", "feature_id",
        F.transform(F.sequence(F.lit(0), F.col("n") - 1),
                    lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0))).alias("values"))


def technical_variance(boot_values: DataFrame, features: DataFrame) -> DataFrame:
    """Mean over samples of the bootstrap variance of ``ln(value + 0.5)``.

    ``boot_values``: ``cohort_id, sample_id, bootstrap_id, feature_id, value`` (normalised). A
    replicate without a row counts 0; samples with fewer than two replicates are left out.
    The missing replicates are merged in closed form (pairwise variance update), so the
    replicate grid is never materialised and partial aggregation absorbs hot samples.
    """
    reps = boot_values.groupBy("cohort_id", "sample_id").agg(F.countDistinct("bootstrap_id").alias("R"))
    reps = reps.filter(F.col("R") >= 2)
    n_s2 = reps.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("n_s2"))
    y = boot_values.select("cohort_id", "sample_id", "feature_id", F.log(F.col("value") + F.lit(LOG_OFFSET)).alias("y"))
    cell = y.groupBy("cohort_id", "sample_id", "feature_id").agg(
        F.count(F.lit(1)).alias("na"), F.avg("y").alias("mean_a"), F.var_samp("y").alias("var_a")).join(
        features, ["cohort_id", "feature_id"], "left_semi")
    c = math.log(LOG_OFFSET)
    cell = cell.join(reps, ["cohort_id", "sample_id"])
    m2a = F.coalesce(F.col("var_a") * (F.col("na") - 1), F.lit(0.0))
    nb = F.col("R") - F.col("na")
    m2 = m2a + F.pow(F.lit(c) - F.col("mean_a"), 2) * F.col("na") * nb / F.col("R")
    cell = cell.withColumn("v", m2 / (F.col("R") - 1))
    per_feature = cell.groupBy("cohort_id", "feature_id").agg(F.sum("v").alias("sv"))
    return features.join(per_feature, ["cohort_id", "feature_id"], "left").join(n_s2, ["cohort_id"], "left").select(
        "cohort_id", "feature_id", (F.coalesce(F.col("sv"), F.lit(0.0)) / F.col("n_s2")).alias("tech_var"))


def gene_rows(norm: DataFrame, annotation: DataFrame) -> DataFrame:
    """Roll normalised transcript rows up to genes per sample.

    ``tpm`` adds; ``est_counts = median(eff_length) * sum(est_counts / eff_length)`` over the
    gene's transcripts with a row in the sample. Unmapped transcripts drop.
    """
    j = norm.join(annotation.select("feature_id", "gene_id"), "feature_id")
    return j.groupBy("cohort_id", "gene_id", "sample_id").agg(
        (F.median("eff_length") * F.sum(F.col("est_counts") / F.col("eff_length"))).alias("est_counts"),
        F.sum("tpm").alias("tpm"),
    )


def gene_passes(passes: DataFrame, annotation: DataFrame) -> DataFrame:
    """A gene passes when any mapped transcript passes."""
    return passes.join(annotation.select("feature_id", "gene_id"), "feature_id").groupBy("cohort_id", "gene_id").agg(
        F.bool_or("passes").alias("passes"))


def gene_bootstraps(boot_norm: DataFrame, cobs: DataFrame, annotation: DataFrame) -> DataFrame:
    """Bootstrap replicates rolled up to genes the same way (eff_length from the sample's rows).

    A gene's median length in a sample is the same for all replicates. It is worked out once, as a weight
    of every transcript, so the replicates only need a sum. Only the weights, which are few beside the
    replicates, are held in memory to join them. All replicates of a gene in a sample are written
    together, so that what is read from them combines before it is shuffled.
    """
    gene = ["cohort_id", "sample_id", "gene_id"]
    lengths = cobs.select("cohort_id", "sample_id", "feature_id", "eff_length").join(
        annotation.select("feature_id", "gene_id").filter("gene_id IS NOT NULL"), "feature_id")
    middle = lengths.groupBy(*gene).agg(F.median("eff_length").alias("middle"))
    weights = materialize(lengths.join(middle, gene).select(
        *gene, "feature_id", (F.col("middle") / F.col("eff_length")).alias("weight")), "transcript_weights")
    sums = boot_norm.join(weights.hint("shuffle_hash"), ["cohort_id", "sample_id", "feature_id"]).repartition(*gene).groupBy(
        *gene, "bootstrap_id").agg(F.sum(F.col("value") * F.col("weight")).alias("value"))
    return materialize(sums.withColumnRenamed("gene_id", "feature_id"), "gene_replicates")
