"""Comparing condition effects: over independent cohorts, and between count files and abundances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normal_two_sided_p
from .fdr import adjust_fdr
from .reports import PAIR


def combine_cohorts(contrasts: DataFrame, lfc: float = 1.0, fdr: float = 0.05) -> DataFrame:
    """Fixed-effect combination of each feature's effect over cohorts of the same kind.

    Cohorts count by the inverse of their squared error. ``heterogeneity`` is the weighted sum of
    squares about the combined effect. An effect is replicated when at least two cohorts pass both
    limits in one direction and none in the other. Time points and series overlap in samples, so
    ``grouping`` (the part of ``cohort_id`` before ``=``) keeps them apart.
    """
    key = ["grouping", "numerator", "denominator", "feature_id"]
    rows = contrasts.filter(F.col("log2_fc").isNotNull()).select(
        F.substring_index("cohort_id", "=", 1).alias("grouping"), *key[1:], "log2_fc", "p_adj",
        F.try_divide(F.lit(1.0), F.col("lfc_se") * F.col("lfc_se")).alias("w"))
    each = Window.partitionBy(*key)
    rows = rows.withColumn("mean", F.try_divide(F.sum(F.col("w") * F.col("log2_fc")).over(each), F.sum("w").over(each)))
    passing = (F.abs("log2_fc") >= lfc) & (F.col("p_adj") <= fdr)
    off = F.col("log2_fc") - F.col("mean")
    combined = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_cohorts"), F.first("mean").alias("log2_fc"),
        F.try_divide(F.lit(1.0), F.sqrt(F.sum("w"))).alias("lfc_se"),
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.sum(F.col("w") * off * off)).alias("heterogeneity"),
        F.count(F.when(passing & (F.col("log2_fc") > 0), True)).alias("up"),
        F.count(F.when(passing & (F.col("log2_fc") < 0), True)).alias("down"))
    tested = combined.withColumn("p_value", normal_two_sided_p(F.try_divide("log2_fc", "lfc_se")))
    replicated = (F.greatest("up", "down") >= 2) & (F.least("up", "down") == 0)
    return adjust_fdr(tested, key[:3]).select(*key, "n_cohorts", "log2_fc", "lfc_se", "heterogeneity", "p_value", "p_adj",
                                              replicated.alias("replicated"))


def condition_means(genes: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per cohort and condition: its number of samples, and each gene's mean of ``log2(2 est_counts + 1)``.

    That is ``log2(est_counts + 0.5) + 1``, which is 0 for a sample without the gene, so absent rows
    need not be made. ``members`` has ``cohort_id, sample_id, condition``.
    """
    sizes = members.groupBy("cohort_id", "condition").agg(F.count(F.lit(1)).alias("n"))
    sums = genes.join(members, "sample_id").groupBy("cohort_id", "condition", "gene_id").agg(
        F.sum(F.log2(2 * F.col("est_counts") + 1)).alias("total"))
    means = sums.join(sizes, ["cohort_id", "condition"]).select(
        "cohort_id", "condition", "gene_id", (F.col("total") / F.col("n")).alias("mean"))
    return sizes, means


def compare_with_abundances(contrasts: DataFrame, genes: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each gene's effect from the count files beside the one from the abundances of the same libraries.

    Returns the matched genes; the genes found on one side only; and the pairs with a condition that has
    no library with abundances. ``genes``: ``gene_id, sample_id, est_counts``; ``members``: the libraries
    with abundances, per cohort.
    """
    counted = contrasts.filter(F.col("log2_fc").isNotNull()).select(
        *PAIR, F.col("feature_id").alias("gene_id"), F.col("log2_fc").alias("count_log2_fc"), "p_adj")
    sizes, means = condition_means(genes, members)
    known = genes.select("gene_id").distinct()
    pairs = contrasts.select(*PAIR).distinct()
    compared = pairs
    for side in ("numerator", "denominator"):
        present = sizes.select("cohort_id", F.col("condition").alias(side))
        compared = compared.join(present, ["cohort_id", side], "left_semi")
    matched = counted.join(known, "gene_id", "left_semi").join(compared, PAIR, "left_semi")
    for side in ("numerator", "denominator"):
        matched = matched.join(means.select("cohort_id", F.col("condition").alias(side), "gene_id", F.col("mean").alias(f"{side}_mean")),
                               ["cohort_id", side, "gene_id"], "left")
    effect = F.coalesce("numerator_mean", F.lit(0.0)) - F.coalesce("denominator_mean", F.lit(0.0))
    matched = matched.withColumn("abundance_log2_fc", effect).select(
        *PAIR, "gene_id", "count_log2_fc", "abundance_log2_fc", "p_adj",
        (F.signum("count_log2_fc") * F.signum("abundance_log2_fc") > 0).alias("same_direction"))
    tested = counted.select("gene_id").distinct()
    one_sided = tested.join(known, "gene_id", "left_anti").withColumn("found_in", F.lit("counts")).unionByName(
        known.join(tested, "gene_id", "left_anti").withColumn("found_in", F.lit("abundances")))
    return matched, one_sided, pairs.join(compared, PAIR, "left_anti")
