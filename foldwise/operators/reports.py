"""Result tiers, rankings, stacked reports and diagnostic tables.

Report thresholds: significant is |log2 FC| >= 1 at adjusted
p <= 0.05; sub-significant is 0.584963 <= |log2 FC| < 1 with 0.05 < adjusted p <= 0.1 (the
literal 0.584963 is kept: it is slightly above log2(1.5)); off-scale is adjusted p < 1e-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .ranking import rank_rows

STAT_COLUMNS = ["base_mean", "log2_fc", "lfc_se", "stat", "p_value", "p_adj"]
SUB_LFC = 0.584963
OFF_SCALE = 1e-8
SMALLEST = 1e-300  # height of q-values that are too small for a number
PAIR = ["cohort_id", "numerator", "denominator"]


def complete_results(results: DataFrame, columns: list[str] = STAT_COLUMNS) -> DataFrame:
    """Rows with a value in every statistic column."""
    return results.dropna(subset=columns)


def significant(results: DataFrame, lfc: float = 1.0, fdr: float = 0.05) -> DataFrame:
    return results.filter((F.abs("log2_fc") >= lfc) & (F.col("p_adj") <= fdr))


def sub_significant(results: DataFrame, low: float = SUB_LFC, high: float = 1.0, fdr_low: float = 0.05,
                    fdr_high: float = 0.1) -> DataFrame:
    a = F.abs("log2_fc")
    return results.filter((a >= low) & (a < high) & (F.col("p_adj") > fdr_low) & (F.col("p_adj") <= fdr_high))


def tier(lfc: str = "log2_fc", padj: str = "p_adj"):
    a = F.abs(F.col(lfc))
    q = F.col(padj)
    return (F.when((a >= 1.0) & (q <= 0.05), "significant")
            .when((a >= SUB_LFC) & (a < 1.0) & (q > 0.05) & (q <= 0.1), "sub_significant")
            .otherwise("none"))


def off_scale_hits(results: DataFrame, floor: float = OFF_SCALE) -> DataFrame:
    """Significant rows with adjusted p below the floor: ``p_adj`` is clamped to it, ``p_adj_exact`` is not."""
    return significant(results).filter(F.col("p_adj") < floor).withColumn("p_adj_exact", F.col("p_adj")).withColumn(
        "p_adj", F.lit(floor))


def rank_results(results: DataFrame, family: list[str] = PAIR) -> DataFrame:
    """Ascending adjusted p, NULL last, ties by feature id."""
    return rank_rows(results, family, [F.col("p_adj").asc_nulls_last(), "feature_id"])


def tiered_report(complete: DataFrame) -> DataFrame:
    """Significant, sub-significant and all complete rows stacked with a ``section``."""
    sec = F.array(
        F.when(tier() == "significant", F.lit("significant")),
        F.when(tier() == "sub_significant", F.lit("sub_significant")),
        F.lit("all"),
    )
    return complete.select("*", F.explode(F.filter(sec, lambda s: s.isNotNull())).alias("section"))


def discoveries(results: DataFrame, fdr: float = 0.1, q: str = "q_value") -> DataFrame:
    return results.filter(F.col(q) <= fdr)


def discovery_counts(wald: DataFrame, lrt: DataFrame | None, fdr: float = 0.1) -> DataFrame:
    """Per Wald term: total, negative and positive hits at ``q <= fdr``; per LRT: total only."""
    hit = F.col("q_value") <= fdr
    w = wald.groupBy("cohort_id", "term").agg(
        F.count(F.when(hit, True)).alias("n_significant"),
        F.count(F.when(hit & (F.col("b") < 0), True)).alias("n_negative"),
        F.count(F.when(hit & (F.col("b") > 0), True)).alias("n_positive"),
    ).withColumn("test", F.lit("wald"))
    if lrt is None:
        return w
    lr = lrt.groupBy("cohort_id").agg(F.count(F.when(hit, True)).alias("n_significant")).select(
        "cohort_id", F.lit("reduced:full").alias("term"), "n_significant",
        F.lit(None).cast("bigint").alias("n_negative"), F.lit(None).cast("bigint").alias("n_positive"),
        F.lit("lrt").alias("test"))
    return w.unionByName(lr)


def spike_ins(results: DataFrame, pattern: str = "ERCC", effect: str = "b", q: str = "q_value") -> DataFrame:
    """Control features: id contains the pattern (case-sensitive), effect and q-value present."""
    return results.filter(F.col("feature_id").contains(pattern) & F.col(effect).isNotNull() & F.col(q).isNotNull())


def ma_table_counts(results: DataFrame) -> DataFrame:
    """Mean against effect with tier label; effects clipped to the +-5 plotting range."""
    return results.select(*PAIR, "feature_id", "base_mean", "log2_fc", tier().alias("tier"),
                          F.least(F.greatest("log2_fc", F.lit(-5.0)), F.lit(5.0)).alias("log2_fc_shown"),
                          (F.abs("log2_fc") > 5).alias("out_of_range"))


def volcano_table_counts(results: DataFrame) -> DataFrame:
    """Effect against -log10 adjusted p, tier, off-scale flag and the favoured condition."""
    t = tier()
    off = (t == "significant") & (F.col("p_adj") < OFF_SCALE)
    shown = F.when(off, F.lit(OFF_SCALE)).otherwise(F.col("p_adj"))
    return results.select(
        *PAIR, "feature_id", "log2_fc", "p_adj", t.alias("tier"), off.alias("off_scale"),
        F.when(shown > 0, -F.log10(shown)).alias("neg_log10_p_adj"),
        F.when(F.col("log2_fc") > 0, F.col("numerator")).when(F.col("log2_fc") < 0, F.col("denominator")).alias("favoured"),
    )


def ma_table_abundance(wald: DataFrame, fdr: float = 0.1) -> DataFrame:
    return wald.select("cohort_id", "term", "feature_id", "mean_obs", "b",
                       (F.col("q_value") <= fdr).alias("significant"),
                       (F.col("feature_id").contains("ERCC") & F.col("b").isNotNull() & F.col("q_value").isNotNull()).alias("spike_in"))


def volcano_table_abundance(wald: DataFrame, fdr: float = 0.1) -> DataFrame:
    return wald.select("cohort_id", "term", "feature_id", "b", "q_value",
                       (-F.log10(F.when(F.col("q_value") > SMALLEST, F.col("q_value")).when(F.col("q_value") <= SMALLEST, SMALLEST))).alias("neg_log10_q"),
                       (F.col("q_value") <= fdr).alias("significant"),
                       (F.col("feature_id").contains("ERCC") & F.col("b").isNotNull() & F.col("q_value").isNotNull()).alias("spike_in"),
                       F.when(F.col("b") > 0, F.lit("up")).when(F.col("b") < 0, F.lit("down")).alias("direction"))


def qq_table(wald: DataFrame, fdr: float = 0.1) -> DataFrame:
    """Ordered Wald statistics against normal quantiles at ``(rank - 0.5) / n``."""
    ok = wald.filter(F.col("wald_stat").isNotNull())
    df = rank_rows(ok, ["cohort_id", "term"], ["wald_stat", "feature_id"], total="n")
    return df.select("cohort_id", "term", "feature_id", "rank", "wald_stat",
                     C.normal_quantile((F.col("rank") - 0.5) / F.col("n")).alias("theoretical"),
                     (F.col("q_value") <= fdr).alias("significant"))


SUMMARY_ROWS = {"no_feature": "__no_feature", "ambiguous": "__ambiguous", "too_low_aqual": "__too_low_aQual",
                "not_aligned": "__not_aligned", "alignment_not_unique": "__alignment_not_unique"}


def library_quality(samples: DataFrame, counts: DataFrame, spike_in: str = "ERCC") -> DataFrame:
    """Per library: reads assigned to features, reads lost by reason, spike-in share, features detected.

    ``counts`` holds the summary rows too. A library without lines has no assigned reads and unknown
    losses; a share with an unknown or zero denominator is NULL.
    """
    feature = ~F.col("feature_id").startswith("__")
    per_library = counts.groupBy("sample_id").agg(
        F.sum(F.when(feature, F.col("raw_count"))).alias("assigned"),
        *[F.max(F.when(F.col("feature_id") == row, F.col("raw_count"))).alias(c) for c, row in SUMMARY_ROWS.items()],
        F.sum(F.when(feature & F.col("feature_id").contains(spike_in), F.col("raw_count"))).alias("spiked"),
        F.count(F.when(feature & (F.col("raw_count") > 0), True)).alias("n_detected"))
    all_reads = F.col("assigned")
    for c in SUMMARY_ROWS:
        all_reads = all_reads + F.col(c)
    listed = samples.select("sample_id").join(per_library, "sample_id", "left").fillna(0, ["assigned", "spiked", "n_detected"])
    return listed.select("sample_id", "assigned", *SUMMARY_ROWS, F.try_divide("assigned", all_reads).alias("assigned_share"),
                         F.try_divide("spiked", "assigned").alias("spike_in_share"), "n_detected")
