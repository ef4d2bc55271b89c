"""Count analysis: sample sheet and count files to pairwise contrasts, QC and reports.

Flow per cohort (one time point, or one series): clean counts, dense matrix, median-of-ratios
size factors, gene-wise dispersions, constant 'mean' trend, log-normal prior, MAP dispersions,
negative-binomial GLM, Cook's distances, every pairwise condition contrast with independent
filtering and BH, then a blind regularised log transform for sample QC. All cohorts run in
one plan, keyed by ``cohort_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as CO
from ..operators import count_model as CM
from ..operators import qc as QC
from ..operators import reports as R
from ..operators.fdr import independent_filter
from ..operators.matrix import cohort_index, cohort_meta, pack, unpack
from ..operators.normalization import (
    feature_moments, library_totals, median_of_ratios, missing_factor_cohorts, normalize,
)
from ..session import build_steps, materialize
from ..sources import tables as TB
from ..sources.counts import read_counts

COHORT_BY = (("time_point", "time_point"), ("series", "serie"))


class CountAnalysis:
    """Lazily built tables of the count analysis.

    ``alpha`` is the FDR target of independent filtering; ``shrink`` refits effects with a
    normal prior before the contrasts (off by default).
    """

    def __init__(self, sheet: DataFrame, lines: DataFrame, cohort_by=COHORT_BY, alpha: float = 0.1,
                 shrink: bool = False):
        self.sheet, self.lines = sheet, lines
        self.cohort_by = list(cohort_by)
        self.alpha = alpha
        self.shrink = shrink

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "CountAnalysis":
        return cls(TB.read_table(spark, data_dir, TB.COUNT_SHEET), TB.read_table(spark, data_dir, TB.COUNT_LINES), **kw)

    # ingestion and cohorts --------------------------------------------------------------------
    @cached_property
    def ingest(self):
        return read_counts(self.sheet, self.lines)

    @cached_property
    def counts(self) -> DataFrame:
        return materialize(self.ingest.counts, "clean_counts")

    @cached_property
    def samples_with_data(self) -> DataFrame:
        have = self.counts.select("sample_id").distinct()
        return self.ingest.samples.join(have, "sample_id", "left_semi")

    @cached_property
    def cohorts(self) -> DataFrame:
        return materialize(CO.expand_cohorts(self.samples_with_data, self.cohort_by), "cohorts")

    @cached_property
    def summary(self) -> DataFrame:
        return CO.cohort_summary(self.cohorts)

    @cached_property
    def gating(self) -> DataFrame:
        return materialize(CO.gate_cohorts(self.cohorts), "gating")

    @cached_property
    def levels(self) -> DataFrame:
        return materialize(CO.factor_levels(self.cohorts), "levels")

    @cached_property
    def pairs(self) -> DataFrame:
        return CO.condition_pairs(self.levels, self.gating)

    # matrix and normalisation -----------------------------------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        return materialize(cohort_index(self.cohorts), "cohort_index")

    @cached_property
    def meta(self) -> DataFrame:
        return materialize(cohort_meta(self.index), "cohort_meta")

    @cached_property
    def sizes(self) -> DataFrame:
        return self.index.select("cohort_id", "n").distinct()

    @cached_property
    def packed(self) -> DataFrame:
        return materialize(pack(self.counts, self.index, "raw_count", 0, "counts"), "count_matrix")

    @cached_property
    def matrix(self) -> DataFrame:
        return unpack(self.packed, self.meta, ["counts"]).withColumnRenamed("counts", "raw_count")

    @cached_property
    def size_factors(self) -> DataFrame:
        return materialize(median_of_ratios(self.matrix, "raw_count", self.sizes), "size_factors")

    @cached_property
    def factor_problems(self) -> DataFrame:
        return missing_factor_cohorts(self.size_factors, self.sizes)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize(self.matrix, self.size_factors, [("raw_count", "size_factor", "norm_count")]).select(
            "cohort_id", "sample_id", "feature_id", "raw_count", "norm_count")

    @cached_property
    def totals(self) -> DataFrame:
        return library_totals(self.normalized)

    @cached_property
    def moments(self) -> DataFrame:
        return materialize(feature_moments(self.normalized), "moments")

    # model ------------------------------------------------------------------------------------
    @cached_property
    def unlabelled(self) -> DataFrame:
        """Samples without a condition. They help to estimate size factors but have no place in the model."""
        return self.cohorts.filter("condition IS NULL").select("cohort_id", "sample_id", F.lit("no_condition").alias("reason"))

    @cached_property
    def model_index(self) -> DataFrame:
        """Position of each sample in the model, and its ``place`` among all samples of the cohort."""
        places = self.index.select("cohort_id", "sample_id", F.col("idx").alias("place"))
        labelled = cohort_index(self.cohorts.filter("condition IS NOT NULL"))
        return materialize(labelled.join(places, ["cohort_id", "sample_id"]), "model_index")

    @cached_property
    def model_samples(self) -> DataFrame:
        return materialize(cohort_meta(self.model_index), "model_samples")

    @cached_property
    def model_meta(self) -> DataFrame:
        testable = self.gating.filter("testable").select("cohort_id")
        return materialize(CM.model_meta(self.model_index, self.size_factors, self.levels).join(
            testable, "cohort_id", "left_semi"), "model_meta")

    @cached_property
    def model_rows(self) -> DataFrame:
        return CM.spread(CM.model_rows(self.packed, self.model_meta))

    @cached_property
    def gene_dispersions(self) -> DataFrame:
        return materialize(CM.gene_dispersions(self.model_rows, self.model_meta), "gene_dispersions")

    @cached_property
    def trend(self) -> DataFrame:
        return materialize(CM.dispersion_trend(self.gene_dispersions), "disp_trend")

    @cached_property
    def prior(self) -> DataFrame:
        return materialize(CM.dispersion_prior(
            self.gene_dispersions, self.trend, self.model_index.select("cohort_id", "n").distinct()), "disp_prior")

    @cached_property
    def mle_fits(self) -> DataFrame:
        return materialize(CM.fit_counts(self.model_rows, self.model_meta, self.gene_dispersions, self.trend,
                                         self.prior), "nb_fits")

    @cached_property
    def shrunk_fits(self) -> DataFrame:
        pv = CM.effect_prior_vars(self.mle_fits, self.moments, self.trend)
        return materialize(CM.shrink_effects(self.model_rows, self.model_meta, self.mle_fits, pv), "nb_fits_shrunk")

    @cached_property
    def fits(self) -> DataFrame:
        return self.shrunk_fits if self.shrink else self.mle_fits

    @cached_property
    def dispersion_table(self) -> DataFrame:
        d = self.gene_dispersions.join(self.trend, "cohort_id").join(
            self.mle_fits.select("cohort_id", "feature_id", "disp_map", "disp_final", "disp_outlier"),
            ["cohort_id", "feature_id"], "left")
        return d.select("cohort_id", "feature_id", "base_mean", "disp_gene", "disp_trend", "disp_map", "disp_final",
                        "disp_outlier")

    @cached_property
    def contrasts(self) -> DataFrame:
        return materialize(CM.contrast_tests(self.fits, self.moments, self.pairs), "contrasts")

    @cached_property
    def results(self) -> DataFrame:
        """Every tested feature of every pair: effect, error, statistic, p and adjusted p."""
        res = independent_filter(self.contrasts, R.PAIR, alpha=self.alpha)
        return materialize(res, "contrast_results")

    @cached_property
    def default_results(self) -> DataFrame:
        """Last level against the first, per cohort, from the same fit."""
        ends = self.levels.groupBy("cohort_id").agg(F.min_by("level", "level_index").alias("first"),
                                                    F.max_by("level", "level_index").alias("last"),
                                                    F.max("level_index").alias("k"))
        pairs = ends.filter(F.col("k") >= 2).select(
            "cohort_id", F.col("last").alias("numerator"), F.col("k").alias("num_index"),
            F.col("first").alias("denominator"), F.lit(1).alias("den_index"))
        pairs = pairs.join(self.gating.filter("testable").select("cohort_id"), "cohort_id", "left_semi")
        tests = materialize(CM.contrast_tests(self.fits, self.moments, pairs), "default_contrasts")
        return independent_filter(tests, R.PAIR, alpha=self.alpha)

    @cached_property
    def complete(self) -> DataFrame:
        return R.complete_results(self.results)

    @cached_property
    def ranked(self) -> DataFrame:
        return R.rank_results(self.complete)

    @cached_property
    def report(self) -> DataFrame:
        return R.tiered_report(self.ranked)

    @cached_property
    def outliers(self) -> DataFrame:
        return CM.outlying_counts(self.mle_fits, self.model_samples)

    # regularised log and QC ------------------------------------------------------------------
    @cached_property
    def blind_trend(self) -> DataFrame:
        blind = CM.gene_dispersions(self.model_rows, CM.blind_meta(self.model_meta))
        return materialize(CM.dispersion_trend(materialize(blind, "blind_dispersions")), "blind_trend")

    @cached_property
    def rlog_prior(self) -> DataFrame:
        norm = self.normalized.join(self.model_index.select("cohort_id", "sample_id"), ["cohort_id", "sample_id"], "left_semi").join(
            self.model_meta.select("cohort_id"), "cohort_id", "left_semi")
        return materialize(CM.rlog_prior_var(norm, self.moments, self.blind_trend), "rlog_prior")

    @cached_property
    def rlog_packed(self) -> DataFrame:
        return materialize(CM.regularized_log(self.model_rows, self.model_meta, self.blind_trend, self.rlog_prior),
                           "rlog")

    @cached_property
    def rlog(self) -> DataFrame:
        return unpack(self.rlog_packed, self.model_samples, ["rlog"], keep=("fit_status",))

    @cached_property
    def expressed(self) -> DataFrame:
        """Packed rlog rows whose values sum to more than 0."""
        s = F.aggregate("rlog", F.lit(0.0), lambda a, v: a + v)
        return self.rlog_packed.withColumn("rlog_sum", s).filter(F.col("rlog_sum") > 0)

    @cached_property
    def expressed_long(self) -> DataFrame:
        return unpack(self.expressed.drop("rlog_sum"), self.model_samples, ["rlog"])

    @cached_property
    def rlog_totals(self) -> DataFrame:
        return self.expressed_long.groupBy("cohort_id", "sample_id").agg(F.sum("rlog").alias("rlog_total"))

    @cached_property
    def top_expressed(self) -> DataFrame:
        from pyspark.sql import Window

        mean = F.aggregate("rlog", F.lit(0.0), lambda a, v: a + v) / F.size("rlog")
        w = Window.partitionBy("cohort_id").orderBy(F.col("mean_rlog").desc(), F.col("feature_id"))
        top = self.expressed.withColumn("mean_rlog", mean).withColumn("rank", F.row_number().over(w)).filter(
            F.col("rank") <= 30)
        return unpack(top.select("cohort_id", "feature_id", "rlog", "rank", "mean_rlog"), self.model_samples, ["rlog"]).join(
            top.select("cohort_id", "feature_id", "rank", "mean_rlog"), ["cohort_id", "feature_id"])

    @cached_property
    def qc_rows(self) -> DataFrame:
        ok = self.gating.filter("qc_eligible").select("cohort_id")
        return self.expressed.join(ok, "cohort_id", "left_semi")

    @cached_property
    def distance_gram(self) -> DataFrame:
        return materialize(QC.gram(self.qc_rows, "rlog", scale=False), "rlog_gram")

    @cached_property
    def distances(self) -> DataFrame:
        return QC.distances(self.distance_gram, self.model_samples)

    @cached_property
    def clustering(self) -> DataFrame:
        return QC.cluster_samples(self.distances)

    @cached_property
    def pca_gram(self) -> DataFrame:
        return materialize(QC.gram(self.qc_rows, "rlog", scale=True), "rlog_gram_scaled")

    @cached_property
    def pcs(self) -> DataFrame:
        return materialize(QC.principal_components(self.pca_gram), "rlog_pcs")

    @cached_property
    def scores(self) -> DataFrame:
        return QC.sample_scores(self.pcs, self.model_samples)

    @cached_property
    def correlations(self) -> DataFrame:
        return QC.feature_correlations(self.qc_rows, "rlog", self.pcs)

    @cached_property
    def loadings(self) -> DataFrame:
        return QC.feature_loadings(self.correlations)

    @cached_property
    def components(self) -> DataFrame:
        return QC.describe_components(self.correlations)

    @cached_property
    def full_report(self) -> DataFrame:
        """The tiered report and the sample QC, stacked; ``section`` names the part.

        Both start from the same counts and are worked out at the same time.
        """
        build_steps(self.sheet.sparkSession, self, ("pairs",), ("moments",), ("model_rows",), ("model_samples",),
                    ("mle_fits", "rlog_packed"), ("report", "clustering", "components"))
        parts = {"sample_distance": self.distances, "sample_clustering": self.clustering, "sample_pca": self.scores,
                 "component_feature": self.components}
        out = self.report
        for section, part in parts.items():
            out = out.unionByName(part.withColumn("section", F.lit(section)), allowMissingColumns=True)
        return out

    @cached_property
    def hit_overview(self) -> DataFrame:
        """Hits of every condition pair, also of pairs without a complete result."""
        t = R.tier()
        hits = self.complete.groupBy(*R.PAIR).agg(
            F.count(F.when(t == "significant", True)).alias("n_significant"),
            F.count(F.when(t == "sub_significant", True)).alias("n_sub_significant"),
            F.count(F.lit(1)).alias("n_tested"))
        return self.pairs.select(*R.PAIR).join(hits, R.PAIR, "left").fillna(0, ["n_significant", "n_sub_significant", "n_tested"])
