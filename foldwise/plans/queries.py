"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the study's tables (see :mod:`foldwise.sources.tables`). Queries that
write files put them in a fresh folder under the session's shared work folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean
from ..operators import reports as R
from ..operators.abundance import packed_values, passing
from ..operators.comparisons import combine_cohorts, compare_with_abundances
from ..operators.covariates import explained_by_covariates
from ..operators.design import encode_design, model_matrices
from ..operators.expression import description_words, nearest_genes, usage_shifts, without_factor_effects
from ..operators.expression import theme_shifts as themes
from ..operators.normalization import unit_factors
from ..operators.ranking import rank_rows
from ..session import materialize, output_dir, set_aside
from ..sinks import writers as W
from ..sources import tables as TB
from ..sources.abundances import select_samples, with_time_points
from ..sources.counts import read_counts
from .abundance_analysis import AbundanceAnalysis
from .count_analysis import CountAnalysis

ALL = "all"


def _counts(spark, d, **kw) -> CountAnalysis:
    return CountAnalysis.from_dir(spark, d, **kw)


def _abundance(spark, d, **kw) -> AbundanceAnalysis:
    return AbundanceAnalysis.from_dir(spark, d, **kw)


def _one(df: DataFrame) -> DataFrame:
    """Rows of the single all-samples cohort, without the cohort key."""
    return df.filter(F.col("cohort_id") == ALL).drop("cohort_id")


# ingestion ------------------------------------------------------------------------------------

def count_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw counts per sample and feature; rejected lines are written aside with a reason."""
    a = _counts(spark, data_dir)
    set_aside(a.ingest.rejected, "rejected_count_lines")
    return a.counts.select("sample_id", "feature_id", "raw_count", "condition", "time_point", "series")


def library_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each library was sequenced: reads assigned, reads lost and why, spike-ins, features seen."""
    ingest = read_counts(TB.read_table(spark, data_dir, TB.COUNT_SHEET), TB.read_table(spark, data_dir, TB.COUNT_LINES),
                         with_summary=True)
    return R.library_quality(ingest.samples, ingest.counts)


def abundance_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean abundances per sample and transcript; directories without a sheet row are reported."""
    a = _abundance(spark, data_dir, with_annotation=False)
    set_aside(a.obs_ingest.rejected, "rejected_abundances")
    return a.obs.select("sample_id", "feature_id", "length", "eff_length", "est_counts", "tpm")


def bootstrap_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bootstrap replicate of the accepted samples; samples with under two are reported."""
    a = _abundance(spark, data_dir, with_annotation=False)
    from ..sources.abundances import replicate_counts

    set_aside(replicate_counts(a.bootstraps).filter(F.col("n_replicates") < 2), "samples_few_replicates")
    return a.bootstraps.select("sample_id", "bootstrap_id", "feature_id", "est_counts", "tpm")


def annotation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcript-to-gene map with its four columns; ambiguous transcripts are reported."""
    a = _abundance(spark, data_dir)
    set_aside(a.annotation_ingest.rejected, "rejected_annotation")
    return a.annotation.select("feature_id", "gene_id", "transcript_name", "gene_name")


def sample_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abundance samples whose cell covariate is 'hek'."""
    a = _abundance(spark, data_dir, with_annotation=False)
    return select_samples(a.samples, "cell", "hek").select("sample_id", "path")


def analysis_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves an abundance analysis with its parameters, loads it and returns the Wald tests it holds."""
    out = output_dir(spark, "saved_analysis")
    _abundance(spark, data_dir).save(out)
    return AbundanceAnalysis.load(spark, out).wald


def saved_analysis_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypoxia against knockdown, asked of a saved analysis without reading or fitting its inputs again."""
    out = output_dir(spark, "saved_analysis")
    _abundance(spark, data_dir, with_annotation=False).save(out, results=False)
    return _one(AbundanceAnalysis.load(spark, out).contrast("hypoxia", "knockdown"))


# cohorts and design ---------------------------------------------------------------------------

def cohort_expansion(spark, data_dir):
    """One cohort per time point and, separately, one per series."""
    return _counts(spark, data_dir).cohorts.select("cohort_id", "sample_id", "condition")


def cohort_summary(spark, data_dir):
    return _counts(spark, data_dir).summary.select(
        "cohort_id", F.col("n_samples").cast("bigint"), F.col("n_conditions").cast("bigint"))


def cohort_gating(spark, data_dir):
    return _counts(spark, data_dir).gating.select("cohort_id", "testable", "qc_eligible")


def factor_levels(spark, data_dir):
    return _counts(spark, data_dir).levels.select("cohort_id", "level", "level_index")


def condition_pairs(spark, data_dir):
    return _counts(spark, data_dir).pairs.select("cohort_id", "numerator", "denominator")


def design_encoding(spark, data_dir):
    """Design 'intercept + condition' per abundance sample."""
    return _one(_abundance(spark, data_dir, with_annotation=False).design).select("sample_id", "term", "pos", "value")


def observation_assembly(spark, data_dir):
    return _counts(spark, data_dir).matrix.select("cohort_id", "sample_id", "feature_id", "condition", "raw_count")


def bootstrap_cap(spark, data_dir):
    """At most ten replicates per abundance sample (the ten smallest replicate numbers)."""
    a = _abundance(spark, data_dir, with_annotation=False, max_bootstrap=10)
    return a.boot_ingest.clean.select("sample_id", "bootstrap_id", "feature_id", "est_counts")


# normalisation and filtering ------------------------------------------------------------------

def prevalence_filter(spark, data_dir):
    return _one(_abundance(spark, data_dir, with_annotation=False).passes).select(
        "feature_id", "n_samples", "n_passing", "passes")


def count_size_factors(spark, data_dir):
    a = _counts(spark, data_dir)
    set_aside(a.factor_problems, "cohorts_without_reference_features")
    return a.size_factors.select("cohort_id", "sample_id", "size_factor")


def abundance_size_factors(spark, data_dir):
    return _one(_abundance(spark, data_dir, with_annotation=False).factors).select("sample_id", "count_factor", "tpm_factor")


def normalized_counts(spark, data_dir):
    return _counts(spark, data_dir).normalized.select("cohort_id", "sample_id", "feature_id", "raw_count", "norm_count")


def library_totals(spark, data_dir):
    return _counts(spark, data_dir).totals.select("cohort_id", "sample_id", "raw_total", "norm_total")


def feature_moments(spark, data_dir):
    return _counts(spark, data_dir).moments.select("cohort_id", "feature_id", "base_mean", "variance", "all_zero")


def gene_aggregation(spark, data_dir):
    a = _abundance(spark, data_dir)
    g = a.gene_table.join(a.gene_pass, ["cohort_id", "gene_id"], "left")
    return _one(g).select("gene_id", "sample_id", "est_counts", "tpm", F.coalesce("passes", F.lit(False)).alias("passes"))


def log_abundance(spark, data_dir):
    a = _abundance(spark, data_dir, with_annotation=False)
    long = a.y.join(a.meta.select("cohort_id", "sample_ids"), "cohort_id").select(
        "cohort_id", "feature_id", F.explode(F.arrays_zip("sample_ids", "y")).alias("z"))
    return _one(long).select(F.col("z.sample_ids").alias("sample_id"), "feature_id", F.col("z.y").alias("value"))


def technical_variance(spark, data_dir):
    return _one(_abundance(spark, data_dir, with_annotation=False).tech_var).select("feature_id", "tech_var")


def feature_restriction(spark, data_dir):
    a = _abundance(spark, data_dir, with_annotation=False)
    keep = _one(a.passes).filter("passes").select("feature_id")
    return a.obs.join(keep, "feature_id", "left_semi").select("sample_id", "feature_id", "est_counts", "tpm")


def normalized_write(spark, data_dir):
    """Normalised observations written twice (all, and passing features); returns the full table."""
    a = _abundance(spark, data_dir, with_annotation=False)
    norm = a.normalized.join(a.passes.select("cohort_id", "feature_id", "passes"), ["cohort_id", "feature_id"])
    rows = _one(norm).select("sample_id", "feature_id", "est_counts", "tpm", "passes")
    full, _filtered = W.write_normalized(rows, output_dir(spark, "normalized"))
    return full


def custom_feature_filter(spark, data_dir):
    """A caller-given predicate (here: estimated count of at least 10 in at least 3 samples)."""
    def pred(v):
        return F.aggregate(v, F.lit(0), lambda acc, x: acc + (x >= 10).cast("int")) >= 3

    a = _abundance(spark, data_dir, with_annotation=False, feature_filter=pred)
    return _one(a.passes).select("feature_id", "passes")


def custom_size_factors(spark, data_dir):
    """A caller-given normaliser (here: no normalisation, every factor 1.0) and its effect."""
    a = _abundance(spark, data_dir, with_annotation=False, normaliser=unit_factors)
    return _one(a.factors.join(a.normalized.groupBy("cohort_id", "sample_id").agg(
        F.sum("est_counts").alias("total_est_counts")), ["cohort_id", "sample_id"]))


# count model ----------------------------------------------------------------------------------

def feature_dispersion(spark, data_dir):
    return _counts(spark, data_dir).gene_dispersions.select(
        "cohort_id", "feature_id", "base_mean", "base_var", "all_zero", "disp_init", "disp_gene")


def dispersion_trend(spark, data_dir):
    return _counts(spark, data_dir).trend


def dispersion_prior(spark, data_dir):
    return _counts(spark, data_dir).prior


def dispersion_shrinkage(spark, data_dir):
    return _counts(spark, data_dir).mle_fits.select("cohort_id", "feature_id", "disp_map", "disp_final", "disp_outlier")


def dispersion_table(spark, data_dir):
    return _counts(spark, data_dir).dispersion_table


def nb_fit(spark, data_dir):
    """One row per coefficient with its row of the covariance matrix; NULLs for features without counts."""
    a = _counts(spark, data_dir)
    names = a.levels.groupBy("cohort_id").agg(F.sort_array(F.collect_list(F.struct("level_index", "level"))).alias("l"))
    f = a.mle_fits.join(names, "cohort_id").select(
        "cohort_id", "feature_id", F.posexplode(
            F.coalesce("beta", F.array_repeat(F.lit(None).cast("double"), F.size("l")))).alias("pos", "log2_coef"),
        "cov", "l", "fit_status")
    term = F.when(F.col("pos") == 0, F.lit("(Intercept)")).otherwise(
        F.concat(F.lit("condition"), F.element_at("l", F.col("pos") + 1)["level"]))
    p = F.size("l")
    var = F.element_at("cov", F.col("pos") * p + F.col("pos") + 1)
    return f.select("cohort_id", "feature_id", term.alias("term"), "log2_coef", var.alias("variance"),
                    F.sqrt(var).alias("std_error"), F.slice("cov", F.col("pos") * p + 1, p).alias("covariance"), "fit_status")


def effect_shrinkage(spark, data_dir):
    """Contrasts with effects shrunk by a zero-centred normal prior."""
    return _counts(spark, data_dir, shrink=True).results


def count_outliers(spark, data_dir):
    return _counts(spark, data_dir).outliers


def pairwise_contrasts(spark, data_dir):
    """Tests of every condition pair, with the way each fit ended; samples without a condition are set aside."""
    a = _counts(spark, data_dir)
    set_aside(a.unlabelled, "samples_without_condition")
    return a.results.drop("filter_threshold")


def default_contrast(spark, data_dir):
    return _counts(spark, data_dir).default_results


def independent_filtering(spark, data_dir):
    """Every contrast row with its pair's base-mean cutoff; below it the adjusted p-value is NULL."""
    return _counts(spark, data_dir).results.select(
        *R.PAIR, "feature_id", "base_mean", "p_value", "filter_threshold", "p_adj")


def regularized_log(spark, data_dir):
    """Regularised log values, how each feature's fit ended, and the library's total over expressed features."""
    a = _counts(spark, data_dir)
    rlog = a.rlog.select("cohort_id", "sample_id", "feature_id", "rlog", "fit_status")
    return rlog.join(a.rlog_totals, ["cohort_id", "sample_id"], "left")


def expressed_features(spark, data_dir):
    return _counts(spark, data_dir).expressed.select("cohort_id", "feature_id", "rlog_sum")


def top_expressed(spark, data_dir):
    return _counts(spark, data_dir).top_expressed.select("cohort_id", "rank", "feature_id", "mean_rlog", "sample_id", "rlog")


def complete_results(spark, data_dir):
    return _counts(spark, data_dir).complete


def significant_hits(spark, data_dir):
    return R.significant(_counts(spark, data_dir).complete)


def sub_significant_hits(spark, data_dir):
    return R.sub_significant(_counts(spark, data_dir).complete)


def off_scale_hits(spark, data_dir):
    return R.off_scale_hits(_counts(spark, data_dir).complete)


def ranked_results(spark, data_dir):
    return _counts(spark, data_dir).ranked


def tiered_report(spark, data_dir):
    return _counts(spark, data_dir).report


def cohort_hit_overview(spark, data_dir):
    return _counts(spark, data_dir).hit_overview


def count_contrast_analysis(spark, data_dir):
    """The whole count analysis: the tiered report of every cohort and pair, and each cohort's sample QC."""
    return _counts(spark, data_dir).full_report


def contrast_report_write(spark, data_dir):
    """Every pair's three-part report as text, also of pairs without a complete result."""
    a = _counts(spark, data_dir)
    return W.write_contrast_report(a.report, a.pairs, output_dir(spark, "contrast_reports"))


def ma_table(spark, data_dir):
    """Count-side MA rows (tiers, +-5 range) stacked with abundance-side rows (significance, spike-ins)."""
    c = R.ma_table_counts(_counts(spark, data_dir).complete).select(
        F.lit("count").alias("analysis"), "cohort_id", F.concat_ws("_vs_", "numerator", "denominator").alias("test"),
        "feature_id", F.col("base_mean").alias("mean"), F.col("log2_fc").alias("effect"), "tier",
        "out_of_range", F.lit(None).cast("boolean").alias("spike_in"))
    a = R.ma_table_abundance(_abundance(spark, data_dir).wald).select(
        F.lit("abundance").alias("analysis"), "cohort_id", F.col("term").alias("test"), "feature_id",
        F.col("mean_obs").alias("mean"), F.col("b").alias("effect"),
        F.when(F.col("significant"), "significant").otherwise("none").alias("tier"),
        F.lit(None).cast("boolean").alias("out_of_range"), "spike_in")
    return c.unionByName(a)


def volcano_table(spark, data_dir):
    c = R.volcano_table_counts(_counts(spark, data_dir).complete).select(
        F.lit("count").alias("analysis"), "cohort_id", F.concat_ws("_vs_", "numerator", "denominator").alias("test"),
        "feature_id", F.col("log2_fc").alias("effect"), F.col("neg_log10_p_adj").alias("neg_log10_q"), "tier",
        "off_scale", F.lit(None).cast("boolean").alias("spike_in"), "favoured")
    a = R.volcano_table_abundance(_abundance(spark, data_dir).wald).select(
        F.lit("abundance").alias("analysis"), "cohort_id", F.col("term").alias("test"), "feature_id",
        F.col("b").alias("effect"), "neg_log10_q", F.when(F.col("significant"), "significant").otherwise("none").alias("tier"),
        F.lit(None).cast("boolean").alias("off_scale"), "spike_in", F.col("direction").alias("favoured"))
    return c.unionByName(a)


# count QC -------------------------------------------------------------------------------------

def sample_distances(spark, data_dir):
    return _counts(spark, data_dir).distances


def sample_clustering(spark, data_dir):
    return _counts(spark, data_dir).clustering


def sample_pca(spark, data_dir):
    return _counts(spark, data_dir).scores


def feature_loadings(spark, data_dir):
    return _counts(spark, data_dir).loadings


def component_description(spark, data_dir):
    return _counts(spark, data_dir).components


def stacked_components(spark, data_dir):
    return _counts(spark, data_dir).components.orderBy("cohort_id", "component", "rank")


def component_description_write(spark, data_dir):
    return W.write_component_description(_counts(spark, data_dir).components, output_dir(spark, "components"))


# abundance model ------------------------------------------------------------------------------

def linear_fit(spark, data_dir):
    a = _abundance(spark, data_dir, with_annotation=False)
    f = _one(a.fits).select("model", "feature_id", F.posexplode(F.arrays_zip("terms", "b")).alias("pos", "z"), "rss", "raw_var")
    return f.select("model", "feature_id", F.col("z.terms").alias("term"), F.col("z.b").alias("b"), "rss", "raw_var")


def trend_support(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).support.select(
        "cohort_id", "model", "feature_id", "bin", "mean_obs", "raw_var_pmax", "in_iqr")


def variance_trend(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).shrunk.select(
        "cohort_id", "model", "feature_id", "mean_obs", "raw_var", "smooth_var")


def variance_shrinkage(spark, data_dir):
    s = _abundance(spark, data_dir, with_annotation=False).shrunk
    cov = F.transform("xtx_inv", lambda row: F.transform(row, lambda v: v * F.col("total_var")))
    return s.select("cohort_id", "model", "feature_id", "raw_var", "smooth_var", "final_var", "tech_var", "total_var",
                    cov.alias("coef_cov"))


def wald_tests(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).wald


def likelihood_ratio_test(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).lrt_tested


def fdr_adjustment(spark, data_dir):
    w = _abundance(spark, data_dir, with_annotation=False).wald
    return w.select("cohort_id", "term", "feature_id", "p_value", "q_value")


def discovery_counts(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).discovery_counts


def discoveries(spark, data_dir):
    return R.discoveries(_abundance(spark, data_dir, with_annotation=False).wald)


def spike_in_hits(spark, data_dir):
    return R.spike_ins(_abundance(spark, data_dir, with_annotation=False).wald).select(
        "cohort_id", "term", "feature_id", "b", "q_value")


def result_annotation(spark, data_dir):
    return _abundance(spark, data_dir).wald


def result_listing(spark, data_dir):
    """Wald tables (tested features only) stacked with the LRT table (every feature)."""
    a = _abundance(spark, data_dir, with_annotation=False)
    w = a.wald.select(F.lit("wald").alias("test"), "cohort_id", "term", "feature_id", "p_value", "q_value")
    lr = a.lrt.select(F.lit("lrt").alias("test"), "cohort_id", F.lit("reduced:full").alias("term"), "feature_id",
                      "p_value", "q_value")
    return w.unionByName(lr)


def qq_table(spark, data_dir):
    return R.qq_table(_abundance(spark, data_dir, with_annotation=False).wald)


def mean_variance_table(spark, data_dir):
    return _abundance(spark, data_dir, with_annotation=False).mean_variance


def abundance_pca(spark, data_dir):
    return _one(_abundance(spark, data_dir, with_annotation=False).pca_scores).select("sample_id", "component", "score")


def explained_variance(spark, data_dir):
    return _one(_abundance(spark, data_dir, with_annotation=False).explained_variance).select("component", "percent")


def abundance_qc_report(spark, data_dir):
    """PCA scores, explained variance and the mean-variance table stacked in one long table."""
    a = _abundance(spark, data_dir, with_annotation=False)
    pca = a.pca_scores.select(F.lit("pca").alias("section"), "cohort_id", F.col("sample_id").alias("item"), "component",
                              F.col("score").alias("x"), F.lit(None).cast("double").alias("y"),
                              F.lit(None).cast("double").alias("trend"), F.lit(None).cast("boolean").alias("flag"))
    ev = a.explained_variance.select(F.lit("explained_variance").alias("section"), "cohort_id",
                                     F.lit(None).cast("string").alias("item"), "component", F.col("percent").alias("x"),
                                     F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("trend"),
                                     F.lit(None).cast("boolean").alias("flag"))
    mv = a.mean_variance.select(F.lit("mean_variance").alias("section"), "cohort_id", F.col("feature_id").alias("item"),
                                F.lit(None).cast("int").alias("component"), F.col("mean_obs").alias("x"),
                                F.col("raw_var_root4").alias("y"), F.col("smooth_var_root4").alias("trend"),
                                F.col("in_iqr").alias("flag"))
    return pca.unionByName(ev).unionByName(mv)


def abundance_wald_analysis(spark, data_dir):
    """Wald test per design column with q-values, annotated, and each column's number of discoveries."""
    a = _abundance(spark, data_dir)
    counts = R.discovery_counts(a.wald, None, a.sig_level).drop("test")
    return a.wald.join(counts, ["cohort_id", "term"])


def abundance_lrt_analysis(spark, data_dir):
    return _abundance(spark, data_dir).lrt


def test_results_write(spark, data_dir):
    a = _abundance(spark, data_dir, with_annotation=False)
    return W.write_test_results(a.wald, a.lrt, output_dir(spark, "test_results"))


def fit_summary_write(spark, data_dir):
    a = _abundance(spark, data_dir, with_annotation=False)
    s = a.shrunk.filter(F.col("model") == "full").select(
        "cohort_id", "feature_id", "rss", "mean_obs", "var_obs", "tech_var", F.col("raw_var").alias("sigma_sq"),
        F.col("smooth_var").alias("smooth_sigma_sq"), F.col("final_var").alias("final_sigma_sq"),
        (F.col("m") - F.col("p")).alias("degrees_free"))
    return W.write_fit_summary(s, output_dir(spark, "fit_summary"))


def timepoint_wald_slice(spark, data_dir):
    """Per time point, each transcript's difference from the baseline condition, ranked, with a 10% FDR flag.

    The count sheet knows the libraries' time points. Libraries without one, and time points whose
    design can't be tested, are set aside with the reason.
    """
    def t(name):
        return TB.read_table(spark, data_dir, name)

    a = AbundanceAnalysis(with_time_points(t(TB.ABUNDANCE_SHEET), t(TB.COUNT_SHEET)), t(TB.ABUNDANCES), t(TB.BOOTSTRAPS),
                          cohort_by="time_point")
    time_point = F.substring_index("cohort_id", "time_point=", -1)
    set_aside(a.samples.filter("time_point IS NULL").select("sample_id", F.lit("no_time_point").alias("reason")),
              "samples_without_time_point")
    set_aside(a.models.filter("model = 'full' AND NOT full_rank").select(
        time_point.alias("time_point"), F.when(F.col("m") <= F.col("p"), "too_few_samples").otherwise(
            "dependent_design_columns").alias("reason")), "untestable_time_points")
    ranked = rank_rows(a.wald, ["cohort_id", "term"], [F.col("q_value").asc_nulls_last(), "feature_id"])
    return ranked.select(
        time_point.alias("time_point"), "term", "feature_id", "b", F.col("smooth_sigma_sq").alias("smooth_var"), "se_b",
        "p_value", "q_value", F.coalesce(F.col("q_value") <= 0.1, F.lit(False)).alias("significant"),
        F.col("rank").cast("bigint"))


def gene_level_wald(spark, data_dir):
    return _abundance(spark, data_dir, gene_level=True).wald


def gene_level_lrt(spark, data_dir):
    return _abundance(spark, data_dir, gene_level=True).lrt


def covariate_wald_analysis(spark, data_dir):
    """Condition effects on transcripts, adjusted for localization and for RNA quality as a number.

    Samples without either covariate are set aside.
    """
    a = _abundance(spark, data_dir, with_annotation=False, formula="condition + localization + rin", numeric=("rin",))
    set_aside(a.left_out, "samples_without_covariates")
    places = a.models.filter("model = 'full'").select("cohort_id", F.posexplode("terms").alias("pos", "term"))
    return a.wald.join(places, ["cohort_id", "term"]).select(
        "term", "pos", "feature_id", "b", F.col("smooth_sigma_sq").alias("smooth_var"), "se_b", "p_value", "q_value")


# comparisons ----------------------------------------------------------------------------------

def component_covariates(spark, data_dir):
    """Which recorded covariates explain the two main components of the abundances."""
    a = _abundance(spark, data_dir, with_annotation=False)
    return explained_by_covariates(_one(a.pca_scores).filter("component <= 2").select("sample_id", "component", "score"),
                                   a.samples, ["condition", "cell", "localization", "batch"], ["rin"])


def cross_cohort_effects(spark, data_dir):
    """Condition effects combined over time points and, separately, over series."""
    return combine_cohorts(_counts(spark, data_dir).results)


def count_abundance_concordance(spark, data_dir):
    """Every gene's condition effect from the count files beside the one from transcript abundances.

    Genes found on one side only, and pairs that lack abundances, are set aside.
    """
    c, a = _counts(spark, data_dir), _abundance(spark, data_dir)
    members = c.cohorts.select("cohort_id", "sample_id", "condition").join(
        a.obs.select("sample_id").distinct(), "sample_id", "left_semi")
    matched, one_sided, without = compare_with_abundances(
        c.results, _one(a.gene_table).select("gene_id", "sample_id", "est_counts"), members)
    set_aside(one_sided, "genes_found_on_one_side")
    set_aside(without, "pairs_without_abundances")
    return matched


# genes ----------------------------------------------------------------------------------------

def transcript_usage_shifts(spark, data_dir):
    """Which transcripts take a larger or smaller share of their gene's expression in another condition."""
    a = _abundance(spark, data_dir)
    return usage_shifts(a.obs, a.annotation, a.samples)


def _gene_values(a: AbundanceAnalysis) -> DataFrame:
    """``gene_id, y``: log abundances of the genes that pass, over all samples in order of their id."""
    y = packed_values(a.gene_table.withColumnRenamed("gene_id", "feature_id"), a.index,
                      passing(a.gene_pass.withColumnRenamed("gene_id", "feature_id")), "est_counts", log=True)
    return _one(y).filter("feature_id IS NOT NULL").withColumnRenamed("feature_id", "gene_id")


def theme_shifts(spark, data_dir):
    """Words of gene descriptions whose genes shift together between conditions."""
    a = _abundance(spark, data_dir, formula="1")
    places = a.index.filter("condition IS NOT NULL").groupBy("condition").agg(
        F.sort_array(F.collect_list("idx")).alias("places")).filter(F.size("places") >= 2)
    words = description_words(a.annotation_rows, a.annotation, clean("target_id"))
    return themes(_gene_values(a), places, words)


def batch_adjusted_abundances(spark, data_dir):
    """Log abundances with the differences between batches removed and those between conditions kept."""
    a = _abundance(spark, data_dir, with_annotation=False, formula="1")
    members = a.index.join(a.samples.select("sample_id", "batch"), "sample_id").filter("condition IS NOT NULL AND batch IS NOT NULL")
    model = materialize(model_matrices(encode_design(members, a.samples, ["condition", "batch"])).filter("model = 'full'"), "batch_design")
    if not model.filter("NOT independent").isEmpty():
        raise ValueError("the samples can't tell differences between batches from those between conditions")
    places = F.broadcast(members.groupBy("cohort_id").agg(F.sort_array(F.collect_list(F.struct("sample_id", "idx"))).alias("e")))
    own = a.y.join(places, "cohort_id").select("cohort_id", "feature_id", F.transform("e.idx", lambda k: F.get("y", k)).alias("y"))
    adjusted = without_factor_effects(own, model, "batch").join(places, "cohort_id")
    return adjusted.select("feature_id", F.explode(F.arrays_zip(F.col("e.sample_id").alias("sample"), "y", "adjusted")).alias("z")).select(
        F.col("z.sample").alias("sample_id"), "feature_id", F.col("z.y").alias("value"), "z.adjusted")


def coexpressed_genes(spark, data_dir):
    """The ten genes whose abundance follows each gene most closely over all samples."""
    return nearest_genes(_gene_values(_abundance(spark, data_dir, formula="1")))
