"""Abundance analysis: sample sheet, abundances and bootstraps to Wald and likelihood-ratio tests.

Flow per cohort (all samples, or one per value of a grouping covariate): clean rows,
prevalence filter, median-of-ratios factors for counts and TPM on passing features,
``ln(x + 0.5)`` values, bootstrap technical variance, least-squares fits of the full and the
intercept-only design, a smoothed variance trend per model, Wald tests per design column and
the likelihood-ratio test, each with BH q-values. Optionally everything runs on genes, after
rolling transcripts up through the annotation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import number
from ..operators import abundance as AB
from ..operators import cohorts as CO
from ..operators import linear_model as LM
from ..operators import qc as QC
from ..operators import reports as R
from ..operators.design import encode_design, model_matrices, parse_terms
from ..operators.fdr import adjust_fdr
from ..operators.matrix import cohort_index, cohort_meta
from ..operators.normalization import median_of_ratios, prevalence_filter
from ..session import build_steps, materialize
from ..sinks.writers import load_analysis, save_analysis
from ..sources import abundances as SRC
from ..sources import tables as TB


class AbundanceAnalysis:
    """Lazily built tables of the abundance analysis.

    Parameters mirror the options of a command-line run: ``formula`` (design terms), ``numeric``
    (covariates of it that are numbers, each one continuous column),
    ``cohort_by`` (covariate splitting the samples into cohorts, or None for one cohort),
    ``select`` (``(column, value)`` sample selection), ``max_bootstrap``, ``min_est`` and
    ``min_prop`` (prevalence filter), ``normaliser`` (callable returning factors; the
    median-of-ratios default), ``feature_filter`` (callable on packed est_counts replacing the
    prevalence filter), ``gene_level`` (aggregate through the annotation) and ``sig_level``.
    """

    def __init__(self, sheet: DataFrame, abundances: DataFrame, bootstraps: DataFrame | None = None,
                 annotation: DataFrame | None = None, formula: str = "condition", cohort_by: str | None = None,
                 select: tuple[str, str] | None = None, max_bootstrap: int | None = None, min_est: float = 5,
                 min_prop: float = 0.47, normaliser=median_of_ratios, feature_filter=None,
                 gene_level: bool = False, sig_level: float = 0.1, numeric: tuple[str, ...] = ()):
        self.sheet, self.abundance_rows, self.bootstrap_rows, self.annotation_rows = sheet, abundances, bootstraps, annotation
        self.terms, self.numeric = parse_terms(formula), tuple(numeric)
        self.covariates = list(dict.fromkeys(c for t in self.terms for c in t.split(":")))
        self.cohort_by, self.select = cohort_by, select
        self.max_bootstrap, self.min_est, self.min_prop = max_bootstrap, min_est, min_prop
        self.normaliser, self.feature_filter = normaliser, feature_filter
        self.gene_level, self.sig_level = gene_level, sig_level
        if gene_level and annotation is None:
            raise ValueError("gene-level analysis needs the transcript-to-gene annotation")

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, with_annotation: bool = True, **kw) -> "AbundanceAnalysis":
        ann = TB.read_table(spark, data_dir, TB.ANNOTATION) if with_annotation else None
        return cls(TB.read_table(spark, data_dir, TB.ABUNDANCE_SHEET), TB.read_table(spark, data_dir, TB.ABUNDANCES),
                   TB.read_table(spark, data_dir, TB.BOOTSTRAPS), ann, **kw)

    # saving -----------------------------------------------------------------------------------
    def save(self, out_dir: str, results: bool = True) -> None:
        """Writes the analysis to ``out_dir``: parameters, prepared tables, fits and, with ``results``, the tests."""
        names = ["samples", "index", "obs", "passes", "factors", "design", "models", "y", "tech_var", "fits", "shrunk"]
        names += ["annotation"] * (self.annotation_rows is not None) + ["gene_table", "gene_pass"] * self.gene_level
        if results:
            names += ["normalized", "replicates", "lrt"] + ["wald"] * bool(self.terms)
        params = {"formula": "+".join(self.terms) or "1", "numeric": self.numeric, "cohort_by": self.cohort_by, "select": self.select,
                  "max_bootstrap": self.max_bootstrap, "min_est": self.min_est, "min_prop": self.min_prop,
                  "gene_level": self.gene_level, "sig_level": self.sig_level}
        save_analysis({name: getattr(self, name) for name in names}, params, out_dir)

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> "AbundanceAnalysis":
        """A saved analysis to go on with. It reads the saved tables, never the inputs of the study."""
        tables, params = load_analysis(spark, out_dir)
        analysis = cls(None, None, None, tables.get("annotation"), **params)
        analysis.__dict__.update(tables)
        return analysis

    # inputs -----------------------------------------------------------------------------------
    @cached_property
    def samples(self) -> DataFrame:
        s = SRC.abundance_samples(self.sheet)
        if self.select is not None:
            s = SRC.select_samples(s, *self.select)
        return materialize(s, "abundance_samples")

    @cached_property
    def obs_ingest(self):
        return SRC.read_abundances(self.samples, self.abundance_rows)

    @cached_property
    def obs(self) -> DataFrame:
        return materialize(self.obs_ingest.clean, "clean_abundances")

    @cached_property
    def replicate_rows(self) -> DataFrame:
        """Rows of the replicates in use; the cap comes before anything else touches them."""
        return SRC.cap_bootstraps(self.bootstrap_rows, self.max_bootstrap)

    @cached_property
    def boot_ingest(self):
        return SRC.read_bootstraps(self.samples, self.replicate_rows)

    @cached_property
    def bootstraps(self) -> DataFrame:
        return materialize(self.boot_ingest.clean, "clean_bootstraps")

    @cached_property
    def replicates(self) -> DataFrame:
        return SRC.sample_replicates(self.samples, self.replicate_rows)

    @cached_property
    def annotation_ingest(self):
        return SRC.read_annotation(self.annotation_rows)

    @cached_property
    def annotation(self) -> DataFrame:
        return materialize(self.annotation_ingest.clean, "annotation")

    # cohorts and design -----------------------------------------------------------------------
    @cached_property
    def encoded_samples(self) -> DataFrame:
        """All samples; a numeric covariate that is no finite number is NULL."""
        return self.samples.withColumns({c: number(c) for c in self.numeric})

    @cached_property
    def design_samples(self) -> DataFrame:
        """Samples with every design covariate present; :attr:`left_out` lists the others."""
        return self.encoded_samples.dropna(subset=self.covariates) if self.covariates else self.samples

    @cached_property
    def left_out(self) -> DataFrame:
        """Samples that the design can't use, with the covariates they lack."""
        lacking = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in self.covariates])
        return self.encoded_samples.select("sample_id", lacking.alias("missing_covariates")).filter("missing_covariates != ''")

    @cached_property
    def members(self) -> DataFrame:
        s = self.design_samples
        if "condition" not in s.columns:
            s = s.withColumn("condition", F.lit(None).cast("string"))
        if self.cohort_by is None:
            return CO.single_cohort(s)
        return CO.expand_cohorts(s, [(self.cohort_by, self.cohort_by)])

    @cached_property
    def index(self) -> DataFrame:
        return materialize(cohort_index(self.members), "abundance_index")

    @cached_property
    def meta(self) -> DataFrame:
        return cohort_meta(self.index)

    @cached_property
    def sizes(self) -> DataFrame:
        return self.index.select("cohort_id", "n").distinct()

    @cached_property
    def design(self) -> DataFrame:
        return encode_design(self.index.select("cohort_id", "sample_id"), self.encoded_samples, self.terms, self.numeric)

    @cached_property
    def models(self) -> DataFrame:
        """Model matrices; a single cohort whose design can't be fitted is an error."""
        models = materialize(model_matrices(self.design), "design_models")
        if self.cohort_by is None:
            for m in models.filter("model = 'full' AND NOT full_rank").select("m", "p").collect():
                raise ValueError(f"the design has {m.p} columns for {m.m} samples, or columns that depend on each other")
        return models

    # preparation ------------------------------------------------------------------------------
    @cached_property
    def cohort_obs(self) -> DataFrame:
        return AB.cohort_rows(self.obs, self.index)

    @cached_property
    def passes(self) -> DataFrame:
        """Transcript filter per cohort: prevalence, or the caller's predicate."""
        if self.feature_filter is not None:
            from ..operators.normalization import custom_filter

            packed = AB._pack_cohort(self.cohort_obs, self.index,
                                     self.cohort_obs.select("cohort_id", "feature_id").distinct(), "est_counts")
            flt = custom_filter(packed, self.feature_filter)
            return materialize(flt, "feature_filter")
        return materialize(prevalence_filter(self.cohort_obs, self.sizes, "est_counts", self.min_est, self.min_prop),
                           "prevalence")

    @cached_property
    def factors(self) -> DataFrame:
        return materialize(AB.abundance_factors(self.cohort_obs, self.passes, self.sizes, self.normaliser), "abundance_factors")

    @cached_property
    def normalized(self) -> DataFrame:
        return AB.normalized_rows(self.cohort_obs, self.factors)

    @cached_property
    def gene_table(self) -> DataFrame:
        return materialize(AB.gene_rows(self.normalized, self.annotation), "gene_rows")

    @cached_property
    def gene_pass(self) -> DataFrame:
        return AB.gene_passes(self.passes, self.annotation)

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Normalised rows at the analysis level (transcripts, or genes)."""
        if self.gene_level:
            return self.gene_table.withColumnRenamed("gene_id", "feature_id")
        return self.normalized

    @cached_property
    def feature_passes(self) -> DataFrame:
        if self.gene_level:
            return self.gene_pass.withColumnRenamed("gene_id", "feature_id")
        return self.passes

    @cached_property
    def filtered(self) -> DataFrame:
        return AB.passing(self.feature_passes)

    @cached_property
    def y(self) -> DataFrame:
        return materialize(AB.packed_values(self.feature_rows, self.index, self.filtered, "est_counts", log=True), "log_values")

    @cached_property
    def boot_values(self) -> DataFrame:
        b = AB.cohort_rows(self.replicates, self.index).join(
            self.factors.select("cohort_id", "sample_id", "count_factor"), ["cohort_id", "sample_id"])
        b = b.withColumn("value", F.col("est_counts") / F.col("count_factor")).select(
            "cohort_id", "sample_id", "bootstrap_id", "feature_id", "value")
        if self.gene_level:
            b = AB.gene_bootstraps(b, self.cohort_obs, self.annotation)
        return b

    @cached_property
    def tech_var(self) -> DataFrame:
        return materialize(AB.technical_variance(self.boot_values, self.filtered), "tech_var")

    # model ------------------------------------------------------------------------------------
    @cached_property
    def fits(self) -> DataFrame:
        build_steps(self.index.sparkSession, self, ("obs", "models"), ("filtered",), ("factors",), ("y", "tech_var"))
        return materialize(LM.fit_models(self.y, self.models, self.tech_var), "linear_fits")

    @cached_property
    def support(self) -> DataFrame:
        return materialize(LM.trend_support(self.fits), "trend_support")

    @cached_property
    def curve(self) -> DataFrame:
        return materialize(LM.variance_curve(self.support), "variance_curve")

    @cached_property
    def shrunk(self) -> DataFrame:
        return materialize(LM.shrink_variance(LM.evaluate_curve(self.support, self.curve)), "shrunk_fits")

    def _annotate(self, df: DataFrame) -> DataFrame:
        if self.annotation_rows is None:
            return df
        if self.gene_level:
            genes = self.annotation.groupBy("gene_id").agg(F.min("gene_name").alias("gene_name"))
            return df.join(genes.withColumnRenamed("gene_id", "feature_id"), "feature_id", "left")
        return df.join(self.annotation, "feature_id", "left")

    @cached_property
    def wald(self) -> DataFrame:
        if not self.terms:
            raise ValueError("a Wald test needs a design with more than the intercept")
        w = adjust_fdr(LM.wald_tests(self.shrunk), ["cohort_id", "term"], out="q_value")
        return materialize(self._annotate(w), "wald_results")

    def contrast(self, numerator: str, denominator: str, factor: str = "condition") -> DataFrame:
        """Test of one level of a factor against another, in every cohort that has both.

        ``cohort_id, feature_id, b, smooth_var, se_b, p_value, q_value``, with a family per cohort.
        """
        if factor not in self.terms or any(factor in t.split(":") for t in self.terms if t != factor):
            raise ValueError(f"{factor!r} is not a factor of its own in the design")
        members = self.index.select("cohort_id", "sample_id").join(self.samples.select("sample_id", F.col(factor).alias("level")), "sample_id")
        both = members.filter(F.col("level").isin(numerator, denominator)).groupBy("cohort_id").agg(
            F.countDistinct("level").alias("n")).filter("n = 2").select("cohort_id")
        if both.isEmpty():
            raise ValueError(f"no cohort has samples of both {numerator!r} and {denominator!r}")
        tests = LM.level_contrast(self.shrunk.join(both, "cohort_id", "left_semi"), factor, numerator, denominator)
        return adjust_fdr(materialize(tests, "level_contrast"), ["cohort_id"], out="q_value")

    @cached_property
    def lrt_tested(self) -> DataFrame:
        return adjust_fdr(LM.likelihood_ratio_tests(self.shrunk), ["cohort_id"], out="q_value")

    @cached_property
    def lrt(self) -> DataFrame:
        """LRT listing: every feature of the cohort, NULL statistics for filtered-out ones."""
        every = self.feature_passes.select("cohort_id", "feature_id")
        listed = every.join(self.lrt_tested, ["cohort_id", "feature_id"], "left")
        return materialize(self._annotate(listed), "lrt_results")

    @cached_property
    def discovery_counts(self) -> DataFrame:
        lrt = self.lrt.filter(F.col("p_value").isNotNull())
        return R.discovery_counts(self.wald, lrt, self.sig_level)

    # QC ---------------------------------------------------------------------------------------
    @cached_property
    def tpm_packed(self) -> DataFrame:
        return materialize(AB.packed_values(self.feature_rows, self.index, self.filtered, "tpm", log=False), "tpm_values")

    @cached_property
    def pca_scores(self) -> DataFrame:
        g = QC.gram(self.tpm_packed, "values", scale=False)
        return QC.sample_scores(QC.principal_components(g), self.meta)

    @cached_property
    def explained_variance(self) -> DataFrame:
        g = QC.gram(self.tpm_packed, "values", scale=True)
        return QC.explained_variance(g)

    @cached_property
    def mean_variance(self) -> DataFrame:
        s = self.shrunk.filter(F.col("model") == "full")
        return s.select("cohort_id", "feature_id", "mean_obs", "raw_var", "smooth_var", "final_var", "tech_var",
                        F.pow(F.greatest("raw_var", F.lit(0.0)), 0.25).alias("raw_var_root4"),
                        F.pow("smooth_var", 0.25).alias("smooth_var_root4"), "in_iqr")
