"""foldwise: differential-expression analysis of RNA-Seq count and abundance tables on Spark.

Two analyses are offered, both as compositions of DataFrame operators:

* the count analysis (integer reads per gene and library): per cohort, median-of-ratios
  normalisation, negative-binomial dispersion estimation and shrinkage, a negative-binomial
  GLM, every pairwise condition contrast with independent filtering and Benjamini-Hochberg
  control, a regularised log transform and sample-structure QC;
* the abundance analysis (estimated counts per transcript with bootstrap replicates): a
  prevalence filter, normalisation, bootstrap technical variance, a measurement-error linear
  model with a smoothed biological-variance trend, Wald and likelihood-ratio tests.

Every table is long and carries ``cohort_id`` so that all cohorts run in one Spark plan.
"""

__all__ = ["session"]
