"""Cohorts, condition levels and condition pairs.

A cohort is a subset of the samples analysed on its own. The count analysis forms one cohort
per time point and, separately, one per series (two grouping sets, not their cross product);
the cohort id names the column, so a label used by both never collides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expand_cohorts(samples: DataFrame, by: list[tuple[str, str]]) -> DataFrame:
    """One cohort per distinct non-null value of each ``(column, label)`` in ``by``.

    Returns ``cohort_id, sample_id, condition`` with ``cohort_id = label=value``.
    """
    stacked = samples.select(
        "sample_id",
        "condition",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("label"), F.col(col).cast("string").alias("value")) for col, label in by])
        ).alias("g"),
    ).filter(F.col("g.value").isNotNull())
    return stacked.select(
        F.concat(F.col("g.label"), F.lit("="), F.col("g.value")).alias("cohort_id"), "sample_id", "condition"
    ).distinct()


def single_cohort(samples: DataFrame, cohort_id: str = "all") -> DataFrame:
    """All samples as one cohort."""
    return samples.select(F.lit(cohort_id).alias("cohort_id"), "sample_id", "condition")


def cohort_summary(cohorts: DataFrame) -> DataFrame:
    """``cohort_id, n_samples, n_conditions`` (distinct non-null conditions)."""
    return cohorts.groupBy("cohort_id").agg(
        F.countDistinct("sample_id").alias("n_samples"),
        F.countDistinct("condition").alias("n_conditions"),
    )


def gate_cohorts(cohorts: DataFrame, min_conditions: int = 2, min_qc_samples: int = 3) -> DataFrame:
    """``cohort_id, testable, qc_eligible``; a cohort needs two conditions to be tested and
    three samples for distances and PCA."""
    s = cohort_summary(cohorts)
    testable = F.col("n_conditions") >= min_conditions
    return s.select(
        "cohort_id",
        testable.alias("testable"),
        (testable & (F.col("n_samples") >= min_qc_samples)).alias("qc_eligible"),
    )


def factor_levels(cohorts: DataFrame, column: str = "condition") -> DataFrame:
    """Levels present per cohort in binary (code point) order: ``cohort_id, level, level_index``.

    The first level is the baseline of the design.
    """
    levels = cohorts.select("cohort_id", F.col(column).alias("level")).filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("cohort_id").orderBy("level")
    return levels.withColumn("level_index", F.row_number().over(w).cast("int"))


def condition_pairs(levels: DataFrame, gating: DataFrame) -> DataFrame:
    """Unordered level pairs of each testable cohort; the earlier level is the numerator."""
    ok = levels.join(gating.filter("testable").select("cohort_id"), "cohort_id", "left_semi")
    a = ok.select("cohort_id", F.col("level").alias("numerator"), F.col("level_index").alias("num_index"))
    b = ok.select("cohort_id", F.col("level").alias("denominator"), F.col("level_index").alias("den_index"))
    return a.join(b, "cohort_id").filter(F.col("num_index") < F.col("den_index"))
