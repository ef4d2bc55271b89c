"""Dense matrices in long and packed form.

Zero counts are observations, so a cohort's matrix must be complete before any mean, filter
or fit. The packed form holds one row per (cohort, feature) with the values of all cohort
samples in a fixed order (samples sorted by id). It is built by one shuffle on the feature
key and needs no cross join: missing samples are filled from a map inside the row. The long
dense form is the packed form exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_index(cohorts: DataFrame) -> DataFrame:
    """``cohort_id, sample_id, condition, idx, n``: position of each sample in its cohort."""
    w = Window.partitionBy("cohort_id").orderBy("sample_id")
    return cohorts.select("cohort_id", "sample_id", "condition").withColumn(
        "idx", (F.row_number().over(w) - 1).cast("int")
    ).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("cohort_id")).cast("int"))


def cohort_meta(index: DataFrame) -> DataFrame:
    """One row per cohort: ``n`` and the sample ids and conditions in matrix order."""
    entries = F.sort_array(F.collect_list(F.struct("idx", "sample_id", "condition")))
    return index.groupBy("cohort_id").agg(F.first("n").alias("n"), entries.alias("e")).select(
        "cohort_id",
        "n",
        F.col("e.sample_id").alias("sample_ids"),
        F.col("e.condition").alias("conditions"),
    )


def pack(long: DataFrame, index: DataFrame, value: str, fill, out: str = "values",
         features: DataFrame | None = None) -> DataFrame:
    """Packed dense rows ``cohort_id, feature_id, <out>`` from sparse long rows.

    ``long`` has ``sample_id, feature_id, <value>``; a sample of the cohort without a row for a
    feature gets ``fill``. The cohort's features are those with a row in any of its samples,
    or ``features`` (``cohort_id, feature_id``) when given.
    """
    obs = long.select("sample_id", "feature_id", F.col(value).alias("_v")).join(
        index.select("cohort_id", "sample_id", "idx"), "sample_id"
    )
    if features is not None:
        obs = obs.join(features.select("cohort_id", "feature_id"), ["cohort_id", "feature_id"], "left_semi")
    grouped = obs.groupBy("cohort_id", "feature_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "_v"))).alias("_m")
    )
    if features is not None:
        grouped = features.select("cohort_id", "feature_id").join(grouped, ["cohort_id", "feature_id"], "left")
    sizes = index.select("cohort_id", "n").distinct()
    fill_col = F.lit(fill)
    return grouped.join(sizes, "cohort_id").select(
        "cohort_id",
        "feature_id",
        F.transform(
            F.sequence(F.lit(0), F.col("n") - 1),
            lambda i: F.coalesce(F.element_at(F.col("_m"), i), fill_col.cast(long.schema[value].dataType)),
        ).alias(out),
    )


def unpack(packed: DataFrame, meta: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Long rows ``cohort_id, sample_id, feature_id, condition, <columns>`` from packed arrays.

    ``keep`` names columns of ``packed`` that every row of the feature repeats.
    """
    zipped = F.arrays_zip(F.col("sample_ids"), F.col("conditions"), *[F.col(c) for c in columns])
    return (
        packed.join(meta.select("cohort_id", "sample_ids", "conditions"), "cohort_id")
        .select("cohort_id", "feature_id", *keep, F.explode(zipped).alias("z"))
        .select(
            "cohort_id",
            F.col("z.sample_ids").alias("sample_id"),
            "feature_id",
            F.col("z.conditions").alias("condition"),
            *[F.col(f"z.{c}").alias(c) for c in columns],
            *keep,
        )
    )
