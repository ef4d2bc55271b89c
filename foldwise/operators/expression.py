"""Questions about genes beyond single tests: transcript usage, themes, batches and co-expression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.columns import normal_two_sided_p
from ..functions.numeric import betainc
from ..session import materialize, ship_package
from .fdr import adjust_fdr
from .ranking import rank_rows

GENES_PER_BLOCK = 1024


@F.pandas_udf(DoubleType())
def _t_two_sided(t2: pd.Series, df: pd.Series) -> pd.Series:
    """P(|T| >= t) for Student's t with any positive degrees of freedom, from the square of t."""
    return pd.Series([None if pd.isna(x) else betainc(d / 2, 0.5, d / (d + x)) for x, d in zip(t2, df)], dtype="float64")


def usage_shifts(rows: DataFrame, annotation: DataFrame, samples: DataFrame) -> DataFrame:
    """How each transcript's share of its gene differs between conditions.

    ``rows``: ``sample_id, feature_id, tpm``; ``samples``: ``sample_id, condition``. A share is the
    transcript's part of its gene's summed TPM in a sample; an absent row counts 0, and samples without
    any are left out for the gene. Genes need two transcripts in ``rows``. Of two conditions the earlier
    in code point order is the numerator. p is from Welch's test, NULL with fewer than two samples on a
    side or without any spread; q is within the pair.
    """
    ship_package(rows.sparkSession)
    mapped = rows.join(annotation.select("feature_id", "gene_id").filter("gene_id IS NOT NULL"), "feature_id").join(
        samples.select("sample_id", "condition").filter("condition IS NOT NULL"), "sample_id")
    mapped = materialize(mapped.select("gene_id", "feature_id", "sample_id", "condition", "tpm"), "mapped_transcripts")
    transcripts = mapped.select("gene_id", "feature_id").distinct()
    several = transcripts.groupBy("gene_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gene_id")
    totals = mapped.join(several, "gene_id", "left_semi").groupBy("gene_id", "condition", "sample_id").agg(
        F.sum("tpm").alias("total")).filter("total > 0")
    totals = materialize(totals, "gene_totals")
    shares = mapped.join(totals, ["gene_id", "condition", "sample_id"]).groupBy("gene_id", "feature_id", "condition").agg(
        F.count(F.lit(1)).alias("k"), F.avg(F.col("tpm") / F.col("total")).alias("mean"), F.var_pop(F.col("tpm") / F.col("total")).alias("var"),
        F.min(F.col("tpm") / F.col("total")).alias("low"), F.max(F.col("tpm") / F.col("total")).alias("high"))
    present = totals.groupBy("gene_id", "condition").agg(F.count(F.lit(1)).alias("n"))
    every = transcripts.join(present, "gene_id").join(shares, ["gene_id", "feature_id", "condition"], "left").fillna(
        0, ["k", "mean", "var", "low", "high"])
    # Samples without a row add zeros to mean and variance.
    absent = F.col("n") - F.col("k")
    spread = F.col("k") * F.col("var") + F.col("k") * absent / F.col("n") * F.col("mean") * F.col("mean")
    low = F.when(absent > 0, F.lit(0.0)).otherwise(F.col("low"))
    error = F.when(F.col("high") - low <= 1e-12, F.lit(0.0)).otherwise(spread / (F.col("n") - 1) / F.col("n"))
    each = materialize(every.select("gene_id", "feature_id", "condition", "n", (F.col("k") * F.col("mean") / F.col("n")).alias("share"),
                                    F.when(F.col("n") > 1, error).alias("error")), "transcript_shares")
    sides = [each.select("gene_id", "feature_id", F.col("condition").alias(side), F.col("n").alias(f"n_{side}"),
                         F.col("share").alias(f"{side}_share"), F.col("error").alias(f"error_{side}")) for side in ("numerator", "denominator")]
    pairs = sides[0].join(sides[1], ["gene_id", "feature_id"]).filter("numerator < denominator").withColumn(
        "difference", F.col("numerator_share") - F.col("denominator_share"))
    a, b = F.col("error_numerator"), F.col("error_denominator")
    df = F.try_divide((a + b) * (a + b), a * a / (F.col("n_numerator") - 1) + b * b / (F.col("n_denominator") - 1))
    tested = pairs.withColumn("df", F.when((F.col("n_numerator") > 1) & (F.col("n_denominator") > 1), df)).withColumn(
        "t2", F.when(F.col("df").isNotNull(), F.try_divide(F.col("difference") * F.col("difference"), a + b)))
    tested = materialize(tested.withColumn("p_value", _t_two_sided("t2", "df")), "usage_tests")
    return adjust_fdr(tested, ["numerator", "denominator"], out="q_value").select(
        "numerator", "denominator", "gene_id", "feature_id", "numerator_share", "denominator_share", "difference", "p_value", "q_value")


def description_words(annotation_rows: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """The distinct words, lower-cased, in the descriptions of every gene's transcripts.

    ``annotation_rows`` are as read, ``key`` their cleaned transcript id; ``kept`` maps the accepted ones to genes.
    """
    words = F.regexp_extract_all("description", F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return annotation_rows.select(key.alias("feature_id"), "description").join(
        kept.select("feature_id", "gene_id").filter("gene_id IS NOT NULL"), "feature_id").select(
        "gene_id", F.explode(F.transform(words, F.lower)).alias("word")).distinct()


def _mean_and_deviation(values: Column) -> Column:
    mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / F.size(values)
    squares = F.aggregate(values, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))
    return F.struct(mean.alias("mean"), F.when(F.array_min(values) == F.array_max(values), F.lit(0.0)).otherwise(
        F.sqrt(squares / (F.size(values) - 1))).alias("deviation"))


def theme_shifts(genes: DataFrame, conditions: DataFrame, words: DataFrame) -> DataFrame:
    """Words whose genes shift together between two conditions, by the ranks of all genes.

    ``genes``: ``gene_id, y`` with a value per sample; ``conditions``: ``condition, places`` with the
    samples' positions in ``y``, at least two each. A gene's score is the difference of its means over
    the sum of its standard deviations; genes without any spread are left out. ``higher`` is the chance
    that a gene with the word outscores one without, ties counting half. Words of all genes are left out.
    """
    pair = ["numerator", "denominator"]
    a = conditions.select(F.col("condition").alias("numerator"), F.col("places").alias("a"))
    b = conditions.select(F.col("condition").alias("denominator"), F.col("places").alias("b"))
    pairs = a.join(b, F.col("numerator") < F.col("denominator"))
    sides = [_mean_and_deviation(F.transform(side, lambda k: F.get("y", k))).alias(f"of_{side}") for side in ("a", "b")]
    scored = genes.join(F.broadcast(pairs)).select(*pair, "gene_id", *sides)  # a row per pair of conditions
    spread = F.col("of_a.deviation") + F.col("of_b.deviation")
    scored = scored.filter(spread > 0).select(*pair, "gene_id", ((F.col("of_a.mean") - F.col("of_b.mean")) / spread).alias("score"))
    ranked = materialize(rank_rows(scored, pair, ["score"], total="n", ties_last=True), "gene_ranks")
    ties = ranked.groupBy(*pair, "rank").agg(((F.count(F.lit(1)) - 1) / 2).alias("back"))
    middle = ranked.join(ties, [*pair, "rank"]).select(*pair, "gene_id", "n", (F.col("rank") - F.col("back")).alias("rank"))
    sums = middle.join(words, "gene_id").groupBy(*pair, "word").agg(
        F.count(F.lit(1)).alias("n_genes"), F.sum("rank").alias("ranks"), F.first("n").alias("n"))
    n, rest = F.col("n_genes"), F.col("n") - F.col("n_genes")
    found = sums.filter(rest > 0).withColumn("higher", (F.col("ranks") - n * (n + 1) / 2) / (n * rest)).withColumn(
        "p_value", normal_two_sided_p((F.col("higher") - 0.5) * F.sqrt(12.0 * n * rest / (F.col("n") + 1))))
    return adjust_fdr(materialize(found, "theme_tests"), pair).select(*pair, "word", "n_genes", "higher", "p_value", "p_adj")


def without_factor_effects(y: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    """``y`` less the least-squares effects of ``factor``, whose levels' effects are shifted to sum to 0.

    ``y``: ``cohort_id, feature_id, y`` in the order of the model's samples; ``model``: the full design of
    ``model_matrices`` with ``factor`` as one of its terms.
    """
    own = F.transform("terms", lambda t: F.when(t.startswith(factor), F.lit(1.0)).otherwise(0.0))
    levels = F.aggregate("own", F.lit(1.0), lambda s, v: s + v)

    def dot(u, v):
        return F.aggregate(F.zip_with(u, v, lambda p, q: p * q), F.lit(0.0), lambda s, t: s + t)

    # A row per cohort: each term's least-squares weights and, for every sample, its share in the factor's effect.
    shares = F.transform("own", lambda mine, k: F.transform("x", lambda row: mine * (F.get(row, k) - 1 / levels)))
    design = model.withColumn("own", own).select("cohort_id", F.arrays_zip("h", shares.alias("shares")).alias("terms"))
    # Each coefficient is worked out once for a feature and then shared out to the samples.
    fitted = F.transform("terms", lambda t: F.struct(dot(t["h"], F.col("y")).alias("b"), t["shares"].alias("shares")))
    effects = F.aggregate(fitted, F.transform("y", lambda _: F.lit(0.0)), lambda sums, t: F.zip_with(
        sums, t["shares"], lambda s, share: s + share * t["b"]))
    return y.join(F.broadcast(design), "cohort_id").select(
        "cohort_id", "feature_id", "y", F.zip_with("y", effects, lambda v, e: v - e).alias("adjusted"))


def _standardised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of genes with unit vectors; genes that don't vary are left out."""
    for batch in batches:
        y = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(float) if batch.num_rows else np.empty((0, 1))
        varies = y.min(axis=1) < y.max(axis=1)
        ids, y = batch.column(0).filter(pa.array(varies)), y[varies]
        y = y - y.mean(axis=1, keepdims=True)
        y /= np.linalg.norm(y, axis=1, keepdims=True)
        for k in range(0, len(y), GENES_PER_BLOCK):
            own = ids[k:k + GENES_PER_BLOCK]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([y[k:k + GENES_PER_BLOCK].tobytes()])],
                names=["genes", "vectors"])


def _nearest_in_pair(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        blocks = [(np.array(r.genes, dtype=object), np.frombuffer(r.vectors).reshape(len(r.genes), -1)) for r in group.itertuples()]
        (ids, z), (others, w) = blocks[0], blocks[-1]
        r = z @ w.T
        if len(blocks) == 1:
            r = np.triu(r, 1) + np.triu(r, 1).T
            np.fill_diagonal(r, -np.inf)
        found = []
        for own, near, values in [(ids, others, r)] + ([(others, ids, r.T)] if len(blocks) > 1 else []):
            best = np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
            found.append(pd.DataFrame({"gene_id": np.repeat(own, best.shape[1]), "neighbour_id": near[best.ravel()],
                                       "correlation": np.take_along_axis(values, best, axis=1).ravel()}))
        pairs = pd.concat(found)
        pairs = pairs[pairs["correlation"] > -np.inf]
        return pairs.assign(correlation=pairs["correlation"].clip(-1.0, 1.0))

    return run


def nearest_genes(genes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genes most closely correlated with every gene: ``gene_id, rank, neighbour_id, correlation``.

    ``genes``: ``gene_id, y`` with a value per sample. Genes are packed into blocks, and every two blocks
    are compared by one matrix product, which keeps each gene's best ``k``; so a task holds two blocks,
    and what is kept grows with genes times blocks. A gene that doesn't vary has no correlation.
    """
    ship_package(genes.sparkSession)
    blocks = genes.select("gene_id", "y").mapInArrow(_standardised, "genes array<string>, vectors binary")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "gene_blocks")
    others = blocks.select(F.col("block").alias("other"))
    met = blocks.join(F.broadcast(others)).select(F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "block", "genes", "vectors")
    near = met.groupBy("p", "q").applyInPandas(_nearest_in_pair(k), "gene_id string, neighbour_id string, correlation double")
    order = Window.partitionBy("gene_id").orderBy(F.col("correlation").desc(), "neighbour_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "gene_id", "rank", "neighbour_id", "correlation")
