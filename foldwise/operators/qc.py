"""Sample-structure QC: distances, clustering, principal components and their description.

The heavy work is a reduction over all features: each task adds the outer products of its
packed feature rows into an ``m x m`` Gram matrix per cohort and sends it as ``m`` arrays. Only the
sum over all features reaches one task per cohort, for its eigenvectors. Clustering merges pairs of
samples in Spark.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..session import materialize, ship_package
from .ranking import rank_rows

GRAM_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("i", T.IntegerType()),
    T.StructField("g", T.ArrayType(T.DoubleType())), T.StructField("n_features", T.LongType()),
])


def _shipped(df):
    ship_package(df.sparkSession)
    return df


def _gram_rows(sums: dict[tuple[str, int], tuple[np.ndarray, int]]) -> pd.DataFrame:
    return pd.DataFrame([(c, i, g, n) for (c, i), (g, n) in sums.items()], columns=GRAM_SCHEMA.names)


def _gram_batches(column: str, scale: bool):
    def run(batches):
        acc: dict[str, tuple[np.ndarray, int]] = {}
        for pdf in batches:
            for cohort, part in pdf.groupby("cohort_id", sort=False):
                z = np.stack(part[column].to_numpy()).astype(float)
                mean = z.mean(axis=1, keepdims=True)
                z = z - mean
                if scale:
                    sd = np.sqrt((z * z).mean(axis=1))
                    keep = sd > 1e-12 * np.maximum(np.abs(mean[:, 0]), 1.0)  # what rounding leaves of a constant
                    z = z[keep] / sd[keep, None]
                before = acc.get(cohort, (0.0, 0))
                acc[cohort] = (before[0] + z.T @ z, before[1] + z.shape[0])
        for cohort, (g, n) in acc.items():
            yield _gram_rows({(cohort, i): (row, n) for i, row in enumerate(g)})
    return run


def _sum_batches(batches):
    """Sums of the rows that share cohort and number; all of them are in this task."""
    sums: dict[tuple[str, int], tuple[np.ndarray, int]] = {}
    for pdf in batches:
        for cohort, i, g, n in pdf.itertuples(index=False):
            before = sums.get((cohort, i), (0.0, 0))
            sums[cohort, i] = (before[0] + np.asarray(g), before[1] + n)
    yield _gram_rows(sums)


def gram(packed: DataFrame, column: str, scale: bool = False) -> DataFrame:
    """``cohort_id, i, g, n_features``: row ``i`` of ``Z Z^T`` of centred (optionally unit-variance) rows.

    Constant features are dropped when scaling. Every task sends one array per sample, and the arrays
    of a row are added up where they meet.
    """
    part = packed.select("cohort_id", column).transform(_shipped).mapInPandas(_gram_batches(column, scale), GRAM_SCHEMA)
    return part.repartition("cohort_id", "i").mapInPandas(_sum_batches, GRAM_SCHEMA)


def distances(g: DataFrame, meta: DataFrame) -> DataFrame:
    """Euclidean distances ``cohort_id, sample_a, sample_b, distance`` from a centred Gram matrix."""
    own = F.sort_array(F.collect_list(F.struct("i", F.get("g", F.col("i")).alias("d"))))
    diagonal = g.groupBy("cohort_id").agg(own.alias("own")).select("cohort_id", F.col("own.d").alias("d"))
    rows = g.join(diagonal, "cohort_id").join(meta.select("cohort_id", "sample_ids"), "cohort_id").select(
        "cohort_id", "i", "sample_ids", F.get("d", F.col("i")).alias("di"), F.posexplode(F.arrays_zip("g", "d", "sample_ids")).alias("j", "z"))
    apart = F.sqrt(F.greatest(F.col("di") + F.col("z.d") - 2 * F.col("z.g"), F.lit(0.0)))
    return rows.select("cohort_id", F.get("sample_ids", F.col("i")).alias("sample_a"), F.col("z.sample_ids").alias("sample_b"),
                       F.when(F.col("i") == F.col("j"), F.lit(0.0)).otherwise(apart).alias("distance"))


EIGEN_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("component", T.IntegerType()),
    T.StructField("eigenvalue", T.DoubleType()), T.StructField("scores", T.ArrayType(T.DoubleType())),
])
SPARE = 8


def main_axes(g: np.ndarray, k: int, steps: int = 1000, tol: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, by subspace iteration.

    Some spare vectors are carried along, so it converges also where the eigenvalues behind the wanted
    ones are close to them. With as many vectors as rows the first step is already exact.
    """
    m = len(g)
    block = min(m, k + SPARE)
    q = np.eye(m) if block == m else np.linalg.qr(np.random.default_rng(0).normal(size=(m, block)))[0]
    for _ in range(steps):
        values, turn = np.linalg.eigh(q.T @ g @ q)
        q, values = q @ turn[:, ::-1], values[::-1]
        image = g @ q
        off = np.linalg.norm(image[:, :k] - q[:, :k] * values[:k], axis=0)
        if block == m or (off <= tol * max(values[0], 1e-300)).all():
            break
        q = np.linalg.qr(image)[0]
    return np.maximum(values[:k], 0.0), q[:, :k]


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    g = np.stack(pdf.sort_values("i")["g"].to_numpy())
    return (g + g.T) / 2.0


def principal_components(g: DataFrame, components: int = 2) -> DataFrame:
    """The main components of each cohort: ``cohort_id, component, eigenvalue, scores``.

    ``scores`` has ``u_ik sqrt(l_k)`` for every sample ``i``; a component's sign makes its largest
    absolute score positive.
    """
    def axes(pdf: pd.DataFrame) -> pd.DataFrame:
        values, vectors = main_axes(_matrix(pdf), components)
        top = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
        scores = vectors * np.where(top < 0, -1.0, 1.0) * np.sqrt(values)
        return pd.DataFrame({"cohort_id": pdf["cohort_id"].iloc[0], "component": np.arange(1, len(values) + 1, dtype="int32"),
                             "eigenvalue": values, "scores": list(scores.T)})

    return _shipped(g).groupBy("cohort_id").applyInPandas(axes, EIGEN_SCHEMA)


def sample_scores(pcs: DataFrame, meta: DataFrame) -> DataFrame:
    """``cohort_id, sample_id, component, score``."""
    return pcs.join(meta.select("cohort_id", "sample_ids"), "cohort_id").select(
        "cohort_id", "component", F.explode(F.arrays_zip("sample_ids", "scores")).alias("z")).select(
        "cohort_id", F.col("z.sample_ids").alias("sample_id"), "component", F.col("z.scores").alias("score"))


def explained_variance(g: DataFrame) -> DataFrame:
    """Percent of variance per component ``k = 1 .. min(m - 1, features)``, from the eigenvalues alone."""
    def shares(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.maximum(np.linalg.eigvalsh(_matrix(pdf))[::-1], 0.0)
        shown = min(len(values) - 1, int(pdf["n_features"].max()))
        return pd.DataFrame({"cohort_id": pdf["cohort_id"].iloc[0], "component": np.arange(1, shown + 1, dtype="int32"),
                             "percent": 100.0 * values[:shown] / max(values.sum(), 1e-300)})

    return _shipped(g).groupBy("cohort_id").applyInPandas(shares, "cohort_id string, component int, percent double")


def feature_correlations(packed: DataFrame, value: str, pcs: DataFrame) -> DataFrame:
    """Correlation of every feature with each component's scores: ``cohort_id, feature_id, component, correlation, m``.

    Features stay packed; only the components, a row each, are joined to them. A constant feature or
    component gives NULL.
    """
    def mean(x):
        return F.aggregate(x, F.lit(0.0), lambda s, v: s + v) / F.size(x)

    def product(x, y):
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    def centred(x):
        return C.let(mean(x), lambda middle: F.transform(x, lambda v: v - middle))

    axes = pcs.select("cohort_id", "component", centred(F.col("scores")).alias("u"))
    rows = packed.select("cohort_id", "feature_id", F.size(value).alias("m"), centred(F.col(value)).alias("v")).join(axes, "cohort_id")
    rows = rows.withColumn("vv", product("v", "v")).withColumn("uu", product("u", "u"))
    r = F.try_divide(product("v", "u"), F.sqrt(F.col("vv") * F.col("uu")))
    varies = F.sqrt(F.col("vv") / F.col("m")) > 1e-12
    return rows.select("cohort_id", "feature_id", "component",
                       F.when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("correlation"), "m")


def feature_loadings(corr: DataFrame, min_cos2: float = 0.75) -> DataFrame:
    """Coordinates on PC1 and PC2 of features whose squared cosines sum to at least ``min_cos2``."""
    wide = corr.groupBy("cohort_id", "feature_id").agg(
        F.max(F.when(F.col("component") == 1, F.col("correlation"))).alias("pc1"),
        F.max(F.when(F.col("component") == 2, F.col("correlation"))).alias("pc2"),
    )
    cos2 = F.pow(F.col("pc1"), 2) + F.coalesce(F.pow(F.col("pc2"), 2), F.lit(0.0))
    return wide.withColumn("cos2", cos2).filter(F.col("cos2") >= min_cos2)


def describe_components(corr: DataFrame, max_p: float = 0.05) -> DataFrame:
    """Features significantly correlated with each component, by descending correlation.

    ``t = r sqrt((m - 2) / (1 - r^2))`` against Student's t with ``m - 2`` degrees of freedom.
    """
    r = F.col("correlation")
    t = r * F.sqrt((F.col("m") - 2) / F.greatest(F.lit(1.0) - r * r, F.lit(1e-300)))
    p = F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(C.student_t_two_sided_p(t, F.col("m") - 2))
    df = corr.filter(r.isNotNull() & (F.col("m") > 2)).withColumn("p_value", p).filter(F.col("p_value") <= max_p)
    ranked = rank_rows(df, ["cohort_id", "component"], [F.col("correlation").desc(), "feature_id"])
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(
        "cohort_id", "component", "rank", "feature_id", "correlation", "p_value"
    )


def cluster_samples(dist: DataFrame) -> DataFrame:
    """Complete-linkage clustering per cohort: merges, heights and the leaf order so far.

    Every round merges all pairs of clusters that are nearest to each other, in all cohorts at once. For
    complete linkage that gives the tree of merging one closest pair after another. ``step`` numbers a
    cohort's merges by height. Single samples are placed left of clusters, lower names first, earlier
    clusters first; ``leaf_order`` lists the merged cluster's samples left to right.

    A cluster is a row with its distances to all others. It goes by its lowest sample; of equally near
    clusters the one with the lowest sample counts.
    """
    own = F.sort_array(F.collect_list(F.struct("sample_b", "distance")))
    rows = dist.groupBy("cohort_id", "sample_a").agg(own.alias("d")).withColumn(
        "x", F.array_position("d.sample_b", F.col("sample_a")).cast("int") - 1)
    node = "struct<kind:int,made:struct<height:double,round:int,x:int>,name:string,leaves:array<string>>"
    clusters = materialize(rows.select(
        "cohort_id", "x", F.struct(F.lit(0), F.lit(None), F.col("sample_a"), F.array("sample_a")).cast(node).alias("node"),
        F.transform("d", lambda e, j: F.when(j != F.col("x"), e["distance"])).alias("d"),
        F.lit(None).cast(node).alias("left"), F.lit(None).cast(node).alias("right")), "clusters")
    merges, done = [], 0
    while not clusters.filter(F.exists("d", lambda v: v.isNotNull())).isEmpty():
        done += 1
        near = F.array_min(F.filter(F.transform("d", lambda v, j: F.struct(
            v.alias("height"), F.least(j, F.col("x")).alias("a"), F.greatest(j, F.col("x")).alias("b"))), lambda e: e["height"].isNotNull()))
        mutual = clusters.select("cohort_id", near.alias("n")).groupBy("cohort_id", "n").agg(F.count(F.lit(1)).alias("ends")).filter("ends = 2")
        pairs = mutual.groupBy("cohort_id").agg(F.collect_list("n").alias("pairs"))
        into = F.coalesce(F.get(F.filter("pairs", lambda p: p["b"] == F.col("x")), F.lit(0))["a"], F.col("x"))

        def farther(v, j):
            """The distance to cluster ``j`` after the round: NULL for one that is gone."""
            joined = F.get(F.filter("pairs", lambda p: p["a"] == j), F.lit(0))["b"]
            return F.when(~F.exists("pairs", lambda p: p["b"] == j) & (j != F.col("into")), F.greatest(v, F.get("d", joined)))

        moved = clusters.join(pairs, "cohort_id").withColumn("into", into).select(
            "cohort_id", "into", "node", "pairs", F.transform("d", farther).alias("d"))
        parts = moved.groupBy("cohort_id", "into").agg(
            F.sort_array(F.collect_list(F.struct("node", "d"))).alias("e"), F.first("pairs").alias("pairs"))
        left, right = F.get("e", F.lit(0)), F.get("e", F.lit(1))
        height = F.get(F.filter("pairs", lambda p: p["a"] == F.col("into")), F.lit(0))["height"]
        made = F.struct(F.lit(1), F.struct(height, F.lit(done), F.col("into")), F.lit(None), F.concat(left["node"]["leaves"], right["node"]["leaves"]))
        clusters = materialize(parts.select(
            "cohort_id", F.col("into").alias("x"), F.when(right.isNull(), left["node"]).otherwise(made.cast(node)).alias("node"),
            F.when(right.isNull(), left["d"]).otherwise(F.zip_with(left["d"], right["d"], lambda u, v: F.greatest(u, v))).alias("d"),
            F.when(right.isNotNull(), left["node"]).alias("left"), right["node"].alias("right")), "clusters")
        merges.append(clusters.filter("right IS NOT NULL"))
    empty = clusters.filter("right IS NOT NULL").limit(0)
    merged = reduce(DataFrame.unionByName, merges, empty).withColumn("made", F.col("node.made"))
    steps = materialize(rank_rows(merged, ["cohort_id"], ["made"], out="step"), "cluster_steps")
    names = steps.select("cohort_id", "made", F.concat(F.lit("cluster"), "step").alias("_name"))
    out = steps.drop("made")
    for side in ("left", "right"):
        earlier = names.select("cohort_id", F.col("made").alias("_made"), F.col("_name").alias(f"_{side}"))
        out = out.withColumn("_made", F.col(f"{side}.made")).join(earlier, ["cohort_id", "_made"], "left").drop("_made").withColumn(
            f"{side}_id", F.coalesce(f"_{side}", f"{side}.name"))
    return out.select("cohort_id", F.col("step").cast("int").alias("step"), "left_id", "right_id",
                      F.col("node.made.height").alias("height"), F.array_join("node.leaves", ",").alias("leaf_order"))
