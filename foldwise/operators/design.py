"""Design matrices from sample covariates, in long form.

Terms are additive: an intercept, then for each factor one indicator per non-baseline level
(levels in binary order, the first is the baseline) named ``<factor><level>``; a numeric
covariate stays one continuous column. Interactions ``a:b`` multiply the columns of ``a``
and ``b``. The columns follow the order of the formula's terms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

INTERCEPT = "(Intercept)"


def _shipped(df):
    ship_package(df.sparkSession)
    return df


def parse_terms(formula: str) -> list[str]:
    """``'condition + cell'`` or ``'~condition'`` to a list of terms; ``'1'`` means none."""
    body = formula.replace("~", " ").strip()
    terms = [t.strip() for t in body.split("+") if t.strip()]
    return [t for t in terms if t != "1"]


def encode_design(members: DataFrame, samples: DataFrame, terms: list[str], numeric: tuple[str, ...] = ()) -> DataFrame:
    """``cohort_id, sample_id, term, pos, value`` for every cohort member.

    ``members`` has ``cohort_id, sample_id``; ``samples`` holds the covariates. A sample with
    a NULL covariate used by the design is rejected (absent).
    """
    used = list(dict.fromkeys(c for t in terms for c in t.split(":")))
    df = members.select("cohort_id", "sample_id").join(samples.select("sample_id", *[c for c in used if c != "sample_id"]), "sample_id")
    for c in used:
        df = df.filter(F.col(c).isNotNull())
    columns = {}
    for c in used:
        if c in numeric:
            columns[c] = df.select("cohort_id", "sample_id", F.lit(c).alias("term"), F.col(c).cast("double").alias("value"))
        else:
            levels = df.select("cohort_id", F.col(c).alias("level")).distinct().withColumn(
                "li", F.row_number().over(Window.partitionBy("cohort_id").orderBy("level")))
            columns[c] = df.select("cohort_id", "sample_id", F.col(c).alias("own")).join(levels.filter("li > 1"), "cohort_id").select(
                "cohort_id", "sample_id", F.concat(F.lit(c), F.col("level")).alias("term"),
                (F.col("own") == F.col("level")).cast("double").alias("value"))
    out = df.select("cohort_id", "sample_id", F.lit(INTERCEPT).alias("term"), F.lit(1.0).alias("value"), F.lit(0).alias("block"))
    for block, t in enumerate(terms, start=1):
        first, *others = t.split(":")
        product = columns[first]
        for c in others:
            factor = columns[c].select("cohort_id", "sample_id", F.col("term").alias("t"), F.col("value").alias("v"))
            product = product.join(factor, ["cohort_id", "sample_id"]).select(
                "cohort_id", "sample_id", F.concat_ws(":", "term", "t").alias("term"), (F.col("value") * F.col("v")).alias("value"))
        out = out.unionByName(product.withColumn("block", F.lit(block)))
    order = out.select("cohort_id", "term", "block").distinct().withColumn(
        "pos", (F.row_number().over(Window.partitionBy("cohort_id").orderBy("block", "term")) - 1).cast("int"))
    return out.join(order, ["cohort_id", "term", "block"]).select("cohort_id", "sample_id", "term", "pos", "value")


MODEL_SCHEMA = T.StructType([
    T.StructField("cohort_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("m", T.IntegerType()),
    T.StructField("p", T.IntegerType()), T.StructField("x", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("h", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("xtx_inv", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("full_rank", T.BooleanType()), T.StructField("independent", T.BooleanType()),
])


def _model_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    cohort = pdf["cohort_id"].iloc[0]
    samples = sorted(pdf["sample_id"].unique())
    terms = pdf.drop_duplicates("pos").sort_values("pos")["term"].tolist()
    si = {s: k for k, s in enumerate(samples)}
    full = np.zeros((len(samples), len(terms)))
    full[pdf["sample_id"].map(si).to_numpy(), pdf["pos"].to_numpy()] = pdf["value"].to_numpy()
    out = []
    for model, x, names in (("full", full, terms), ("reduced", full[:, :1], terms[:1])):
        m, p = x.shape
        independent = bool(np.linalg.matrix_rank(x) == p)
        inv = np.linalg.pinv(x.T @ x) if p else np.zeros((0, 0))
        h = inv @ x.T
        out.append((cohort, model, names, m, p, x.tolist(), h.tolist(), inv.tolist(), m > p and independent, independent))
    return pd.DataFrame(out, columns=MODEL_SCHEMA.names)


def model_matrices(design: DataFrame) -> DataFrame:
    """Per cohort, the full design and the intercept-only design, with ``(X'X)^-1`` and the
    least-squares weights ``H = (X'X)^-1 X'`` (rows in sample-id order).

    ``independent`` tells whether no column depends on the others, ``full_rank`` whether samples are left
    to estimate the variance as well.
    """
    return _shipped(design).groupBy("cohort_id").applyInPandas(_model_rows, MODEL_SCHEMA)
