"""How much of each main component of the samples a recorded covariate explains."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.numeric import betainc
from ..functions.text import number
from ..session import ship_package


@F.pandas_udf(DoubleType())
def _f_tail(unexplained: pd.Series, df: pd.Series, rest: pd.Series) -> pd.Series:
    """Upper tail of F = ((1 - u) / df) / (u / rest) for the unexplained share u."""
    return pd.Series([None if pd.isna(u) else betainc(r / 2, d / 2, u) for u, d, r in zip(unexplained, df, rest)],
                     dtype="float64")


def explained_by_covariates(scores: DataFrame, samples: DataFrame, factors: list[str], numeric: list[str] = []) -> DataFrame:
    """One row per component and covariate: samples used, degrees of freedom, R squared and its F test.

    ``scores`` has ``sample_id, component, score``. A factor explains by the means of its groups, a
    numeric covariate by a straight line. Samples without a value, or with text in place of a number,
    are left out of that covariate's row. R squared and p are NULL where all samples share one value
    or too few are left.
    """
    ship_package(scores.sparkSession)
    s = scores.join(samples.select("sample_id", *factors, *numeric), "sample_id")
    values = [F.struct(F.lit(c).alias("covariate"), F.lit(False).alias("line"), F.col(c).alias("level"),
                       F.lit(None).cast("double").alias("x")) for c in factors]
    values += [F.struct(F.lit(c).alias("covariate"), F.lit(True).alias("line"), number(c).cast("string").alias("level"),
                        number(c).alias("x")) for c in numeric]
    long = s.select("component", "score", F.inline(F.array(*values)))
    groups = long.groupBy("component", "covariate", "line", "level").agg(
        F.count("level").alias("n"), F.avg("score").alias("mean"), (F.var_pop("score") * F.count("level")).alias("within"),
        F.max("x").alias("x"))
    used = F.col("level").isNotNull()
    means = groups.filter(used).groupBy("component", "covariate").agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("m"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"))
    dev, dx = F.col("mean") - F.col("m"), F.col("x") - F.col("mx")
    sums = groups.join(means, ["component", "covariate"], "left").groupBy("component", "covariate", "line").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_samples"), F.count(F.when(used, True)).alias("levels"),
        F.sum(F.when(used, F.col("within"))).alias("within"), F.sum(F.col("n") * dev * dev).alias("between"),
        F.sum(F.col("n") * dx * dev).alias("sxy"), F.sum(F.col("n") * dx * dx).alias("sxx"))
    df = F.when(F.col("line"), F.lit(1)).otherwise(F.greatest(F.col("levels") - 1, F.lit(0))).cast("int")
    explained = F.when(F.col("line"), F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))).otherwise(F.col("between"))
    r2 = F.least(F.try_divide(explained, F.col("within") + F.col("between")), F.lit(1.0))
    out = sums.withColumn("df", df).withColumn("rest", F.col("n_samples") - F.col("df") - 1).withColumn(
        "r_squared", F.when((F.col("levels") > 1) & (F.col("rest") >= 1), r2))
    return out.select("component", "covariate", "n_samples", "df", "r_squared",
                      _f_tail(1 - F.col("r_squared"), F.col("df"), F.col("rest")).alias("p_value"))
