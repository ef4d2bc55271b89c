"""Distribution functions as Spark Column expressions.

Spark SQL has no erf, gamma or beta functions, so the tails used by the tests are written
from closed forms that need only exp, log, sqrt and atan. Degrees of freedom may be a
column: finite sums use ``aggregate`` over ``sequence``, so everything stays in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Chebyshev fit of erfc(x) (Numerical Recipes, "erfcc"; fractional error
# below 1.2e-7 everywhere), innermost term first.
_ERFC_COEFFS = [
    0.17087277, -0.82215223, 1.48851587, -1.13520398, 0.27886807,
    -0.18628806, 0.09678418, 0.37409196, 1.00002368, -1.26551223,
]


def _lit(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def let(x: Column, fn) -> Column:
    """Evaluate ``x`` once and pass it to ``fn`` as a lambda variable.

    Formulas below use their argument many times; binding it keeps the expression tree (and
    the generated code) linear in size when the argument is itself a large expression.
    """
    return F.element_at(F.transform(F.array(x), fn), 1)


def erfc(x: Column) -> Column:
    """Complementary error function."""

    def body(v):
        z = F.abs(v)

        def with_t(t):
            poly = F.lit(_ERFC_COEFFS[0])
            for c in _ERFC_COEFFS[1:]:
                poly = F.lit(c) + t * poly
            ans = t * F.exp(-z * z + poly)
            return F.when(v >= 0, ans).otherwise(F.lit(2.0) - ans)

        return let(F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z), with_t)

    return let(x.cast("double"), body)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; NULL stays NULL."""
    return F.least(erfc(F.abs(z) / F.lit(math.sqrt(2.0))), F.lit(1.0))


def _series(n: Column, start: Column, step) -> Column:
    """Sum of a_1..a_n where a_1 = start and a_i = a_{i-1} * step(i); 0 when n < 1."""
    idx = F.filter(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda i: i <= n)
    acc0 = F.struct(start.alias("term"), start.alias("total"))

    def merge(acc, i):
        nxt = acc["term"] * step(i)
        return F.struct(nxt.alias("term"), (acc["total"] + nxt).alias("total"))

    return F.when(n >= 1, F.aggregate(idx, acc0, merge, lambda acc: acc["total"])).otherwise(F.lit(0.0))


def chi2_sf(x: Column, df: Column | int) -> Column:
    """Upper tail P(X >= x) of a chi-square with integer degrees of freedom ``df``."""
    pair = F.struct(x.cast("double").alias("x"), _lit(df).cast("int").alias("k"))
    return let(pair, lambda v: _chi2_sf(v["x"], v["k"]))


def _chi2_sf(x: Column, k: Column) -> Column:
    half = F.greatest(x, F.lit(0.0)) / F.lit(2.0)
    # Even k: exp(-h) * sum_{i=0}^{k/2-1} h^i / i!
    n_even = (k / 2).cast("int")
    even = F.exp(-half) * (F.lit(1.0) + _series(n_even - 1, half, lambda i: half / i.cast("double")))
    # Odd k: erfc(sqrt h) + exp(-h) * sum_{i=1}^{(k-1)/2} h^(i-1/2) / Gamma(i+1/2)
    n_odd = ((k - 1) / 2).cast("int")
    first = F.sqrt(half) * F.lit(2.0 / math.sqrt(math.pi))
    odd = erfc(F.sqrt(half)) + F.exp(-half) * _series(
        n_odd, first, lambda i: half / (i.cast("double") - F.lit(0.5))
    )
    p = F.when(k % 2 == 0, even).otherwise(odd)
    return F.when(x.isNull() | k.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    )


def student_t_two_sided_p(t: Column, df: Column | int) -> Column:
    """P(|T| >= |t|) for Student's t with integer degrees of freedom (closed forms by parity)."""
    pair = F.struct(t.cast("double").alias("t"), _lit(df).cast("int").alias("k"))
    return let(pair, lambda v: _student_t(v["t"], v["k"]))


def _student_t(t: Column, nu: Column) -> Column:
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    c2 = F.cos(theta) * F.cos(theta)
    # Odd: A = 2/pi (theta + sin cos (1 + 2/3 cos^2 + 2*4/(3*5) cos^4 + ...)), (nu-1)/2 terms
    n_odd = ((nu - 1) / 2).cast("int")
    odd_sum = _series(n_odd, F.cos(theta), lambda i: c2 * (F.lit(2.0) * i - 2) / (F.lit(2.0) * i - 1))
    a_odd = F.lit(2.0 / math.pi) * (theta + F.sin(theta) * odd_sum)
    # Even: A = sin (1 + 1/2 cos^2 + 1*3/(2*4) cos^4 + ...), nu/2 terms
    n_even = (nu / 2).cast("int")
    even_sum = _series(n_even, F.lit(1.0), lambda i: c2 * (F.lit(2.0) * i - 3) / (F.lit(2.0) * i - 2))
    a_even = F.sin(theta) * even_sum
    a = F.when(nu % 2 == 1, a_odd).otherwise(a_even)
    return F.when(t.isNull() | (nu < 1), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(F.lit(1.0) - a, F.lit(0.0)), F.lit(1.0))
    )


# Rational approximation of the normal quantile (P. J. Acklam; relative error below 1.2e-9).
_QA = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
       1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_QB = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
       6.680131188771972e01, -1.328068155288572e01]
_QC = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
       -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_QD = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
       3.754408661907416e00]


def _horner(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF for 0 < p < 1."""
    return let(p.cast("double"), _normal_quantile)


def _normal_quantile(p: Column) -> Column:
    low = 0.02425
    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _horner(_QC, q_lo) / (_horner(_QD, q_lo) * q_lo + F.lit(1.0))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_horner(_QC, q_hi) / (_horner(_QD, q_hi) * q_hi + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(_QA, r) * q / (_horner(_QB, r) * r + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p < low, lower)
        .when(p > 1 - low, upper)
        .otherwise(central)
    )


def trigamma(x: Column) -> Column:
    """Trigamma function for x > 0: six recurrence steps, then the asymptotic series."""
    head = F.lit(0.0)
    for k in range(6):
        head = head + F.lit(1.0) / ((x + k) * (x + k))
    y = x + 6
    tail = (
        F.lit(1.0) / y
        + F.lit(1.0) / (F.lit(2.0) * y * y)
        + F.lit(1.0) / (F.lit(6.0) * F.pow(y, 3))
        - F.lit(1.0) / (F.lit(30.0) * F.pow(y, 5))
        + F.lit(1.0) / (F.lit(42.0) * F.pow(y, 7))
        - F.lit(1.0) / (F.lit(30.0) * F.pow(y, 9))
    )
    return head + tail


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become NULL (NaN would compare above every number in Spark)."""
    return let(
        c.cast("double"),
        lambda v: F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v))
