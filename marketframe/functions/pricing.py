"""Black-Scholes (1973) European option values as native column expressions.

Spark has no error function, so the standard normal distribution function
uses Hart's (1968) double-precision rational approximation (algorithm 5666,
as given by G. West, "Better approximations to cumulative normal
functions", 2005), with a continued fraction in the far tail.  It is
accurate to about 1e-14 everywhere and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hart's algorithm 5666 coefficients: numerator P0..P6 and denominator Q0..Q7
# of the rational approximation for |x| < 7.07106781186547.
HART_P = [220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383,
          6.37396220353165, 0.700383064443688, 3.52624965998911e-02]
HART_Q = [440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674,
          86.7807322029461, 16.064177579207, 1.75566716318264, 8.83883476483184e-02]
HART_SWITCH = 7.07106781186547
SQRT_2PI = 2.506628274631
TAIL_LIMIT = 37.0


def _horner(x: Column, coefficients) -> Column:
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function N(x); NULL for NULL input."""
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)
    near = e * _horner(a, HART_P) / _horner(a, HART_Q)
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = e / cf / SQRT_2PI
    lower = F.when(a > TAIL_LIMIT, F.lit(0.0)).when(a < HART_SWITCH, near).otherwise(far)
    return F.when(x > 0, 1.0 - lower).otherwise(lower)


def with_black_scholes(df: DataFrame, out: str, option_type: Column, s: Column, k: Column,
                       t: Column, sigma: Column, r: Column) -> DataFrame:
    """Add ``out``: the value of a European call (``option_type == 'call'``) or put.

    Floored at 0, and 0 when S, K, T or sigma is not positive; NULL when any
    input is NULL.  ``d1`` and ``d2`` are materialized as columns first, so
    each normal-distribution call works on a plain column reference and the
    generated code stays small.
    """
    tmp = {n: f"_{out}_{n}" for n in ("s", "k", "t", "sigma", "r", "type", "d1", "d2")}
    df = df.withColumns({tmp["s"]: s.cast("double"), tmp["k"]: k.cast("double"),
                         tmp["t"]: t.cast("double"), tmp["sigma"]: sigma.cast("double"),
                         tmp["r"]: r.cast("double"), tmp["type"]: option_type})
    S, K, T, V, R = (F.col(tmp[n]) for n in ("s", "k", "t", "sigma", "r"))
    valid = (S > 0) & (K > 0) & (T > 0) & (V > 0)
    vol = V * F.sqrt(T)
    d1 = F.when(valid, (F.log(S / K) + (R + V * V / 2.0) * T) / vol)
    df = df.withColumn(tmp["d1"], d1)
    df = df.withColumn(tmp["d2"], F.col(tmp["d1"]) - vol)
    D1, D2 = F.col(tmp["d1"]), F.col(tmp["d2"])
    disc = K * F.exp(-R * T)
    call = S * norm_cdf(D1) - disc * norm_cdf(D2)
    put = disc * norm_cdf(-D2) - S * norm_cdf(-D1)
    value = F.when(F.col(tmp["type"]) == "call", call).otherwise(put)
    known = S.isNotNull() & K.isNotNull() & T.isNotNull() & V.isNotNull() & R.isNotNull()
    result = (F.when(~known, F.lit(None).cast("double")).when(~valid, F.lit(0.0))
              .otherwise(F.greatest(F.lit(0.0), value)))
    return df.withColumn(out, result).drop(*tmp.values())
