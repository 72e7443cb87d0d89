"""Normal, chi-squared and F distribution functions as column expressions.

The normal distribution function uses the error function of the
commons-math3 library that ships with Spark, reached through ``reflect``;
these are applied to aggregated rows (a few per group), never per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def erf(x: Column) -> Column:
    return _call(_ERF, "erf", x)


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    return F.when(z.isNotNull(), 0.5 * (F.lit(1.0) + erf(z / F.lit(math.sqrt(2.0)))))


def normal_ppf(p: Column) -> Column:
    """Standard normal quantile function, by the inverse error function."""
    return F.when(p.isNotNull(), F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0) * p - F.lit(1.0)))


def normal_pdf(x: Column, mu: Column, sigma: Column) -> Column:
    return F.exp(-F.pow(x - mu, 2) / (F.lit(2.0) * F.pow(sigma, 2))) / (sigma * F.lit(math.sqrt(2 * math.pi)))


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail of the chi-squared distribution: Q(dof/2, x/2)."""
    return F.when(x.isNotNull() & dof.isNotNull(),
                  _call(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), x / F.lit(2.0)))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution: I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    return F.when(f.isNotNull() & d1.isNotNull() & d2.isNotNull(),
                  _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / F.lit(2.0), d1 / F.lit(2.0)))


def kolmogorov_sf(lam: Column, terms: int = 100) -> Column:
    """Asymptotic Kolmogorov tail 2 Σ_{k≥1} (−1)^(k−1) exp(−2 k² λ²), clipped to [0, 1].

    The alternating series converges slowly for small λ, so below λ = 1 the
    equivalent form 1 − (√(2π)/λ) Σ_{k≥1} exp(−(2k−1)² π² / (8 λ²)) is used.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.lit(2.0) * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    theta = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(F.lit(2.0) * k - 1, 2) * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * theta
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1, small).otherwise(alternating)
    return F.when(lam.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
