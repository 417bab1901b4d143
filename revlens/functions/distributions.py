"""Tail probabilities of the chi-square, Student t and F distributions as column expressions.

Spark SQL has no gamma or beta function, but Spark itself ships Apache
Commons Math; its regularised incomplete gamma and beta functions are called
through ``reflect``, so p-values are computed inside the JVM like any other
expression (no Python worker, no per-row serialisation).

With ``Q`` the regularised upper incomplete gamma and ``I`` the regularised
incomplete beta function: chi-square tail = Q(dof/2, x/2); two-sided t tail =
I(dof/(dof+t^2); dof/2, 1/2); F tail = I(d2/(d2+d1 F); d2/2, d1/2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    value = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(~F.isnan(value), value)


def regularized_gamma_upper(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x)."""
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def chi2_p_value(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution at ``stat``."""
    ok = stat.isNotNull() & dof.isNotNull() & (dof > 0)
    return F.when(ok & (stat <= 0), F.lit(1.0)).when(
        ok, regularized_gamma_upper(dof.cast("double") / 2.0, stat.cast("double") / 2.0))


def t_p_value(t: Column, dof: Column) -> Column:
    """Two-sided tail of Student's t at ``t`` (0 for an infinite statistic)."""
    t = t.cast("double")
    dof = dof.cast("double")
    ok = t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t)
    return F.when(ok & (F.abs(t) == F.lit(float("inf"))), F.lit(0.0)).when(
        ok, regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))


def f_p_value(f: Column, dof1: Column, dof2: Column) -> Column:
    """Upper tail of the F distribution at ``f``."""
    f = f.cast("double")
    d1 = dof1.cast("double")
    d2 = dof2.cast("double")
    ok = f.isNotNull() & (d1 > 0) & (d2 > 0) & ~F.isnan(f)
    return (F.when(ok & (f <= 0), F.lit(1.0)).when(ok & (f == F.lit(float("inf"))), F.lit(0.0))
            .when(ok, regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)))
