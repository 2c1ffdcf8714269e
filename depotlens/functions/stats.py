"""Statistics helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skewness(g1: Column, n: Column) -> Column:
    """Bias-adjusted sample skewness G1 from Spark's population skewness g1."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def adjusted_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-adjusted excess kurtosis G2 from Spark's population excess kurtosis g2."""
    nd = n.cast("double")
    return F.when(n >= 4, (nd - 1) / ((nd - 2) * (nd - 3)) * ((nd + 1) * g2 + 6))


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return out


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)
