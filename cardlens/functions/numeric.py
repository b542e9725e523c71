"""Numerically stable activations and losses as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softplus(x) -> Column:
    """``log(1 + exp(x))`` written as ``max(x, 0) + log1p(exp(-|x|))``, finite for any finite ``x`` (e.g. 800)."""
    x = _col(x)
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def sigmoid(x) -> Column:
    """Logistic function that never overflows: ``exp`` only ever sees a non-positive argument."""
    x = _col(x)
    e = F.exp(-F.abs(x))
    return F.when(x >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def is_finite(x) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    x = _col(x)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
