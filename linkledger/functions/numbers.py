"""Floating-point column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-12


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def zero_if_negligible(number: str) -> Column:
    """Return the number, or 0 if it is within floating-point rounding error of zero."""
    return F.expr(f"IF(abs({number}) < {_EPSILON}, 0D, {number})")
