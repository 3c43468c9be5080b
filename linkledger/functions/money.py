"""Monetary expressions. Amounts stay decimal so that sums do not depend on Spark's aggregation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "DECIMAL(38, 2)"


def cents(amount: str) -> Column:
    """Round an exact amount to two decimal places, half away from zero."""
    return F.expr(f"CAST({amount} AS {MONEY_TYPE})")


def total(amount: str, condition: str = "true") -> Column:
    """Sum the non-null amounts over rows that satisfy ``condition``, returning 0 if there are none."""
    return cents(f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)")


def coalesce_zero(amount: str) -> Column:
    """Replace null amounts with 0, keeping the column name."""
    return cents(f"coalesce({amount}, 0)").alias(amount)


def subtract_money(left: str, right: str) -> Column:
    """Subtract ``right`` from ``left``. Both are cast to precision 37, or Spark would reduce scale for the carry."""
    return cents(f"CAST({left} AS DECIMAL(37, 2)) - CAST({right} AS DECIMAL(37, 2))")
