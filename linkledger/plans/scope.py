"""Filters that select a run's rows. They use simple comparisons to allow Parquet predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.functions.text import to_sql_literals
from linkledger.settings import Settings


def day_in_run(day_column: str, settings: Settings) -> Column:
    return F.expr(
        f"{day_column} BETWEEN DATE '{settings.first_day}' AND DATE '{settings.last_day}'"
    )


def time_in_run(time_column: str, settings: Settings) -> Column:
    start, end = (
        f"TIMESTAMP_NTZ '{day} 00:00:00'"
        for day in (settings.first_day, settings.run_date)
    )
    return F.expr(f"{time_column} >= {start} AND {time_column} < {end}")


def traffic_in_run(settings: Settings) -> Column:
    """Match web traffic on exact site and business unit. Only the order system's site codes are normalized."""
    return F.expr(
        f"business_unit = {to_sql_literals(settings.business_unit)} AND site IN ({to_sql_literals(*settings.sites)})"
    )
