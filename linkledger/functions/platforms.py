"""Determine the platform that a hit came from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.functions.text import to_sql_literals
from linkledger.settings import Settings


def dimension_value(dimensions: str, index: int) -> Column:
    """Return the value of the first custom dimension with this index, or null if there is none."""
    position = f"CAST(array_position({dimensions}.dim_index, {index:d}L) AS INT)"
    return F.expr(f"get({dimensions}.dim_value, {position} - 1)")


def has_duplicate_dimension(dimensions: Column, index: int) -> Column:
    indexes = dimensions["dim_index"]
    match_count = F.array_size(indexes) - F.array_size(F.array_remove(indexes, index))
    return F.coalesce(match_count > 1, F.lit(False))


def platform_columns(
    app_name: str, dimensions: str, settings: Settings
) -> list[Column]:
    """Derive ``platform`` from app name, else device. Set ``ambiguous`` if the fallback dimension is duplicated."""
    by_app = _map_lookup(F.col(app_name), settings.app_platforms)
    by_device = _map_lookup(
        dimension_value(dimensions, settings.device_dimension),
        settings.device_platforms,
    )
    has_duplicate_device = has_duplicate_dimension(
        F.col(dimensions), settings.device_dimension
    )
    return [
        F.coalesce(by_app, F.when(~has_duplicate_device, by_device)).alias("platform"),
        (F.isnull(by_app) & has_duplicate_device).alias("ambiguous"),
    ]


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = to_sql_literals(*(text for entry in mapping.items() for text in entry))
    return F.try_element_at(F.expr(f"CAST(map({entries}) AS MAP<STRING, STRING>)"), key)
