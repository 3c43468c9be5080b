"""Arithmetic on timezone-naive wall-clock timestamps, independent of the Spark session time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.functions.text import to_sql_literals

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Epoch milliseconds for years 1 to 9999; anything outside this range is an invalid timestamp.
_VALID_MILLIS = "BETWEEN -62135596800000 AND 253402300799999"


def to_site_time(
    start_seconds: str, offset_millis: str, site_col: str, zones: Mapping[str, str]
) -> Column:
    """Return the site's local time ``offset_millis`` after the epoch second ``start_seconds``.

    Returns null for a site with no time zone. Uses one branch per site because Spark resolves a literal zone once,
    but resolves a column-valued zone on every row.
    """
    instant = _timestamp_sql(start_seconds, offset_millis)
    branches = " ".join(
        f"WHEN {to_sql_literals(name)} THEN from_utc_timestamp({instant}, {to_sql_literals(zone)})"
        for name, zone in zones.items()
    )
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros(CASE {site_col} {branches} END), {_EPOCH})"
    )


def to_utc_instant(start_seconds: str, offset_millis: str) -> Column:
    """Return the same instant as ``to_site_time``, in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({_timestamp_sql(start_seconds, offset_millis)}), {_EPOCH})"
    )


def to_utc_candidates(time_col: str, site_col: str, zones: Mapping[str, str]) -> Column:
    """Return the possible UTC instants for a site's local time. There are two during a DST overlap."""
    utc = F.lit("UTC")
    day = F.expr("INTERVAL 24 HOURS")
    local_time = F.col(time_col)

    def get_candidates(zone: Column) -> Column:
        first = F.convert_timezone(zone, utc, local_time)
        last = F.convert_timezone(zone, utc, local_time + day) - day
        round_trips = F.convert_timezone(utc, zone, last) == local_time
        return F.array_distinct(
            F.array(first, F.when(round_trips, last).otherwise(first))
        )

    return F.coalesce(
        *(
            F.when(F.col(site_col) == name, get_candidates(F.lit(zone)))
            for name, zone in zones.items()
        )
    )


def to_micros(time: str) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01, with no time zone conversion."""
    return F.expr(
        f"CAST(CAST({time} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def hours_between(start: str, end: str) -> Column:
    """Return the whole hours from ``start`` to a later ``end``: 24:59:59 truncates to 24."""
    return F.expr(f"CAST({end} - {start} AS BIGINT) DIV 3600")


def millis_between(start: str, end: str) -> Column:
    return F.expr(
        f"CAST(floor(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
    )


def hour_start(time: str) -> Column:
    return F.expr(
        f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time}))"
    )


def week_start(day: str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.expr(f"date_sub({day}, weekday({day}))")


def _timestamp_sql(start_seconds: str, offset_millis: str) -> str:
    millis = f"try_add(try_multiply({start_seconds}, 1000), {offset_millis})"
    return f"timestamp_millis(IF({millis} {_VALID_MILLIS}, {millis}, NULL))"
