"""Skew-resistant running totals, as-of joins and rolling windows per key, without pairwise joins.

Joining every purchase to all of its visitor's earlier clicks is quadratic, and a window partitioned by visitor
puts a shared ID's entire history in one task. Instead, time is bucketed into slices with similar row counts.
A window runs within each key and slice, and earlier totals are carried forward from a summary with one row per
slice. The cost is linear, and a hot key is distributed across all tasks even if its rows arrive in one burst.

Times are given in the ``position`` column, in microseconds. Negate it to look forward instead of back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros
from linkledger.operators.joins import null_safe_join

_SLICES_PER_TASK = 4
_MAX_SLICES = 8192

_MAX_HALF_LIVES = 400

# Supported running aggregates, each mapped to the expression that merges two nullable partial results.
_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    then_by: Sequence[Column | str] = (),
    keep: str = "true",
    crowded: bool = True,
) -> DataFrame:
    """Replace each measure column with its aggregate over the key's preceding rows, or null if there are none.

    Args:
        df: input rows with a non-null ``position``. Null keys are grouped like any other value.
        measures: maps each column name to ``sum``, ``min`` or ``max``.
        then_by: tie-breakers for rows with the same position.
        keep: a predicate on the non-measure columns that filters the output. All rows are still aggregated.
        crowded: whether keys may be skewed, in which case ``df`` is read three times.
            Set to false to use a single window when all keys are known to have few rows.
    """
    frame = (Window.unboundedPreceding, -1)
    aggregates = {
        name: F.expr(f"{agg_func}({name})") for name, agg_func in measures.items()
    }
    sliced, slice_key = (_with_slice(df), [*keys, "_slice"]) if crowded else (df, keys)
    row_window = (
        Window.partitionBy(*slice_key).orderBy("position", *then_by).rowsBetween(*frame)
    )
    partial_totals = sliced.withColumns(
        {name: expr.over(row_window) for name, expr in aggregates.items()}
    )
    if not crowded:
        return partial_totals.filter(keep)

    slice_window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    slice_totals = sliced.groupBy(*slice_key).agg(
        F.expr(f"bool_or({keep}) AS _wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    prefix_exprs = {
        f"_carried_{name}": expr.over(slice_window) for name, expr in aggregates.items()
    }
    prefix_totals = (
        slice_totals.withColumns(prefix_exprs)
        .filter("_wanted")
        .dropna(how="all", subset=list(prefix_exprs))
        .select(*slice_key, *prefix_exprs)
    )
    merged_cols = {
        name: F.expr(_MERGE_EXPRS[agg_func].format(name, f"_carried_{name}"))
        for name, agg_func in measures.items()
    }
    joined = null_safe_join(
        partial_totals.filter(keep), prefix_totals, slice_key, "left"
    )
    return joined.withColumns(merged_cols).selectExpr(*df.columns)


def cumulative_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    crowded: bool = True,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key at or before its position.

    Probes and events with a null key or position are dropped.
    """
    timeline = (
        probes.selectExpr("*", "true AS _probe")
        .unionByName(
            events.selectExpr(*keys, "position", *measures, "false AS _probe"), True
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "position")))
    )
    totals = aggregate_preceding(
        timeline, keys, measures, then_by=["_probe"], keep="_probe", crowded=crowded
    )
    return totals.drop("_probe")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add the timestamp of the key's latest event at or before each probe row. Unmatched probes are dropped."""
    joined = cumulative_totals(
        probes.withColumn("position", to_micros(probe_time_col)),
        events.withColumn("position", to_micros(event_time_col)),
        keys,
        {event_time_col: "max"},
    )
    return joined.filter(f"{event_time_col} IS NOT NULL").drop("position")


def rolling_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    span: int,
    half_lives: Mapping[str, int] | None = None,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key in ``(position - span, position]``.

    Time is split into blocks of length ``span``, so a window is the head of the probe's own block plus the
    tail of the previous block. The head is a forward running total and the tail a backward one. Nothing is
    subtracted, so this also works for min and max, and sums lose no precision.

    Returns one row per probe for each of the two parts that contains events, for the caller to aggregate. Sums
    named in ``half_lives`` decay exponentially: an event's weight halves with each half-life before the probe.
    """
    half_lives = half_lives or {}
    for half_life in half_lives.values():
        validate_decay(span, half_life)

    def explode_head_and_tail(
        df: DataFrame, tail_block: str, tail_position: str
    ) -> DataFrame:
        offset_expr = f"pmod(position, {span})"
        stack_expr = (
            f"stack(2, true, _own, _offset, false, {tail_block}, {tail_position})"
        )
        return (
            df.selectExpr(
                "*",
                f"{offset_expr} AS _offset",
                f"(position - {offset_expr}) DIV {span} AS _own",
            )
            .drop("position")
            .selectExpr("*", f"{stack_expr} AS (_in_head, _block, position)")
        )

    def scale_for_decay(distance: str) -> dict[str, Column]:
        return {
            name: F.expr(f"{name} * pow(2, ({distance}) / {period})")
            for name, period in half_lives.items()
        }

    totals = cumulative_totals(
        explode_head_and_tail(probes, "_own", "-_offset - 1"),
        explode_head_and_tail(events, "_own + 1", "-_offset").withColumns(
            scale_for_decay(f"_offset - IF(_in_head, 0, {span})")
        ),
        [*keys, "_block", "_in_head"],
        measures,
    )
    probe_cols = [name for name in probes.columns if name != "position"]
    return (
        totals.dropna(how="all", subset=[*measures])
        .withColumns(scale_for_decay("-_offset"))
        .select(*probe_cols, *measures)
    )


def validate_decay(span: int, half_life: int) -> None:
    """Raise ``ValueError`` if the decay factor could overflow floating point over the span."""
    if span > _MAX_HALF_LIVES * half_life:
        raise ValueError(
            f"a span of more than {_MAX_HALF_LIVES} half-lives overflows floating point"
        )


def _with_slice(df: DataFrame) -> DataFrame:
    """Add ``_slice``, the approximate quantile bucket of ``position``. The boundaries only affect load balance."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_TASK * num_partitions, _MAX_SLICES)
    quantiles = ", ".join(str(i / num_slices) for i in range(1, num_slices))
    (boundaries,) = df.selectExpr(
        f"percentile_approx(position, array({quantiles}), {4 * num_slices})"
    ).first()
    splits = sorted({-math.inf, *map(float, boundaries or [0]), math.inf})
    return (
        Bucketizer(splits=splits, inputCol="position", outputCol="_slice")
        .transform(df)
        .withMetadata("_slice", {})
    )
