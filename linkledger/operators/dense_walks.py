"""Compute expected visit counts for densely connected Markov chains using block elimination.

States are hash-partitioned into blocks, which splits the transition matrix into tiles. Each pass adds the paths
that go through one more pivot block any number of times. A task holds at most four tiles regardless of chain
size, and a chain that fits in one block needs a single pass. The cost is cubic in the number of states.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize

_TILE_ROW_KEY = ["chain", "blocks", "block", "next_block", "slot"]


def visits_back(steps: DataFrame, block_states: int) -> DataFrame:
    """Return each transition's expected ``visits`` to ``state`` starting from ``next_state``, counting the start.

    Args:
        steps: distinct transitions between non-null states, with their ``chain`` and probability (``chance``).
            Read multiple times.
    """
    state_slots = materialize(_assign_block_slots(steps, block_states))
    max_blocks, tile_size = state_slots.selectExpr(
        "coalesce(max(blocks), 1)", "coalesce(max(slot), 0) + 1"
    ).first()
    target_slots = state_slots.selectExpr(
        "chain", "state AS next_state", "block AS next_block", "slot AS next_slot"
    )
    indexed_transitions = steps.join(state_slots, ["chain", "state"]).join(
        target_slots, ["chain", "next_state"]
    )
    tile_rows = (
        indexed_transitions.groupBy(*_TILE_ROW_KEY)
        .agg(F.expr("collect_list((next_slot, chance)) AS cells"))
        .selectExpr(
            *_TILE_ROW_KEY, "cells.next_slot AS next_slots", "cells.chance AS visits"
        )
    )
    for pivot in range(max_blocks):
        tile_rows = _apply_pivot_block(
            materialize(tile_rows) if pivot else tile_rows, pivot, tile_size
        )
    requested_cells = (
        indexed_transitions.groupBy(
            "chain", "blocks", "next_block", "block", "next_slot", "next_state"
        )
        .agg(F.expr("collect_list(struct(state, slot AS place))"))
        .toDF(*_TILE_ROW_KEY, "next_state", "wanted")
    )
    lookup_expr = "inline(transform(wanted, cell -> struct(cell.state, coalesce(visits[cell.place], 0) AS later)))"
    cell_values = requested_cells.join(tile_rows, _TILE_ROW_KEY, "left").selectExpr(
        "chain", "next_state", lookup_expr
    )
    return cell_values.selectExpr(
        "chain", "state", "next_state", "later + int(state = next_state) AS visits"
    )


def _assign_block_slots(steps: DataFrame, block_states: int) -> DataFrame:
    """Assign each state a ``block`` and a ``slot`` within it, and add its chain's block count as ``blocks``."""
    states = steps.selectExpr(
        "chain", "explode(array(state, next_state)) AS state"
    ).distinct()
    block_counts = states.groupBy("chain").agg(
        F.expr(f"CAST(ceil(count(*) / {block_states}) AS INT) AS blocks")
    )
    assigned = states.join(block_counts, "chain").withColumn(
        "block", F.expr("pmod(hash(state), blocks)")
    )
    return assigned.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy("chain", "block").orderBy("state")) - 1,
    )


def _apply_pivot_block(tile_rows: DataFrame, pivot: int, tile_size: int) -> DataFrame:
    """Update each tile with the paths through block ``pivot``. Dense tile rows have null ``next_slots``."""

    def update_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        chain, num_blocks, block, next_block = key

        def build_tile(row_block: int, col_block: int) -> np.ndarray:
            tile = np.zeros((tile_size, tile_size))
            for row in pdf[
                (pdf["block"] == row_block) & (pdf["next_block"] == col_block)
            ].itertuples():
                tile[
                    row.slot, slice(None) if row.next_slots is None else row.next_slots
                ] = row.visits
            return tile

        from_pivot = np.linalg.solve(
            np.eye(tile_size) - build_tile(pivot, pivot), build_tile(pivot, next_block)
        )
        visits = build_tile(block, next_block) + build_tile(block, pivot) @ from_pivot
        slots = np.flatnonzero(visits.any(axis=1))
        return pd.DataFrame(
            {"slot": slots, "visits": pd.Series(list(visits[slots]), dtype=object)}
        ).assign(
            chain=chain,
            blocks=num_blocks,
            block=block,
            next_block=next_block,
            next_slots=None,
        )

    def fan_out_expr(block_col: str) -> str:
        return f"explode(IF({block_col} = {pivot}, sequence(0, blocks - 1), array({block_col}))) AS for_{block_col}"

    replicated = tile_rows.selectExpr("*", fan_out_expr("block")).selectExpr(
        "*", fan_out_expr("next_block")
    )
    tile_groups = replicated.groupBy("chain", "blocks", "for_block", "for_next_block")
    return tile_groups.applyInPandas(update_tile, tile_rows.schema.toNullable())
