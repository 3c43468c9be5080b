"""Solve absorbing Markov chains exactly, without simulating random walks.

Expected visit counts are given by the fundamental matrix, the inverse of I - Q for transition matrix Q. Only a sparse
subset of its entries is needed and computed: for each transition from a to b, the visits to a when starting at b.

Most states in a large chain have few neighbours. These low-degree states are eliminated level by level, replacing
the paths through them with direct transitions between their neighbours. The remaining densely connected core is
inverted in dense tiles. Eliminated states are then back-substituted in reverse order (Takahashi, Fagan and Chen, 1973).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.dense_walks import visits_back
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize

BLOCK_STATES = 1024

# Maximum fill-in (in-degree times out-degree) for a state to be eligible for elimination.
MAX_FILL = 256

_TRANSITION_KEY = ["chain", "state", "next_state"]


def compute_walk_outcomes(
    transitions: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Compute the expected ``returns`` and goal probability (``goal_chance``) for each ``chain`` and ``state``.

    Args:
        transitions: the probability (``chance``) of moving from ``state`` to ``next_state`` in each ``chain``,
            where null is the goal. If a state's probabilities sum to less than 1, the remainder terminates
            the walk. Every walk must terminate. Read multiple times.
        block_size: the side length of a dense tile. An elimination level is only worthwhile if it removes
            at least a quarter this many states from some chain.
    """
    transitions = materialize(_add_placeholder_transitions(transitions))
    levels = []
    while True:
        eliminated = materialize(_select_states_to_eliminate(transitions, len(levels)))
        if (
            eliminated.groupBy("chain")
            .count()
            .filter(F.col("count") * 4 >= block_size)
            .isEmpty()
        ):
            break
        levels.append(materialize(_two_hop_transitions(transitions, eliminated)))
        for state_col in ("state", "next_state"):
            transitions = skew_join(
                transitions,
                eliminated.toDF("chain", state_col),
                ["chain", state_col],
                "left_anti",
            )
        fill_in = levels[-1].selectExpr(
            *_TRANSITION_KEY, "entering * stays * leaving AS chance"
        )
        transitions = materialize(
            transitions.unionByName(fill_in)
            .groupBy(*_TRANSITION_KEY)
            .agg(F.expr("sum(chance) AS chance"))
        )
    visits = visits_back(transitions, block_size)
    for two_hop_paths in reversed(levels):
        visits = materialize(visits)
        visits = visits.unionByName(_back_substitute(two_hop_paths, visits))
    return (
        visits.filter(
            "next_state.name IS NOT NULL AND (state = next_state OR state.name IS NULL)"
        )
        .groupBy("chain", F.expr("next_state.name AS start"))
        .agg(
            F.expr(
                "greatest(sum(IF(state = next_state, visits, 0)) - 1, 0) AS returns"
            ),
            F.expr("sum(IF(state.name IS NULL, visits, 0)) AS goal_chance"),
        )
        .withColumnRenamed("start", "state")
    )


def _add_placeholder_transitions(transitions: DataFrame) -> DataFrame:
    """Make the goal a state, and add zero-probability self-loops and transitions to and from the goal.

    The placeholders ensure that each state's visits to itself and to the goal are computed. States are
    wrapped in structs so that the null goal can be used as a join key.
    """
    states = (
        transitions.selectExpr("chain", "explode(array(state, next_state)) AS name")
        .dropna()
        .distinct()
    )
    placeholders = states.selectExpr(
        "chain",
        "stack(3, name, name, name, NULL, NULL, name) AS (state, next_state)",
        "0D",
    )
    state_structs = [
        F.expr(f"named_struct('name', {state_col}) AS {state_col}")
        for state_col in ("state", "next_state")
    ]
    combined = (
        transitions.select(*_TRANSITION_KEY, "chance")
        .union(placeholders)
        .select("chain", *state_structs, "chance")
    )
    return combined.groupBy(*_TRANSITION_KEY).agg(F.expr("sum(chance) AS chance"))


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree states, each cheaper to eliminate than all adjacent candidates."""
    edges = transitions.filter("state != next_state")
    adjacency = edges.selectExpr(
        "chain",
        "stack(2, state, next_state, 1, next_state, state, 0) AS (state, other, leaves)",
    )
    candidates = (
        adjacency.filter("state.name IS NOT NULL")
        .groupBy("chain", "state")
        .agg(F.expr("sum(leaves) * sum(1 - leaves) AS fill"))
        .filter(f"fill <= {MAX_FILL}")
        .selectExpr(
            "chain",
            "state",
            f"struct(fill, xxhash64({seed}, state) AS lot, state) AS turn",
        )
    )
    conflicts = skew_join(adjacency, candidates, ["chain", "state"]).join(
        candidates.toDF("chain", "other", "rival"), ["chain", "other"]
    )
    return candidates.join(
        conflicts.filter("rival < turn"), ["chain", "state"], "left_anti"
    ).select("chain", "state")


def _two_hop_transitions(transitions: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Return each path from ``state`` to ``next_state`` through an eliminated state, ``via``.

    ``stays`` is the expected number of consecutive visits to ``via``.
    """
    via_key = ["chain", "via"]

    def select_incident_edges(condition: str, *columns: str) -> DataFrame:
        return skew_join(
            transitions.filter(condition).selectExpr("chain", *columns),
            eliminated.toDF(*via_key),
            via_key,
            "left_semi",
        )

    return (
        select_incident_edges(
            "state != next_state", "next_state AS via", "state", "chance AS entering"
        )
        .join(
            select_incident_edges(
                "state = next_state", "state AS via", "1 / (1 - chance) AS stays"
            ),
            via_key,
        )
        .join(
            select_incident_edges(
                "state != next_state", "state AS via", "next_state", "chance AS leaving"
            ),
            via_key,
        )
    )


def _back_substitute(two_hop_paths: DataFrame, visits: DataFrame) -> DataFrame:
    """Derive the visit counts for the eliminated states' transitions from those of the reduced chain."""
    self_visits_expr = "IF(state.name IS NULL AND next_state.name IS NULL, stays, 0)"
    terms_expr = f"""
        stack(3, state, via, stays * leaving * visits,
                 via, next_state, visits * entering * stays,
                 via, via, stays * leaving * visits * entering * stays + {self_visits_expr}) AS (state, next_state, visits)
    """
    contributions = skew_join(two_hop_paths, visits, _TRANSITION_KEY).selectExpr(
        "chain", terms_expr
    )
    return contributions.groupBy(*_TRANSITION_KEY).agg(F.expr("sum(visits) AS visits"))
