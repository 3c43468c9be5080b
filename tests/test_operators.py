"""Compare the generic operators with brute-force results on random data with a hot key."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from linkledger.functions.clock import MICROS_PER_HOUR
from linkledger.operators import crowding, walks
from linkledger.operators.components import connected_components
from linkledger.operators.joins import (
    salted_join,
    split_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from linkledger.operators.ranking import keep_latest
from linkledger.operators.scratch import materialize, scratch_scope
from linkledger.operators.timeline import aggregate_preceding, rolling_totals
from linkledger.operators.walks import compute_walk_outcomes
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from tests.plans import NO_BROADCAST_CONF, largest_partition_share


def generate_timeline_rows(count, seed, keys):
    """Generate (id, key, position, amount) rows with many ties, at or near positive and negative hour boundaries."""
    choice = random.Random(seed).choice
    return [
        (
            i,
            choice(keys),
            choice(range(-6, 7)) * MICROS_PER_HOUR + choice([-1, 0, 1, 99]),
            choice([None, -2, 1, 5]),
        )
        for i in range(count)
    ]


def make_timeline_df(spark, rows):
    return spark.createDataFrame(
        rows, "id INT, key STRING, position BIGINT, amount BIGINT"
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_running_aggregates(spark, crowded):
    rows = generate_timeline_rows(300, 1, ["hot"] * 5 + ["a", "b", None])
    input_df = make_timeline_df(spark, rows).selectExpr(
        "*", "amount AS low", "amount AS high"
    )
    measures = {"amount": "sum", "low": "min", "high": "max"}
    result_df = aggregate_preceding(
        input_df, ["key"], measures, then_by=["id"], crowded=crowded
    )
    expected = {}
    for row_id, key, position, _ in rows:
        preceding = [
            row[3]
            for row in rows
            if row[1] == key and (row[2], row[0]) < (position, row_id) and row[3]
        ]
        expected[row_id] = (
            (sum(preceding), min(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )
    assert {
        row.id: (row.amount, row.low, row.high) for row in result_df.collect()
    } == expected


def test_rolling_totals_with_and_without_decay(spark):
    span = 3 * MICROS_PER_HOUR
    half_life = MICROS_PER_HOUR
    probes, events = (
        generate_timeline_rows(150, seed, ["hot"] * 5 + ["a", None]) for seed in (2, 3)
    )
    result_df = rolling_totals(
        make_timeline_df(spark, probes).drop("amount"),
        make_timeline_df(spark, events).selectExpr(
            "key", "position", "1L AS seen", "1D AS weight"
        ),
        ["key"],
        {"seen": "sum", "weight": "sum"},
        span,
        {"weight": half_life},
    )
    expected = {}
    for row_id, key, position, _ in probes:
        ages = [
            position - event[2]
            for event in events
            if key and event[1] == key and 0 <= position - event[2] < span
        ]
        if ages:
            expected[row_id] = (
                len(ages),
                pytest.approx(sum(0.5 ** (age / half_life) for age in ages), rel=1e-12),
            )
    assert {
        row[0]: row[1:]
        for row in result_df.groupBy("id").sum("seen", "weight").collect()
    } == expected


@pytest.mark.parametrize("listed_keys", [1000, 1])
def test_detects_skewed_keys_by_row_count_or_pair_count(
    spark, configure, monkeypatch, listed_keys
):
    configure({crowding.MAX_ROWS_SETTING: "500"})
    monkeypatch.setattr(crowding, "LISTED_KEYS", listed_keys)
    sizes = {"rows": (0, 501), "pairs": (250, 250), "ordinary": (10, 490), None: (2, 1)}
    left_df, right_df = (
        spark.createDataFrame(
            [(key,) for key, size in sizes.items() for _ in range(size[side])],
            "key STRING",
        )
        for side in (0, 1)
    )
    split = crowding.split_skewed_keys(left_df, right_df, ["key"])
    counts = [
        [dict(side.groupBy("key").count().collect()) for side in sides]
        for sides in split
    ]
    assert counts[0] == [{"ordinary": 10, None: 2}, {"ordinary": 490, None: 1}]
    assert counts[1] == [{"pairs": 250}, {"rows": 501, "pairs": 250}]


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_connected_components_with_chain_star_reversed_edges_and_self_loops(
    spark, configure, batch_size
):
    # With the smallest batch size, each task updates only a few edges at a time, forcing multiple iterations.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    ids = random.Random(4).sample(range(2**62, 2**62 + 1000), 500)
    chain = ids[:300]
    star = ids[300:497]
    pair = ids[497:499]
    isolated = ids[499]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (isolated, isolated),
    ]
    components = {}
    edges_df = spark.createDataFrame(
        random.Random(4).sample(edges, len(edges)), "a LONG, b LONG"
    )
    for node, component in connected_components(edges_df).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


@pytest.mark.parametrize("block_states", [7, 1024])
def test_walk_outcomes_match_full_matrix_inversion(spark, block_states):
    rng = np.random.default_rng(5)
    transitions = []
    expected = {}
    for chain, size in {"large": 20, "small": 3}.items():
        weights = rng.random((size, size + 1)) * (rng.random((size, size + 1)) < 0.3)
        probs = weights / (weights.sum(axis=1, keepdims=True) + 0.01)
        names = [*map(str, range(size)), None]
        transitions += [
            (chain, names[a], names[b], float(p))
            for (a, b), p in np.ndenumerate(probs)
            if p or b == size
        ]
        visits = np.linalg.inv(np.eye(size) - probs[:, :size])
        for state, goal_prob in enumerate(visits @ probs[:, size]):
            expected[chain, names[state]] = pytest.approx(
                (visits[state, state] - 1, goal_prob), abs=1e-10
            )
    input_df = spark.createDataFrame(
        transitions, "chain STRING, state STRING, next_state STRING, chance DOUBLE"
    )
    assert {
        row[:2]: row[2:]
        for row in compute_walk_outcomes(input_df, block_states).collect()
    } == expected


def test_large_sparse_chain_reduces_to_small_dense_core(spark, monkeypatch):
    size = 20_000
    num_hubs = 30
    rng = np.random.default_rng(6)
    core_sizes = []
    targets = rng.integers([num_hubs, num_hubs, size], size=(size, 3))
    states = np.arange(size)
    branching_states = np.arange(0, size, 4)
    src = np.concatenate([targets[:, 0], states, branching_states])
    dst = np.concatenate([states, targets[:, 1], targets[branching_states, 2]])
    probs = 0.7 / np.bincount(src)[src]
    goal_probs = rng.random(size) * 0.2
    columns = {
        "state": [*src, *states],
        "next_state": [*dst, *[None] * size],
        "chance": [*probs, *goal_probs],
    }

    def solve(rewards):
        total = rewards
        for _ in range(100):
            total = rewards + np.bincount(src, probs * total[dst])
        return total

    def visits_back_spy(steps, block_states, visits_back=walks.visits_back):
        core_sizes.append(steps.select("state").distinct().count())
        return visits_back(steps, block_states)

    monkeypatch.setattr(walks, "visits_back", visits_back_spy)
    transitions_df = materialize(
        spark.createDataFrame(pa.table(columns)).selectExpr("0 AS chain", "*")
    )
    outcomes = (
        compute_walk_outcomes(transitions_df).toPandas().set_index("state").sort_index()
    )
    assert core_sizes[0] < 1000 and outcomes["goal_chance"].to_numpy() == pytest.approx(
        solve(goal_probs), abs=1e-10
    )
    for state in (0, 100, 101, targets[100, 2]):
        assert outcomes["returns"][state] == pytest.approx(
            solve(states == state)[state] - 1, abs=1e-12
        )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(10).selectExpr("id AS key", "id + 1 AS value"),
        ["key"],
        "left",
    )
    assert (
        joined_df.selectExpr("count(*)", "sum(value)").first() == (30_000, 10_033)
        and largest_partition_share(joined_df) < 0.25
    )


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 5) AS key")
    candidates_df, unmatched_df = split_by_keys(
        df, df.limit(1000).selectExpr("int(key) AS key")
    )
    assert (
        candidates_df.count() + unmatched_df.count() == 20_000
        and candidates_df.count() < 1010
    )
    assert unmatched_df.where("key < 1000 OR key IS NULL").isEmpty()


def test_closing_run_deletes_scratch_tables(spark, tangle_dir):
    with Run.open(spark, tangle_dir, PINNED_SETTINGS) as run:
        file = Path(run.stored_touches.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists() and not run.stored_touches.isEmpty()


def test_keep_latest_retains_ties_and_treats_null_as_earliest(spark):
    rows = [("a", 2), ("a", 2), ("a", 1), ("a", None), ("b", None), ("b", None)]
    latest_df = keep_latest(
        spark.createDataFrame(rows, "key STRING, time INT"), ["key"], "time"
    )
    assert sorted(latest_df.collect(), key=lambda row: row.key) == [
        ("a", 2),
        ("a", 2),
        ("b", None),
        ("b", None),
    ]


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.sql("SELECT explode(array(1, 1, 2, NULL)) AS key")
    keys_df = spark.sql("SELECT explode(array(2, 2, NULL)) AS key")
    assert (
        null_safe_semi_join(df, keys_df).count(),
        null_safe_anti_join(df, keys_df).collect(),
    ) == (2, [(1,), (1,)])


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert checkpoint_dir.exists() and not file.parent.exists()
