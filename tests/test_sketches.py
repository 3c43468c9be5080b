"""Compare sketch estimates with exact values, using enough rows to put the sketches in estimation mode."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from linkledger.functions.clock import week_start
from linkledger.settings import PINNED_SETTINGS
from linkledger.sketches import audience, credit, queries
from linkledger.sketches.heavy_visitors import find_heavy_hitters
from tests.compare import expected_rows


@pytest.fixture
def touches(spark):
    """Build touches for targets 1-3, each with 100,000 visitors seen on two days. Adjacent targets overlap by 50%."""
    return spark.range(600_000).selectExpr(
        "'MLA' AS site",
        "'iOS' AS platform",
        "'L2' AS kind",
        "id DIV 200000 + 1 AS target_id",
        "concat('HOME_L2=', target_id) AS event_label",
        "string(target_id * 50000 + id % 100000) AS visitor_id",
        "visitor_id AS session_id",
        "DATE '2018-11-06' + int(id DIV 100000 % 2) AS event_date",
    )


def test_approx_report_is_within_tolerance_for_large_groups(touches):
    credits_df = touches.selectExpr(
        "*",
        "session_id AS transaction_id",
        "bigint(visitor_id) DIV 4 AS buyer_id",
        "string(NULL) AS item_key",
        "timestamp(NULL) AS touch_time",
        "3 AS hours",
        "1.25 AS value_usd",
    )
    for row in credit.approx_attribution_report(touches, credits_df, [24]).collect():
        assert row[4:7] == pytest.approx((100_000, 100_000, 25_000), rel=0.05)
        assert row[7:] == (0, 125_000)


def test_weekly_reach_deduplicates_visitors_across_days_and_links(touches, tmp_path):
    daily_df = audience.store_daily_reach(touches, str(tmp_path), PINNED_SETTINGS)
    weekly_rows = audience.reach_by_period(
        daily_df, "week_start", week_start("event_date")
    ).collect()
    assert (
        len(weekly_rows) == 4
        and max(len(row.audience) for row in daily_df.collect()) < 17_000
    )
    for row in weekly_rows:
        clicks, visitors = (200_000, 100_000) if row.event_label else (600_000, 200_000)
        assert (row.week_start, row.touches) == (date(2018, 11, 5), clicks)
        assert row.visitors == pytest.approx(visitors, rel=0.05)


def test_audience_overlap_includes_disjoint_targets(touches):
    pairs = {row[1:3]: row[3:] for row in audience.audience_overlap(touches).collect()}
    adjacent_counts = pytest.approx((150_000, 50_000), abs=3000)
    assert pairs == {
        (1, 2): adjacent_counts,
        (2, 3): adjacent_counts,
        (1, 3): (pytest.approx(200_000, rel=0.05), 0),
    }


def test_audience_overlap_emits_each_pair_once_without_broadcasting_sketches(
    spark, capsys
):
    targets = {"MLA": range(270), "MLB": range(3), "MLM": range(1)}
    rows = [
        (site, "L2", target, str(target + i))
        for site in targets
        for target in targets[site]
        for i in range(3)
    ]
    overlap_df = audience.audience_overlap(
        spark.createDataFrame(rows, ["site", "kind", "target_id", "visitor_id"])
    )
    assert sorted(overlap_df.collect()) == [
        (site, a, b, min(3 + b - a, 6), max(3 + a - b, 0))
        for site in targets
        for a, b in combinations(targets[site], 2)
    ]
    overlap_df.explain("formatted")
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput .*", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", " ".join(broadcast_inputs))) == {"site", "blocks"}


def test_reach_and_overlap_are_exact_for_small_audiences(spark, tangle_dir):
    weekly_visitors = defaultdict(list)
    audiences = defaultdict(set)
    for row in expected_rows("landing_touches", tangle_dir):
        monday = row["event_date"] - timedelta(days=row["event_date"].weekday())
        for label in (row["event_label"], None):
            weekly_visitors[row["site"], monday, label].append(row["visitor_id"])
        if row["kind"] == "L2" and row["target_id"] is not None:
            audiences[row["site"], row["target_id"]].add(row["visitor_id"])
    assert {
        row[:3]: row[3:]
        for row in queries.approx_link_reach(spark, tangle_dir).collect()
    } == {
        group: (len(visitors), len(set(visitors)))
        for group, visitors in weekly_visitors.items()
    }
    assert sorted(queries.approx_audience_overlap(spark, tangle_dir).collect()) == [
        (*a, b[1], len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
        if a[0] == b[0]
    ]


def test_lag_quantiles_match_nearest_rank_percentiles(spark, tangle_dir):
    lags_by_group = defaultdict(dict)
    for row in expected_rows("last_touch", tangle_dir):
        lag = (row["track_time"] - row["touch_time"]) // timedelta(milliseconds=1)
        lags_by_group[row["site"], row["kind"]][row["order_id"]] = lag
    expected = {
        group: (
            len(lags),
            *(
                sorted(lags.values())[(len(lags) * percent - 1) // 100]
                for percent in (50, 90, 99)
            ),
        )
        for group, lags in lags_by_group.items()
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_lag_quantiles(spark, tangle_dir).collect()
    } == expected


def test_finds_heavy_hitters_when_visitors_far_outnumber_counters(spark):
    sessions_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "string(IF(id % 3 = 0, 0, int(pow(60000, pmod(hash(id), 9973) / 9973)))) AS full_visitor_id",
        "IF(id % 5 = 0, NULL, array_repeat(named_struct('hit_time', 0L), int(id % 7))) AS hits",
    )
    hit_counts = Counter()
    for visitor, hits in sessions_df.selectExpr(
        "full_visitor_id", "array_size(hits)"
    ).collect():
        hit_counts[visitor] += hits or 0
    total = hit_counts.total()
    heavy_hitters = {
        row.visitor_id: row
        for row in find_heavy_hitters(sessions_df, one_in=100).collect()
    }
    assert {
        visitor for visitor, hits in hit_counts.items() if hits >= total / 100
    } <= set(heavy_hitters)
    for visitor, row in heavy_hitters.items():
        assert row.total_hits == total and hit_counts[visitor] >= total / 200
        assert 0 <= hit_counts[visitor] - row.estimated_hits < total / 400
