"""Regression tests for the physical plan properties that keep queries efficient on large tables."""

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from linkledger.audits.traffic import RunWithoutBots
from linkledger.identity.households import cross_device_last_touch
from linkledger.insights.links import funnel_steps
from linkledger.jobs.validation import flag_duplicates
from linkledger.journeys.paths import visitor_journeys
from linkledger.models import queries as models
from linkledger.operators.scratch import materialize
from linkledger.operators.timeline import aggregate_preceding
from linkledger.plans import queries as plans
from linkledger.plans.orders import order_transactions
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from linkledger.sources.partitioned_table import Patch
from tests.compare import assert_same_rows, collect_dicts
from tests.plans import (
    NO_BROADCAST_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    largest_partition_share,
    sum_shuffle_metric,
)
from tests.rows import NOON, hit, order, session, track, write_tables


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_date_filter_is_pushed_down_to_every_scan(spark, tangle_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    run = Run.open(spark, tangle_dir, PINNED_SETTINGS)
    filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            explain_plan(run.tracked, capsys) + explain_plan(run.touches, capsys),
        )
    )
    for column in (
        "ord_created_dt",
        "pck_pack_date_created_dttm",
        "track_date",
        "session_date",
    ):
        assert f"GreaterThanOrEqual({column},2018-10-22" in filters


def test_touches_shuffle_once_and_report_does_not_rescan_sessions(
    spark, tangle_dir, crowded, capsys
):
    run = Run.open(spark, tangle_dir, PINNED_SETTINGS)
    assert explain_plan(run.touches, capsys).count("hashpartitioning") == 1
    assert not re.search(
        "web_sessions|Cartesian|NestedLoop|Python|Pandas",
        explain_plan(run.report, capsys),
    )


def test_hot_key_burst_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(40_000).selectExpr(
        "'hot' AS key", "IF(id < 36000, id, id * id * id) AS position", "1L AS seen"
    )
    result_df = aggregate_preceding(df, ["key"], {"seen": "sum"}).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(row[1] for row in result_df.groupBy("task").agg(F.count("seen")).collect())
        < 12_000
    )


def test_skewed_visitor_is_attributed_without_join_explosion(spark, tmp_path):
    times = [NOON - timedelta(minutes=i) for i in range(10_000)]
    input_dir = write_tables(
        tmp_path,
        shop_orders=map(order, range(len(times))),
        purchase_tracks=[
            track(order_id, "shared", time) for order_id, time in enumerate(times)
        ],
        web_sessions=[session("shared", time, hit("HOME_L1=1")) for time in times],
    )
    run = Run.open(spark, input_dir, PINNED_SETTINGS)
    assert run.matches.pairs.isEmpty()
    assert run.winners.selectExpr(
        "count(*)", "count_if(touch_time = track_time)"
    ).first() == (10_000, 10_000)


def test_joins_shuffle_hits_only_for_candidate_sessions(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    input_dir = write_tables(
        tmp_path,
        web_sessions=[session(str(max(i, 2)), NOON, hit()) for i in range(500)],
    )
    df = Run.open(spark, input_dir, PINNED_SETTINGS).sources.sessions
    key_cols = ["full_visitor_id", "visit_start_time"]
    late_df = df.where("full_visitor_id = '7'")
    assert sum_shuffle_metric(flag_duplicates(df, df, key_cols), "hits") == 3
    assert (
        sum_shuffle_metric(
            Patch(late_df.select(*key_cols), late_df, wide=True).apply(df), "hits"
        )
        == 1
    )


def test_bots_are_filtered_before_device_validation_without_shuffling_hits(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST_CONF)
    multi_device_hit = hit("HOME_L1=1", devices=("mobile", "tablet"))
    bot_sessions = [
        session("bot", NOON + timedelta(seconds=i), multi_device_hit) for i in range(51)
    ]
    input_dir = write_tables(
        tmp_path, web_sessions=[*bot_sessions, session("a", NOON, hit("DEAL"))]
    )
    run = RunWithoutBots.open(spark, input_dir, PINNED_SETTINGS)
    assert [row.visitor_id for row in run.touches.collect()] == [
        "a"
    ] and sum_shuffle_metric(run.touches, "hits") == 0


def test_funnel_pushes_down_filters_and_keeps_only_hits_from_touched_sessions(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    touched = session("a", NOON, hit("DEAL"))
    view = hit(category="PRODUCT")
    same_id = session(
        "a1", NOON, view, visit_start_time=touched["visit_start_time"] % 10**9
    )
    run = Run.open(
        spark,
        write_tables(
            tmp_path, web_sessions=[touched, same_id, session("b", NOON, view)]
        ),
        PINNED_SETTINGS,
    )
    steps_df = funnel_steps(run.stored_touches, run.sources.sessions, PINNED_SETTINGS)
    assert steps_df.count() == 1
    assert re.search(
        r"PushedFilters: .*In\(site.*OrEqual\(visit_start_time",
        explain_plan(steps_df, capsys),
    )


@pytest.mark.parametrize("query", [plans.order_transactions, plans.tracked_orders])
def test_heavily_duplicated_order_is_distributed_across_tasks(
    spark, tmp_path, configure, crowded, query
):
    configure(NO_BROADCAST_CONF)
    tracks = [track(order_id, "a") for order_id in range(2000)]
    input_dir = write_tables(
        tmp_path,
        shop_orders=[*map(order, range(2000)), *[order(0)] * 1000],
        purchase_tracks=tracks,
    )
    assert (
        query(spark, input_dir).count() == 3000
        and largest_partition_share(query(spark, input_dir)) < 0.2
    )


def test_skewed_pack_join_is_distributed_across_tasks(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    lines_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS order_id",
        "'MLA' AS site",
        "id AS item_id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS pack_id",
    )
    packs_df = (
        spark.range(1, 90_000, 3)
        .selectExpr("id AS pack_id", "-id AS purchase_id")
        .distinct()
    )
    tasks = (
        order_transactions(lines_df, packs_df)
        .select("*", F.spark_partition_id().alias("task"))
        .toPandas()["task"]
    )
    assert len(tasks) == 90_000 and tasks.value_counts(normalize=True).max() < 0.1


def test_household_join_distributes_skewed_visitor_across_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    visitors = [*["phone"] * 1000, *map(str, range(2000))]
    sessions = [
        session(visitor, NOON - timedelta(seconds=i), hit("HOME_L1=1"))
        for i, visitor in enumerate(visitors)
    ]
    tracks = [track(1, "laptop", NOON)]
    input_dir = write_tables(
        tmp_path, web_sessions=sessions, shop_orders=[order(1)], purchase_tracks=tracks
    )
    run = Run.open(spark, input_dir, PINNED_SETTINGS)
    partition_shares = []

    def materialize_spy(df):
        if "touch_time" in df.columns:
            partition_shares.append(largest_partition_share(df))
        return materialize(df)

    monkeypatch.setattr("linkledger.identity.households.materialize", materialize_spy)
    clusters_df = spark.sql(
        "SELECT explode(array('phone', 'laptop')) AS visitor_id, 7L AS cluster_id"
    )
    attributed_df = cross_device_last_touch(
        materialize(run.tracked), materialize(run.touches), clusters_df
    )
    assert attributed_df.select("visitor_id", "other_device").collect() == [
        ("phone", True)
    ]
    assert len(partition_shares) == 1 and partition_shares[0] < 0.25


def test_consecutive_crawler_touches_are_collapsed_before_journey_aggregation(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr("linkledger.journeys.paths.materialize", lambda df: df)
    touches_df = spark.range(60_000).selectExpr(
        *(
            "'crawler' AS visitor_id",
            "'MLA' AS site",
            "'DEAL' AS kind",
            "string(id DIV 20000) AS event_label",
        ),
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2018-11-10') AS touch_time",
    )
    journeys_df = visitor_journeys(
        touches_df.withColumnRenamed("touch_time", "track_time").limit(0), touches_df
    )
    assert journeys_df.select("path", "touches").collect() == [
        (["0", "1", "2"], 60_000)
    ]
    assert 0 < sum_shuffle_metric(journeys_df, "buf", "dataSize") < 10_000


def test_long_attribution_window_behavior_is_independent_of_skew_handling(
    spark, tangle_dir, request
):
    settings = replace(PINNED_SETTINGS, windows=(24 * 500,))
    with pytest.raises(ValueError, match="half-lives"):
        models.time_decay_attribution(spark, tangle_dir, settings)
    baseline = collect_dicts(models.linear_attribution(spark, tangle_dir, settings))
    request.getfixturevalue("crowded")
    assert_same_rows(
        collect_dicts(models.linear_attribution(spark, tangle_dir, settings)), baseline
    )
