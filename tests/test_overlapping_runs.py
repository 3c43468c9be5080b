"""Test that runs sharing intermediate results produce the same output as standalone runs."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from linkledger.jobs import queries as jobs
from linkledger.operators.crowding import MAX_ROWS, MAX_ROWS_SETTING
from linkledger.plans.run import Run, build_runs
from linkledger.settings import PINNED_SETTINGS
from linkledger.sources.readers import Sources
from linkledger.sources.schemas import SchemaError
from tests.compare import assert_same_rows, collect_dicts
from tests.rows import hit, order, session, track, write_tables

RUN_DATES = [date(2018, 11, 9), date(2018, 11, 16)]

# Jobs that publish multiple runs, mapped to their expected row counts on empty input.
JOBS = {
    "expire_report_versions": 3,
    "report_history_upsert": 0,
    "publish_named_report": 0,
}

# Query plan patterns for the steps that process all sessions or all touches.
EXPENSIVE_STEP_PATTERNS = {
    "scan the sessions": r"Relation \[.*hits#\d+",
    "count the traffic": r"count\(distinct session_id#\d+",
    "join the visitors": r"Join Inner.*touch_time#\d+ <= track_time#\d+",
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_job_publishes_runs_on_empty_input(spark, tmp_path, name):
    assert (
        len(getattr(jobs, name)(spark, write_tables(tmp_path)).collect()) == JOBS[name]
    )


def test_named_report_rejects_invalid_schema_before_scanning_sessions(
    spark, tmp_path, written_plans
):
    input_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"pck_pack_id": [1]}),
        tmp_path / "cart_packs.parquet" / "part-0.parquet",
    )
    with pytest.raises(SchemaError, match="cart_packs"):
        jobs.publish_named_report(spark, input_dir)
    assert not written_plans


def test_joint_runs_match_standalone_runs_with_nulls_ties_duplicates_and_skew(
    spark, tangle_dir, crowded
):
    sources = Sources.in_folder(spark, tangle_dir)
    settings = replace(PINNED_SETTINGS, lookback_days=12)
    for run in build_runs(sources, settings, RUN_DATES, jointly=True):
        with Run(sources, run.settings) as standalone_run:
            assert_same_rows(
                collect_dicts(run.winners), collect_dicts(standalone_run.winners)
            )
            assert_same_rows(
                collect_dicts(run.report), collect_dicts(standalone_run.report)
            )


@pytest.mark.parametrize("max_rows", [MAX_ROWS, 1])
def test_rows_visible_only_to_another_run_do_not_affect_attribution(
    spark, tmp_path, configure, max_rows
):
    configure({MAX_ROWS_SETTING: str(max_rows)})
    purchase_time = datetime(2018, 11, 8, 12)
    hour = timedelta(hours=1)
    input_dir = write_tables(
        tmp_path,
        shop_orders=[
            order(order_id, day=purchase_time.date()) for order_id in (1, 2, 3)
        ],
        purchase_tracks=[
            *(
                track(order_id, visitor, purchase_time)
                for order_id, visitor in enumerate("abc", 1)
            ),
            track(3, "d", purchase_time + 24 * hour),
        ],
        web_sessions=[
            *(
                session(visitor, purchase_time - 2 * hour, hit("HOME_L1=1"))
                for visitor in "abcd"
            ),
            session(
                "a",
                purchase_time - hour,
                hit("HOME_L2=2"),
                session_date=date(2018, 10, 21),
            ),
            session(
                "b",
                purchase_time - hour,
                hit("HOME_L2=2"),
                session_date=date(2018, 11, 9),
            ),
        ],
    )
    runs = build_runs(
        Sources.in_folder(spark, input_dir), PINNED_SETTINGS, RUN_DATES, jointly=True
    )
    first, second = (
        sorted(run.winners.select("order_id", "visitor_id", "kind").collect())
        for run in runs
    )
    assert first == [(1, "a", "L2"), (2, "b", "L1"), (3, "c", "L1")]
    assert second == [(1, "a", "L1"), (2, "b", "L2"), (3, "d", "L1")]
