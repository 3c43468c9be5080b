"""Tests for batch job failure recovery, idempotency and incremental loads."""

import json
from datetime import date, timedelta

import pytest

from linkledger import cli
from linkledger.jobs import (
    landing,
    late_sessions,
    order_changes,
    order_history,
    publish,
    refresh,
    validation,
)
from linkledger.jobs.ledger import Ledger
from linkledger.operators.crowding import MAX_ROWS_SETTING
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from linkledger.sources.readers import Sources
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_rows,
    collect_dicts,
)
from tests.faults import InjectedFailure, stop_before_commit
from tests.rows import NOON, add_file, hit, order, session, track, write_tables


@pytest.fixture
def sources(spark, tangle_dir):
    return Sources.in_folder(spark, tangle_dir)


def test_cli_rejects_invalid_settings_before_reading_sources(tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"sites": {"MLC": None}}))
    with pytest.raises(SystemExit):
        cli.main(
            [
                "report",
                "--source",
                "nowhere",
                "--target",
                "nowhere",
                "--settings",
                str(settings_path),
            ]
        )
    assert "site MLC has no time zone" in capsys.readouterr().err


def test_cli_writes_named_query_result(spark, tangle_dir, tmp_path):
    target = str(tmp_path / "values")
    cli.main(
        [
            "query",
            "order_values",
            "--source",
            tangle_dir,
            "--target",
            target,
            "--run-date",
            "2018-11-16",
        ]
    )
    assert_matches_sql(spark.read.parquet(target), "order_values", tangle_dir)


def test_sources_can_be_catalog_tables(spark, sources, tangle_dir):
    sources.orders.selectExpr("*", "1 AS extra").createOrReplaceGlobalTempView(
        "shop_orders"
    )
    assert_matches_sql(
        Run(Sources.in_catalog(spark, "global_temp"), PINNED_SETTINGS).lines,
        "clean_orders",
        tangle_dir,
    )


def test_history_drops_dates_in_run_window_with_no_data(spark, tmp_path):
    def run_job(name, run_date, *start_times):
        data_dir = write_tables(
            tmp_path / name,
            web_sessions=[session("a", start, hit("DEAL")) for start in start_times],
        )
        history_df = publish.extend_history(
            Run.open(spark, data_dir, PINNED_SETTINGS.on(run_date)),
            str(tmp_path / "history"),
        )
        return {row.event_date for row in history_df.collect()}

    old_start = NOON - timedelta(days=22)
    assert run_job("first", date(2018, 11, 11), old_start, NOON) == {
        old_start.date(),
        NOON.date(),
    }
    assert run_job("second", date(2018, 11, 16)) == {old_start.date()}


def test_landed_tables_match_sources_after_reload(spark, sources, tangle_dir, tmp_path):
    landing.land_sources(sources, str(tmp_path))
    counts_df = landing.land_sources(
        sources, str(tmp_path), [date(2018, 10, 27), date(2018, 10, 28)]
    )
    assert_matches_sql(counts_df, "land_source_tables", tangle_dir)
    landed = landing.landed_sources(spark, str(tmp_path))
    for table in landing.DAY_COLUMNS:
        assert_same_rows(
            collect_dicts(landed.table(table)), collect_dicts(sources.table(table))
        )
    pruned = landing.landed_sources(spark, str(tmp_path), PINNED_SETTINGS)
    assert 0 < len(pruned.sessions.inputFiles()) < len(landed.sessions.inputFiles())


def test_validation_quarantines_full_rows_idempotently(spark, sources, tmp_path):
    for _ in range(2):
        validation.validate_sources(sources, str(tmp_path), PINNED_SETTINGS)
    quarantined_df = validation.quarantine_table(
        spark, str(tmp_path), "web_sessions"
    ).read()
    assert_same_rows(
        collect_dicts(
            quarantined_df.filter("rule = 'no_hits'").select(*sources.sessions.columns)
        ),
        [row for row in collect_dicts(sources.sessions) if not row["hits"]],
    )


def test_reloading_export_adds_only_new_files(sources, tangle_dir, tmp_path):
    dump_df = sources.table("session_dump")
    late_sessions.load_dump(dump_df.filter("file_name = 'export-0'"), str(tmp_path))
    assert_matches_sql(
        late_sessions.load_dump(dump_df, str(tmp_path)), "load_session_dump", tangle_dir
    )


def test_session_merge_handles_retries_and_out_of_order_batches(
    sources, tangle_dir, tmp_path
):
    def merge_batch(condition):
        dump_df = sources.table("session_dump").filter(condition)
        return late_sessions.merge_late_sessions(
            sources.sessions, dump_df, str(tmp_path)
        )

    with stop_before_commit(2), pytest.raises(InjectedFailure):
        merge_batch("line_id >= 30")
    merge_batch("line_id >= 30")
    assert_matches_sql(merge_batch("line_id < 40"), "merge_late_sessions", tangle_dir)


def test_overlapping_order_change_batches_match_full_load(
    sources, tangle_dir, tmp_path
):
    changes_df = sources.table("order_changes")
    order_changes.apply_order_changes(
        sources.orders, changes_df.filter("change_id >= 40"), str(tmp_path)
    )
    merged_df = order_changes.apply_order_changes(
        sources.orders, changes_df.filter("change_id < 50"), str(tmp_path)
    )
    assert_same_rows(
        collect_dicts(merged_df), expected_rows("changed_orders", tangle_dir)
    )


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    order_times = {1: NOON, 2: NOON - timedelta(days=3)}
    ledger_dir = str(tmp_path / "ledger")
    data_dir = tmp_path / "in"
    write_tables(
        data_dir,
        shop_orders=[order(order_id) for order_id in order_times],
        purchase_tracks=[
            track(order_id, "a", time) for order_id, time in order_times.items()
        ],
        web_sessions=[
            session("a", time, hit("HOME_L1=1")) for time in order_times.values()
        ],
    )

    def run_refresh():
        sources = Sources.in_folder(spark, str(data_dir))
        changes_df = sources.table("order_changes")
        dump_df = sources.table("session_dump")
        report_df = refresh.refresh_report(
            sources, changes_df, dump_df, ledger_dir, PINNED_SETTINGS
        )
        return (
            report_df.selectExpr("event_date", "tgmv_24", "input_file_name() AS file")
            .orderBy("event_date")
            .collect()
        )

    unaffected_row, affected_row = run_refresh()
    cancellation = order(
        1, ord_status="cancelled", change_id=1, changed_at=NOON, is_deleted=False
    )
    add_file(data_dir, "order_changes", [cancellation])
    with stop_before_commit(2), pytest.raises(InjectedFailure):
        run_refresh()
    refreshed = run_refresh()
    assert (refreshed[0], affected_row.tgmv_24, refreshed[1].tgmv_24) == (
        unaffected_row,
        10,
        0,
    )
    assert run_refresh() == refreshed
    with pytest.raises(ValueError, match="other settings"):
        Ledger(spark, ledger_dir, PINNED_SETTINGS.on(date(2018, 11, 17)))


def test_order_history_inserts_late_changes_chronologically(
    sources, tangle_dir, tmp_path, configure
):
    def apply_batch(condition):
        changes_df = sources.table("order_changes").filter(condition)
        return order_history.extend_order_history(
            sources.orders, changes_df, str(tmp_path)
        )

    apply_batch("day(changed_at) = 18 OR change_id < 20")
    configure({MAX_ROWS_SETTING: "1"})
    with stop_before_commit(), pytest.raises(InjectedFailure):
        apply_batch("day(changed_at) = 17")
    expected = expected_rows("order_state_history", tangle_dir)
    item_exprs = [
        "ord_item.id AS item_id",
        "ord_item.qty AS quantity",
        "ord_item.unit_price",
    ]
    assert_same_rows(
        collect_dicts(
            apply_batch("day(changed_at) = 17")
            .selectExpr("*", *item_exprs)
            .select(*expected[0])
        ),
        expected,
    )
