"""Test streaming queries across multiple micro-batches and mid-batch interruptions."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from linkledger import cli
from linkledger.settings import PINNED_SETTINGS
from linkledger.sources.partitioned_table import PartitionedTable
from linkledger.streaming.wiring import StreamFactory
from tests.compare import expected_rows
from tests.rows import NOON, add_file, hit, order, session, track, write_tables

# Maps each stream to its reference SQL name and source tables.
STREAMS = {
    "touches": ("stream_landing_touches", ["web_sessions"]),
    "tracked_orders": ("stream_tracked_orders", ["purchase_tracks"]),
    "last_touch": ("stream_last_touch", ["web_sessions", "purchase_tracks"]),
    "report": ("stream_attribution_report", ["web_sessions", "purchase_tracks"]),
    "link_hourly": ("stream_link_hourly", ["hit_feed"]),
    "sessions": ("stream_sessions", ["hit_feed"]),
    "reversals": ("stream_credit_reversals", ["order_changes"]),
    "untracked_orders": ("stream_untracked_orders", ["shop_orders", "purchase_tracks"]),
}

PARTITION_COLUMNS = {
    "web_sessions": "session_date",
    "purchase_tracks": "track_date",
    "shop_orders": "ord_created_dt",
    "order_changes": "ord_created_dt",
    "hit_feed": "business_unit",
}


def test_stream_resumes_with_stored_settings_and_rejects_conflicting_settings(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", web_sessions=[session("a", NOON, hit("DEAL"))]
    )
    command = [
        "stream",
        "touches",
        "--source",
        data_dir,
        "--target",
        str(tmp_path / "out"),
    ]
    cli.main([*command, "--run-date", "2018-11-16", "--name", "live_touches"])
    add_file(data_dir, "web_sessions", [session("b", NOON, hit("DEAL"))])
    with pytest.raises(ValueError, match="run_date 2018-11-16, not 2018-11-17"):
        cli.main([*command, "--run-date", "2018-11-17"])
    cli.main(command)
    assert spark.table("live_touches").count() == 2
    for run_date in (PINNED_SETTINGS.run_date, date(2018, 11, 17)):
        StreamFactory(
            spark, data_dir, str(tmp_path / "all_days"), PINNED_SETTINGS.on(run_date)
        ).sessions()


def test_single_session_batch_reads_and_rewrites_few_state_partitions(
    spark, tmp_path, monkeypatch
):
    order_times = {
        order_id: NOON - timedelta(days=order_id % 18) for order_id in range(200)
    }
    data_dir = write_tables(
        tmp_path / "in",
        shop_orders=map(order, order_times),
        purchase_tracks=[
            track(order_id, str(order_id), ts) for order_id, ts in order_times.items()
        ],
        web_sessions=[
            session(str(key), ts - timedelta(hours=1), hit("OLD_L1=1"))
            for key, ts in order_times.items()
        ],
    )
    stream = StreamFactory(
        spark, data_dir, str(tmp_path / "out"), PINNED_SETTINGS
    ).report()
    scanned_folders = set()

    def get_state_folders():
        return {
            folder
            for table in (stream.lines.table, *stream.ledger.tables)
            for folder in table.folders
        }

    def spy_read_folders(table, folders, read_folders=PartitionedTable.read_folders):
        scanned_folders.update(folders)
        return read_folders(table, folders)

    stream.catch_up()
    initial_folders = get_state_folders()
    add_file(data_dir, "web_sessions", [session("0", NOON, hit("NEW_L1=1"))])
    monkeypatch.setattr(PartitionedTable, "read_folders", spy_read_folders)
    stream.start(grace=timedelta(0)).awaitTermination()
    assert (
        len(initial_folders),
        len(scanned_folders),
        len(initial_folders - get_state_folders()),
    ) == (118, 6, 2)
    assert len(list(Path(stream.root).glob("*/_data/*/*=*"))) == len(
        get_state_folders()
    )
    gmv_by_label = stream.read().groupBy("event_label").sum("tgmv_24").collect()
    assert dict(gmv_by_label) == {"OLD_L1=1": 1990, "NEW_L1=1": 10}


def test_reversals_store_state_only_for_credited_orders(
    spark, tangle, tangle_dir, tmp_path
):
    stream = StreamFactory(
        spark, tangle_dir, str(tmp_path), PINNED_SETTINGS
    ).reversals()
    stream.catch_up()
    changed_ids = {change["ord_order_id"] for change in tangle["order_changes"]}
    credited_ids = {
        row["order_id"] for row in expected_rows("single_credit_orders", tangle_dir)
    }
    assert sorted(row.order_id for row in stream.verdicts.read().collect()) == sorted(
        changed_ids & credited_ids
    )


def test_late_hit_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = datetime(2018, 11, 18)

    def ingest_hits(*minute_offsets):
        hit_times = {
            offset: midnight + timedelta(minutes=offset) for offset in minute_offsets
        }
        hits = [
            {
                "hit_id": offset,
                "received_at": midnight,
                "hit_at": ts,
                "full_visitor_id": "a",
            }
            for offset, ts in hit_times.items()
        ]
        add_file(tmp_path / "in", "hit_feed", hits)
        sessions_df = (
            StreamFactory(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), PINNED_SETTINGS
            )
            .sessions()
            .catch_up()
        )
        return sorted(
            (row.end_at - row.start_at, row.hit_count) for row in sessions_df.collect()
        )

    assert ingest_hits(-40, 20) == [(timedelta(0), 1), (timedelta(0), 1)]
    assert ingest_hits(-10, 20) == [(timedelta(hours=1), 3)]
