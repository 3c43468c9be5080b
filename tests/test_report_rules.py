"""Test the daily report's business rules on small inputs with hand-calculated expected values."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from linkledger.audits.queries import (
    clock_shift_credits,
    deduplicated_report,
    lookback_losses,
    unplaced_clicks,
)
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from tests.compare import expected_rows, collect_dicts
from tests.rows import NOON, hit, order, session, track, write_tables

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def click(visitor, link, time=NOON - HOUR, *, site="MLA", **hit_kwargs):
    """Build a session with one click on a link to the category shared by all test orders."""
    return session(visitor, time, hit(f"{link}_L1=1", **hit_kwargs), site=site)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    first_morning = datetime(2018, 10, 22, 8)
    cases = [
        (
            [order(1)],
            [track(1, "a")],
            [click("a", "INSIDE", NOON - 25 * HOUR + SECOND)],
        ),
        ([order(2)], [track(2, "b")], [click("b", "OUTSIDE", NOON - 25 * HOUR)]),
        (
            [order(3)],
            [track(3, "c")],
            [
                click("c", "STALE", NOON - 169 * HOUR),
                click("c", "AFTER", NOON + SECOND),
            ],
        ),
        (
            [order(4)],
            [track(4, "d")],
            [click("d", "TIE_A", NOON), click("d", "TIE_B", NOON)],
        ),
        (
            [order(5)],
            [track(5, "e"), track(5, "e", product_revenue=0)],
            [click("e", "TWICE")],
        ),
        ([order(6)] * 2, [track(6, "f")] * 2, [click("f", "COPIES")] * 2),
        (
            [order(7)],
            [track(7, "g")],
            [click("g", "ROBBED"), click("g", "UNPLACED", NOON, devices=())],
        ),
        (
            [order(8, price=None)],
            [track(8, "h")],
            [click("h", "UNPRICED", NOON - 30 * HOUR)],
        ),
        (
            [order(9, price=None)],
            [track(9, "i")],
            [click("i", "PARTLY"), click("j", "PARTLY")],
        ),
        ([order(10)], [track(10, "k", product_quantity=2)], [click("k", "MISCOUNTED")]),
        (
            [order(11)],
            [track(11, "l"), track(11, "m", NOON + HOUR)],
            [click("l", "RELOADED")],
        ),
        (
            [order(12, deals=[5]), order(12, deals=[6])],
            [track(12, "n")],
            [click("n", "REDEALT")],
        ),
        ([order(15, ord_pack_id=1)], [track(15, "q")], [click("q", "REPACKED")]),
        (
            [order(13, day=first_morning.date())],
            [track(13, "o", first_morning)],
            [click("o", "EARLY", first_morning - 12 * HOUR)],
        ),
        (
            [order(14, site="MLB")],
            [track(14, "p", datetime(2018, 11, 4, 13), site="MLB")],
            [click("p", "SHIFTED", datetime(2018, 11, 3, 12), site="MLB")],
        ),
    ]
    orders, tracks, sessions = (
        [row for rows in table for row in rows] for table in zip(*cases)
    )
    pack = {"pck_pack_id": 1, "pck_pack_date_created_dttm": NOON}
    packs = [pack | {"pck_pack_purchase_id": purchase_id} for purchase_id in (15, None)]
    input_dir = tmp_path_factory.mktemp("rules")
    return write_tables(
        input_dir,
        shop_orders=orders,
        cart_packs=packs,
        purchase_tracks=tracks,
        web_sessions=sessions,
    )


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return collect_by_link(Run.open(spark, data_dir, PINNED_SETTINGS).report)


def collect_by_link(report_df):
    return {row.event_label.removesuffix("_L1=1"): row for row in report_df.collect()}


def values(row):
    return [row[f"tgmv_{hours}"] for hours in PINNED_SETTINGS.windows]


def test_hours_are_rounded_down_and_windows_are_nested(report):
    assert values(report["INSIDE"]) == [10, 10, 10, 10]
    assert values(report["OUTSIDE"]) == [0, 10, 10, 10]


def test_expired_and_post_purchase_touches_are_reported_without_credit(report):
    for link in ("STALE", "AFTER"):
        assert (report[link].total_events, values(report[link])) == (1, [0, 0, 0, 0])


def test_tied_touches_each_receive_full_credit(report):
    assert report["TIE_A"].tgmv_24 == report["TIE_B"].tgmv_24 == 10


def test_tied_tracking_rows_double_the_value_but_not_the_counts(report):
    assert (report["TWICE"].tgmv_24, report["TWICE"].total_transactions_24) == (20, 1)


def test_exact_duplicates_and_lines_differing_only_in_deals_count_once(report):
    assert (
        report["COPIES"].total_events,
        report["COPIES"].tgmv_24,
        report["REDEALT"].tgmv_24,
    ) == (1, 10, 10)


def test_pack_rows_resolving_to_same_transaction_count_once(report):
    assert report["REPACKED"].tgmv_24 == 10


def test_null_platform_touch_wins_attribution_but_reports_zero_value(report):
    assert report["UNPLACED"].platform is None
    assert report["UNPLACED"].tgmv_168 == report["ROBBED"].tgmv_168 == 0


def test_value_is_null_only_when_every_row_is_an_unpriced_credit(report):
    assert values(report["UNPRICED"]) == [0, None, None, None]
    assert (report["PARTLY"].total_transactions_24, values(report["PARTLY"])) == (
        1,
        [0, 0, 0, 0],
    )


def test_attribution_requires_matching_quantity_and_uses_latest_visitor(report):
    assert report["MISCOUNTED"].tgmv_168 == report["RELOADED"].tgmv_168 == 0


def test_deduplicated_report_credits_each_order_once(spark, data_dir):
    rows = collect_by_link(deduplicated_report(spark, data_dir))
    assert [rows[link].tgmv_24 for link in ("TIE_A", "TIE_B", "TWICE", "INSIDE")] == [
        10,
        0,
        10,
        10,
    ]


def test_lookback_losses_include_order_touched_before_start_date(
    spark, data_dir, report
):
    assert "EARLY" not in report
    losses_df = lookback_losses(spark, data_dir).filter("lost_orders > 0")
    assert losses_df.collect() == [("MLA", date(2018, 10, 22), 1, 1, 10)]


def test_dst_audit_reports_order_moved_to_wider_window(spark, data_dir, report):
    assert values(report["SHIFTED"]) == [0, 10, 10, 10]
    audit_df = clock_shift_credits(spark, data_dir).drop(
        "site", "touch_time", "track_time"
    )
    assert collect_dicts(audit_df) == [
        {
            "order_id": 14,
            "hours": 25,
            "real_hours": 24,
            "reported_window": 48,
            "real_window": 24,
            "ambiguous": False,
        }
    ]


def test_dst_audit_matches_zoneinfo(spark, tangle, tangle_dir):
    instants, expected = {}, set()
    for visit in tangle["web_sessions"]:
        for millis in {event["hit_time"] for event in visit["hits"] or [] if event} - {
            None
        }:
            instant = datetime.fromtimestamp(
                visit["visit_start_time"], UTC
            ) + timedelta(milliseconds=millis)
            instants.setdefault(
                f"{visit['full_visitor_id']}{visit['visit_start_time']}", set()
            ).add(instant)
    for row in expected_rows("last_touch", tangle_dir):
        zone = ZoneInfo(PINNED_SETTINGS.sites[row["site"]])
        local_to_utc = {
            ts.astimezone(zone).replace(tzinfo=None): ts
            for ts in instants[row["session_id"]]
        }
        for fold in (0, 1):
            purchase_time = (
                row["track_time"].replace(tzinfo=zone, fold=fold).astimezone(UTC)
            )
            real_hours = (purchase_time - local_to_utc[row["touch_time"]]) // HOUR
            if (
                purchase_time.astimezone(zone).fold == fold
                and 0 <= real_hours != row["hours"]
            ):
                expected.add((row["order_id"], row["hours"], real_hours))
    audit_df = clock_shift_credits(spark, tangle_dir).select(
        "order_id", "hours", "real_hours"
    )
    assert expected and set(audit_df.collect()) == expected


def test_dst_overlap_resolves_touch_time_from_session_and_flags_purchase_as_ambiguous(
    spark, tmp_path
):
    overlap = datetime(2018, 10, 28, 1, 30)
    next_night = datetime(2018, 10, 29, 2)
    cases = {
        1: (overlap.replace(fold=1), next_night),
        2: (overlap, next_night),
        3: (overlap - 24 * HOUR, overlap),
    }
    cases[4] = (overlap.replace(fold=1), overlap + SECOND)
    input_dir = write_tables(
        tmp_path,
        shop_orders=[order(i, site="MLM") for i in cases],
        purchase_tracks=[
            track(i, str(i), purchase_time, site="MLM")
            for i, (_, purchase_time) in cases.items()
        ],
        web_sessions=[
            click(str(i), "HOME", touch_time, site="MLM")
            for i, (touch_time, _) in cases.items()
        ],
    )
    audit_df = clock_shift_credits(spark, input_dir).select(
        "order_id", "hours", "real_hours", "ambiguous"
    )
    assert sorted(audit_df.collect()) == [(2, 24, 25, False), (3, 24, 25, True)]


def test_lookback_losses_exclude_order_credited_to_another_touch(spark, tmp_path):
    midnight = datetime(2018, 10, 22)
    minute = timedelta(minutes=1)
    input_dir = write_tables(
        tmp_path,
        shop_orders=[order(1, day=midnight.date())],
        purchase_tracks=[track(1, "a", midnight + HOUR)],
        web_sessions=[
            session("a", midnight - 10 * minute, hit("A_L1=1", 1_800_000)),
            click("a", "B", midnight + 10 * minute),
        ],
    )
    assert lookback_losses(spark, input_dir).collect() == [
        ("MLA", midnight.date(), 1, 0, 0)
    ]


def test_unmapped_platform_touch_and_its_attributed_order_count_once(spark, tmp_path):
    dup_session = session("a", NOON, *[hit("HOME_L1=1", devices=["watch"])] * 2)
    tables = {
        "shop_orders": [order(1)],
        "purchase_tracks": [track(1, "a")],
        "web_sessions": [dup_session] * 2,
    }
    input_dir = write_tables(tmp_path, **tables)
    assert unplaced_clicks(spark, input_dir).collect() == [
        ("MLA", None, "watch", 1, 1, 1, 10)
    ]


def test_run_fails_only_on_retained_click_with_ambiguous_device(spark, tmp_path):
    multi_device = {"devices": ("mobile", "tablet")}
    valid_hits = [
        hit("HOME_L1=1", action="MODA", **multi_device),
        hit("HOME_L1=1", app="Shop iOS", **multi_device),
    ]

    def build_report(name, *hits):
        input_dir = write_tables(
            tmp_path / name, web_sessions=[session("a", NOON, *hits)]
        )
        return Run.open(spark, input_dir, PINNED_SETTINGS).report

    assert build_report("harmless", *valid_hits).count() == 1
    with pytest.raises(Exception, match="names several devices"):
        build_report("ambiguous", hit("HOME_L1=1", **multi_device))
