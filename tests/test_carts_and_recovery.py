"""Test abandoned carts and order recovery on small inputs with hand-computed expected results."""

from datetime import timedelta

from linkledger.audits.queries import recover_untracked_orders
from linkledger.insights.queries import abandoned_carts
from linkledger.operators.crowding import MAX_ROWS_SETTING
from tests.compare import assert_matches_sql
from tests.rows import NOON, hit, order, session, track, write_tables

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def test_cart_is_cleared_only_by_later_purchase_and_attributed_only_to_recent_touch(
    spark, tmp_path, configure
):
    configure({MAX_ROWS_SETTING: "3"})
    cart_adds = [
        session(visitor_id, NOON, hit("MLA1", category="CART", action="ADD"))
        for visitor_id in "abc"
    ]
    clicks = [
        session("a", NOON - 169 * HOUR + SECOND, hit("Z_L1=1"), hit("DEAL")),
        session("a", NOON + SECOND, hit("LATER_L1=1")),
        session("b", NOON - 169 * HOUR, hit("DEAL")),
    ]
    purchases = [track(1, "b", NOON - SECOND), track(1, "c")]
    data_dir = write_tables(
        tmp_path, web_sessions=cart_adds + clicks, purchase_tracks=purchases
    )
    carts_df = abandoned_carts(spark, data_dir)
    assert sorted(carts_df.select("visitor_id", "event_label").collect()) == [
        ("a", "DEAL"),
        ("b", None),
    ]
    assert_matches_sql(carts_df, "abandoned_carts", data_dir)


def test_order_is_recovered_only_when_match_is_unambiguous(spark, tmp_path):
    cases = [
        (
            [order(1)],
            [
                track(1, "a", product_quantity=2),
                track(1, "a", NOON + HOUR, transaction_id=None),
            ],
        ),
        ([order(2)], [track(2, "b", transaction_id="(not set)")]),
        ([order(3)], [track(3, visitor_id, product_quantity=2) for visitor_id in "cd"]),
        ([order(4), order(5, item=4)], [track(4, "e", transaction_id=None)]),
        ([order(6)], [track(6, "f", transaction_id="7")]),
        ([order(7)], [track(7, "g"), track(7, "g", product_quantity=2)]),
    ]
    orders, tracks = ([row for rows in table for row in rows] for table in zip(*cases))
    recovered_df = recover_untracked_orders(
        spark, write_tables(tmp_path, shop_orders=orders, purchase_tracks=tracks)
    )
    assert sorted(recovered_df.collect()) == [
        (1, "a", NOON + HOUR, "transaction", 10),
        (2, "b", NOON, "amount", 10),
    ]
