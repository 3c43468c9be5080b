"""Clean order lines and join them to web tracking to get each purchase's visitor and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.money import cents, total
from linkledger.functions.text import normalize_code
from linkledger.operators.copies import count_duplicates, expand_duplicates
from linkledger.operators.joins import skew_join
from linkledger.operators.ranking import keep_latest
from linkledger.plans.scope import day_in_run, time_in_run, traffic_in_run
from linkledger.settings import Settings

# Join key that matches an order line to the tracking rows for the same purchase.
TRACK_KEY = ["site", "transaction_id", "item_key", "quantity"]

CATEGORY_LEVELS = ("l1", "l2", "l3")

TRACKED_COLUMNS = [
    *(
        "order_id",
        "order_date",
        "site",
        "pack_id",
        "transaction_id",
        "item_key",
        "quantity",
    ),
    *("unit_price", "tgmv_flag", "usd_ratio", "buyer_id"),
    *(f"{level}_{field}" for level in CATEGORY_LEVELS for field in ("id", "name")),
    *("deals", "value_usd"),
    *(
        "track_date",
        "visitor_id",
        "track_session_id",
        "track_time",
        "checkout_type",
        "revenue",
    ),
]


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Flatten the nested order line columns and add the merchandise value in US dollars."""
    category_cols = [
        F.expr(f"ord_category.{field}_{level} AS {level}_{field}")
        for level in CATEGORY_LEVELS
        for field in ("id", "name")
    ]
    return orders.select(
        F.expr("ord_order_id AS order_id"),
        F.expr("ord_created_dt AS order_date"),
        normalize_code("sit_site_id").alias("site"),
        F.expr("ord_pack_id AS pack_id"),
        F.expr("ord_item.id AS item_id"),
        F.expr("ord_item.qty AS quantity"),
        "ord_item.unit_price",
        F.expr("ord_tgmv_flg AS tgmv_flag"),
        F.expr("cc_usd_ratio AS usd_ratio"),
        F.expr("ord_buyer.id AS buyer_id"),
        *category_cols,
        "ord_item.deals",
    ).withColumn(
        "value_usd", cents("IF(tgmv_flag, quantity * unit_price * usd_ratio, 0)")
    )


def clean_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the run's order lines, excluding those with a cancelled or null status. Duplicates are kept."""
    active_orders = orders.filter(day_in_run("ord_created_dt", settings)).filter(
        "ord_status != 'cancelled'"
    )
    if settings.supermarket_only:
        active_orders = active_orders.filter("ord_item.supermarket_flg")
    return flatten_orders(active_orders).filter(F.col("site").isin(*settings.sites))


def order_values(lines: DataFrame) -> DataFrame:
    """Deduplicate the lines and aggregate them to one row per order with its total value."""
    return (
        lines.distinct()
        .groupBy("order_id")
        .agg(
            F.expr("min(site) AS site"),
            F.expr("min(order_date) AS order_date"),
            F.expr("min(buyer_id) AS buyer_id"),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(value_usd IS NULL) AS unpriced_lines"),
            total("value_usd").alias("value_usd"),
        )
    )


def clean_packs(packs: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct ``(pack_id, purchase_id)`` pairs for cart packs created in the run window."""
    return (
        packs.filter(time_in_run("pck_pack_date_created_dttm", settings))
        .selectExpr("pck_pack_id AS pack_id", "pck_pack_purchase_id AS purchase_id")
        .distinct()
    )


def pack_purchases(lines: DataFrame, packs: DataFrame) -> DataFrame:
    """Filter the cleaned packs to those referenced by an order line."""
    return skew_join(
        packs, lines.select("pack_id").distinct(), ["pack_id"], "left_semi"
    )


def order_transactions(lines: DataFrame, packs: DataFrame) -> DataFrame:
    """Add the web tracking join keys: ``item_key`` and ``transaction_id`` (the purchase ID, or else the order ID)."""
    # Most lines have no pack. Shuffle those by order ID to avoid skew on the null key.
    join_condition = F.expr(
        "coalesce(pack_id, order_id) = paid_pack_id AND pack_id IS NOT NULL"
    )
    return lines.join(
        packs.withColumnRenamed("pack_id", "paid_pack_id"), join_condition, "left"
    ).selectExpr(
        *lines.columns,
        "CAST(coalesce(purchase_id, order_id) AS STRING) AS transaction_id",
        "concat(site, CAST(item_id AS STRING)) AS item_key",
    )


def bookings(lines: DataFrame, packs: DataFrame) -> DataFrame:
    """Return the order ID, date and ``TRACK_KEY`` of each distinct line, for matching against web tracking."""
    distinct_lines = lines.select(
        "order_id", "order_date", "site", "pack_id", "item_id", "quantity"
    ).distinct()
    return order_transactions(distinct_lines, packs).select(
        "order_id", "order_date", *TRACK_KEY
    )


def clean_tracks(tracks: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct purchase confirmations recorded by web tracking in the run window."""
    return (
        tracks.filter(day_in_run("track_date", settings) & traffic_in_run(settings))
        .withColumn("item_key", normalize_code("item_id"))
        .selectExpr(
            "track_date",
            "site",
            "full_visitor_id AS visitor_id",
            "session_id AS track_session_id",
            "track_time",
            "transaction_id",
            "checkout_type",
            "product_quantity AS quantity",
            "product_revenue AS revenue_micros",
            "item_key",
        )
        .distinct()
    )


def tracked_lines(lines: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join the ``order_transactions`` of distinct lines to each order's latest tracking rows, keeping ties."""
    return _with_revenue(_join_latest_tracks(lines, tracks))


def repeated_transactions(lines: DataFrame, packs: DataFrame) -> DataFrame:
    """Apply ``order_transactions`` to lines that may contain duplicates, preserving the duplicates."""
    return expand_duplicates(
        order_transactions(count_duplicates(lines), packs), "order_id"
    )


def tracked_orders(lines: DataFrame, packs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join order lines to tracking rows like ``tracked_lines``, but accept and preserve duplicate lines."""
    joined = _join_latest_tracks(
        order_transactions(count_duplicates(lines), packs), tracks
    )
    return _with_revenue(expand_duplicates(joined, "order_id"))


def _join_latest_tracks(lines: DataFrame, tracks: DataFrame) -> DataFrame:
    # Deduplicate confirmation page reloads first to avoid join fan-out.
    latest_tracks = keep_latest(tracks, TRACK_KEY, "track_time")
    return keep_latest(
        skew_join(lines, latest_tracks, TRACK_KEY), ["order_id"], "track_time"
    )


def _with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", cents("revenue_micros * 0.000001")).selectExpr(
        *TRACKED_COLUMNS
    )
