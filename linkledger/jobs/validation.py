"""Data quality checks for source defects that silently drop, double-count or block attribution."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.platforms import has_duplicate_dimension
from linkledger.operators.joins import salted_join, split_by_keys
from linkledger.operators.scratch import run_concurrently, materialize, scratch_scope
from linkledger.settings import Settings
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.readers import Sources

# Source rows enriched with lookup columns, and a mapping from rule name to its failure condition.
RowsWithRules = tuple[DataFrame, dict[str, Column]]


def quarantine_table(
    spark: SparkSession, root: str, source: str
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{root}/{source}", "checked_on", cluster_by=["rule"]
    )


def validate_sources(sources: Sources, root: str, settings: Settings) -> DataFrame:
    """Quarantine invalid rows unmodified, once per failed rule, and return the failure count for every rule."""

    def validate_source(source: str) -> DataFrame:
        source_df = sources.table(source)
        table = quarantine_table(sources.spark, root, source)
        with scratch_scope():
            enriched, rules = _CHECKS[source](source_df, sources, settings)
            failed_rules = F.array(
                *(F.when(condition, rule) for rule, condition in rules.items())
            )
            invalid_df = enriched.select(
                F.explode(failed_rules).alias("rule"), *source_df.columns
            ).filter("rule IS NOT NULL")
            table.overwrite_days(
                invalid_df.withColumn("checked_on", F.lit(settings.run_date)),
                [settings.run_date],
            )
        failure_counts = table.read([settings.run_date]).groupBy("rule").count()
        totals = source_df.selectExpr("count(*) AS total_rows").withColumn(
            "rule", F.explode(F.lit(list(rules)))
        )
        return totals.join(failure_counts, "rule", "left").selectExpr(
            f"'{source}' AS source",
            "rule",
            "total_rows",
            "coalesce(count, 0) AS failed_rows",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            sources.spark, *(partial(validate_source, name) for name in _CHECKS)
        ),
    )


def _check_orders(
    orders: DataFrame, sources: Sources, settings: Settings
) -> RowsWithRules:
    known_packs = sources.packs.selectExpr(
        "pck_pack_id AS pack_key", "true AS known_pack"
    ).distinct()
    # Use the order ID as the join key for orders without a pack, to avoid shuffle skew on null keys.
    keyed_orders = orders.withColumn(
        "pack_key", F.coalesce("ord_pack_id", "ord_order_id")
    )
    enriched = salted_join(
        flag_duplicates(keyed_orders, orders, ["ord_order_id"]),
        known_packs,
        ["pack_key"],
        "left",
    )
    return enriched, {
        "odd_site": _is_invalid_site("sit_site_id"),
        "no_value": F.col("ord_tgmv_flg")
        & _any_null("ord_item.qty", "ord_item.unit_price", "cc_usd_ratio"),
        "repeated_id": F.col("repeated"),
        "unknown_pack": F.expr("ord_pack_id IS NOT NULL AND known_pack IS NULL"),
    }


def _check_packs(
    packs: DataFrame, sources: Sources, settings: Settings
) -> RowsWithRules:
    purchases = packs.select("pck_pack_id", "pck_pack_purchase_id").dropna().distinct()
    return flag_duplicates(packs, purchases, ["pck_pack_id"]), {
        "several_purchases": F.col("repeated")
    }


def _check_tracks(
    tracks: DataFrame, sources: Sources, settings: Settings
) -> RowsWithRules:
    return tracks, {
        "odd_site": _is_invalid_site("site"),
        "no_key": _any_null(
            "transaction_id",
            "item_id",
            "product_quantity",
            "full_visitor_id",
            "track_time",
        ),
    }


def _check_sessions(
    sessions: DataFrame, sources: Sources, settings: Settings
) -> RowsWithRules:
    def has_duplicate_device_dimension(hit: Column) -> Column:
        return has_duplicate_dimension(
            hit["custom_dimensions"], settings.device_dimension
        )

    return flag_duplicates(
        sessions, sessions, ["full_visitor_id", "visit_start_time"]
    ), {
        "odd_site": _is_invalid_site("site"),
        "no_hits": F.expr("hits IS NULL OR array_size(hits) = 0"),
        "double_dimension": F.exists("hits", has_duplicate_device_dimension),
        "repeated_session": F.col("repeated"),
    }


_CHECKS: dict[str, Callable[[DataFrame, Sources, Settings], RowsWithRules]] = {
    "web_sessions": _check_sessions,
    "shop_orders": _check_orders,
    "cart_packs": _check_packs,
    "purchase_tracks": _check_tracks,
}


def flag_duplicates(
    df: DataFrame, reference_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Set ``repeated`` on rows whose key occurs more than once in ``reference_df``.

    A Bloom filter on the duplicate keys prefilters the rows, so only candidates go through the exact, salted join.
    """
    duplicate_keys = materialize(
        reference_df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    candidates, unmatched = split_by_keys(df, duplicate_keys)
    flagged = salted_join(
        candidates,
        duplicate_keys.withColumn("repeated", F.lit(True)),
        key_columns,
        "left",
    )
    return unmatched.unionByName(flagged, allowMissingColumns=True)


def _is_invalid_site(site_column: str) -> Column:
    return F.expr(rf"({site_column} RLIKE r'\A[A-Z]{{3}}\z') IS NOT TRUE")


def _any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
