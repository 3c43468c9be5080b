"""Check each query that has a SQL equivalent against its reference SQL."""

import pytest

from linkledger.named import named_queries
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from linkledger.specs import has_sql
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in named_queries().items() if has_sql(name)}

# Streaming queries are checked against their reference SQL in separate tests, over multiple micro-batches.
# The `tangle` fixture has no add-to-cart events, so abandoned carts are checked on the sample tables.
BATCH_QUERIES = [
    name
    for name in QUERIES
    if not name.startswith("stream_") and name != "abandoned_carts"
]

SAMPLE_TABLE_QUERIES = [
    *("flatten_hits", "label_targets", "tracked_orders", "daily_attribution_report"),
    *("abandoned_carts", "bought_together_rules", "recover_untracked_orders"),
]

SKEW_PLAN_QUERIES = [
    *(
        "order_touch_matches",
        "last_touch",
        "cross_device_last_touch",
        "assisted_orders",
    ),
    *(
        "first_touch_attribution",
        "linear_attribution",
        "any_link_last_touch",
        "attribution_model_comparison",
    ),
    *("visitor_journeys", "top_journey_paths"),
]


@pytest.mark.parametrize("name", SKEW_PLAN_QUERIES)
def test_query_matches_sql_with_skewed_visitors(spark, tangle_dir, crowded, name):
    assert_matches_sql(QUERIES[name](spark, tangle_dir), name, tangle_dir)


def test_fixture_has_orders_with_both_skewed_and_non_skewed_visitors(
    spark, tangle_dir, crowded
):
    matches = Run.open(spark, tangle_dir, PINNED_SETTINGS).matches
    assert (
        matches.pairs.select("order_id")
        .intersect(matches.crowded_orders().select("order_id"))
        .count()
    )
