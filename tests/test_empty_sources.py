"""Test that queries succeed when all source tables are empty."""

import pytest

from linkledger.named import named_queries
from linkledger.specs import has_sql
from tests.rows import write_tables

# Queries that return rows even when the input is empty.
FIXED_ROW_COUNTS = {"report_rollup": 1, "validate_sources": 11}

# Queries that fit a model, iterate or read back their own output.
QUERY_NAMES = [
    *(name for name in named_queries() if not has_sql(name)),
    *(
        "identity_clusters",
        "report_late_data_refresh",
        "merge_late_sessions",
        *FIXED_ROW_COUNTS,
    ),
    *("stream_sessions", "stream_credit_reversals", "stream_untracked_orders"),
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert len(
        named_queries()[name](spark, write_tables(tmp_path)).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
