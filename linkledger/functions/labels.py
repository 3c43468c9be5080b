"""Identify landing clicks and parse the target deal or category from their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.text import to_sql_literals
from linkledger.settings import Settings

# The kinds of target that an order can match: a deal, or a level of the category tree.
TARGET_KINDS = ("DEAL", "L1", "L2", "L3")

_SITE_CODE_LENGTH = 3


def with_target_columns(df: DataFrame) -> DataFrame:
    """Add ``kind``, ``target_text`` and ``target_id``, parsed from ``event_label``.

    Labels are split on the first ``=``. ``HOME_L2=1312`` targets level 2 category 1312, and ``DEAL_ID=MLA1204``
    targets deal 1204 once the site code is stripped. Unparseable values become null instead of raising an error.
    """
    is_category = "event_label RLIKE '(?s)L.='"
    is_deal = "event_label RLIKE '(?s)DEAL.*='"
    key_length = "length(substring_index(event_label, '=', 1))"
    level = f"substr(event_label, greatest({key_length}, 1), 1)"
    prefix_length = (
        f"CASE WHEN {is_category} THEN 0 WHEN {is_deal} THEN {_SITE_CODE_LENGTH} END"
    )
    return df.selectExpr(
        "*",
        f"CASE WHEN {is_category} THEN concat('L', {level}) WHEN {is_deal} THEN 'DEAL' END AS kind",
        f"substr(event_label, {key_length} + 2 + {prefix_length}) AS target_text",
    ).withColumn("target_id", try_parse_integer("target_text"))


def try_parse_integer(text: str) -> Column:
    """Parse digits with an optional sign and surrounding whitespace as a 64-bit integer, or return null."""
    return F.expr(
        rf"IF({text} RLIKE r'\A\s*[+-]?[0-9]+\s*\z', try_cast({text} AS BIGINT), NULL)"
    )


def has_target_kind() -> Column:
    return F.expr(f"kind IN ({to_sql_literals(*TARGET_KINDS)})")


def is_section_click(settings: Settings) -> Column:
    """Return whether a hit is a click on a landing page of the run's shop section."""
    category = to_sql_literals(settings.category_token)
    action = to_sql_literals(settings.action_token)
    return F.expr(
        f"contains(event_category, {category}) AND contains(event_action, {action})"
    )


def is_link_click(settings: Settings) -> Column:
    """Return whether a hit is a section click whose label looks like a deal or category link."""
    has_link_token = " OR ".join(
        f"contains(event_label, {to_sql_literals(token)})"
        for token in settings.label_tokens
    )
    return is_section_click(settings) & F.expr(has_link_token)
