"""Extract touches (deduplicated landing link clicks) from nested web sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import to_site_time
from linkledger.functions.labels import is_link_click, with_target_columns
from linkledger.functions.platforms import platform_columns
from linkledger.plans.scope import day_in_run, traffic_in_run
from linkledger.settings import Settings

# Deduplication key: clicks that match on these columns count as one touch.
TOUCH_KEY = [
    "event_date",
    "session_id",
    "touch_time",
    "site",
    "visitor_id",
    "event_label",
    "platform",
]

# A link is identified by its site and label.
LINK_KEY = ["site", "event_label"]

# Join key for matching touches to purchases.
VISITOR_KEY = ["visitor_id", "site"]


def session_id() -> Column:
    """Build the web tracking session ID for a ``web_sessions`` row."""
    return F.expr("concat(full_visitor_id, CAST(visit_start_time AS STRING))")


def hit_count() -> Column:
    """Count a session's hits using the narrowest nested field, so schema pruning can skip the others."""
    return F.expr("coalesce(array_size(hits.hit_time), 0)")


def filter_run_sessions(sessions: DataFrame, settings: Settings) -> DataFrame:
    return sessions.filter(
        day_in_run("session_date", settings) & traffic_in_run(settings)
    )


def flatten_hits(
    sessions: DataFrame, settings: Settings, *extra_cols: Column | str
) -> DataFrame:
    """Explode sessions into one row per hit, with session fields, site-local time and platform.

    ``extra_cols`` are also selected and may reference the session columns and the ``hit`` struct.
    """
    hits = sessions.withColumn("session_id", session_id()).selectExpr(
        "*", "posexplode(hits) AS (place, hit)"
    )
    return hits.select(
        F.expr("full_visitor_id AS visitor_id"),
        "session_id",
        F.expr("session_date AS event_date"),
        "site",
        "business_unit",
        F.expr("place + 1 AS hit_number"),
        to_site_time("visit_start_time", "hit.hit_time", "site", settings.sites).alias(
            "local_time"
        ),
        "hit.event_info.event_category",
        "hit.event_info.event_action",
        "hit.event_info.event_label",
        *platform_columns("hit.app_info.app_name", "hit.custom_dimensions", settings),
        *extra_cols,
    )


def link_hits(
    sessions: DataFrame, settings: Settings, *extra_cols: Column | str
) -> DataFrame:
    """Return ``flatten_hits`` filtered to the run's landing link clicks."""
    return flatten_hits(
        filter_run_sessions(sessions, settings), settings, *extra_cols
    ).filter(is_link_click(settings))


def link_clicks(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``TOUCH_KEY`` columns of the run's landing link clicks, keeping duplicates. Supports streaming."""
    return hits_to_clicks(link_hits(sessions, settings))


def hits_to_clicks(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``TOUCH_KEY`` columns and ``extra_cols`` from the output of ``link_hits``.

    A click with multiple device values fails the job, since picking one could credit the wrong platform.
    """
    error_message = (
        "concat('a landing click of session ', session_id, ' names several devices')"
    )
    validated_hits = hits.withColumn(
        "platform", F.expr(f"IF(ambiguous, raise_error({error_message}), platform)")
    )
    return validated_hits.withColumnRenamed("local_time", "touch_time").select(
        *TOUCH_KEY, *extra_cols
    )


def landing_touches(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate the run's link clicks and add the target deal or category of each."""
    return with_target_columns(link_clicks(sessions, settings).distinct())


def label_targets(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Count hits per landing page label across all dates and sections, then parse each label once."""
    events = sessions.selectExpr("inline(hits.event_info)")
    clicks = events.filter(F.col("event_category").contains(settings.category_token))
    label_counts = (
        clicks.filter("event_label IS NOT NULL").groupBy("event_label").count()
    )
    return with_target_columns(label_counts).selectExpr(
        "event_label", "kind", "target_text", "target_id", "count AS hit_count"
    )
