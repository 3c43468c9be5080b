"""Session-level activity features shared by several models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.plans.touches import hit_count, session_id
from linkledger.settings import Settings

SESSION_KEY = ["full_visitor_id", "visit_start_time"]

# Maps each hit count feature to the event category it counts.
EVENT_COUNTS = {
    "searches": "SEARCH",
    "product_views": "PRODUCT",
    "cart_events": "CART",
    "checkouts": "CHECKOUT",
}


def session_activity(
    sessions: DataFrame, tracks: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per session with hit counts by type, timing features and a tracked purchase flag.

    Sessions exported more than once are deduplicated by taking the maximum of each feature and the earliest date.
    """
    categories = F.col("hits.event_info.event_category")
    hit_times = F.array_compact("hits.hit_time").cast("array<double>")
    pauses = F.array_compact(
        F.zip_with(
            F.array_prepend(hit_times, F.lit(None)),
            hit_times,
            lambda a, b: (b - a) / 1000,
        )
    )
    features = {
        "hit_count": hit_count(),
        **{
            name: F.array_size(categories)
            - F.array_size(F.array_remove(categories, category))
            for name, category in EVENT_COUNTS.items()
        },
        "landing_clicks": F.array_size(
            F.filter(
                categories, lambda category: category.contains(settings.category_token)
            )
        ),
        "in_app": F.array_max("hits.app_info.app_name").isNotNull().cast("int"),
        "seconds": (
            F.array_max("hits.hit_time").cast("double") - F.array_min("hits.hit_time")
        )
        / 1000,
        "pauses": F.greatest(F.array_size(hit_times) - 1, F.lit(0)),
        "squared_pauses": F.aggregate(
            pauses, F.lit(0.0), lambda acc, pause: acc + pause * pause
        ),
    }
    activity = (
        sessions.withColumns(features)
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr("min(session_date) AS session_date"),
            *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in features),
        )
    )
    purchases = tracks.selectExpr("session_id", "true AS purchased").dropna().distinct()
    labelled = activity.withColumn("session_id", session_id()).join(
        purchases, "session_id", "left"
    )
    return labelled.drop("session_id").fillna(False, ["purchased"])
