"""Link performance metrics: rollups, rankings, reach and the post-click conversion funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.money import coalesce_zero, total
from linkledger.functions.numbers import safe_divide
from linkledger.operators.joins import skew_join, split_by_keys
from linkledger.operators.scratch import materialize
from linkledger.plans.report import REPORT_KEY, attribution_report
from linkledger.plans.touches import LINK_KEY, flatten_hits, session_id
from linkledger.settings import Settings

# Grouping columns for each rollup level.
ROLLUP_LEVELS = {
    "day": ("site", "platform", "event_date"),
    "platform": ("site", "platform"),
    "link": ("site", "event_label"),
    "site": ("site",),
    "total": (),
}

# Pre-purchase funnel steps, in order, mapped to their event categories.
FUNNEL_STEPS = {"viewed": "PRODUCT", "carted": "CART", "checked_out": "CHECKOUT"}


def report_rollup(
    touches: DataFrame, credits: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute the report's subtotals and grand total, with correct distinct counts at every level."""
    grouping_exprs = {}
    for column in REPORT_KEY:
        levels = ", ".join(
            f"'{level}'" for level, key in ROLLUP_LEVELS.items() if column in key
        )
        grouping_exprs[column] = F.expr(f"IF(level IN ({levels}), {column}, NULL)")

    def explode_levels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.lit(list(ROLLUP_LEVELS)))
        ).withColumns(grouping_exprs)

    # The placeholder affects no metrics but guarantees a grand total row when there are no touches.
    placeholder = touches.sparkSession.sql("SELECT 'total' AS level")
    return attribution_report(
        explode_levels(touches).unionByName(placeholder, allowMissingColumns=True),
        explode_levels(credits.withColumn("value_usd", coalesce_zero("value_usd"))),
        windows,
        ["level", *REPORT_KEY],
    )


def top_links(
    touches: DataFrame, credits: DataFrame, horizon: int, limit: int = 10
) -> DataFrame:
    """Return each site's top links by credited value within the horizon. Ties share a rank.

    ``sessions`` is summed over the link's report rows and is computed only for the top-ranked links.
    """
    link_totals = credits.groupBy(*LINK_KEY).agg(
        total("value_usd", f"hours <= {horizon:d}").alias("tgmv")
    )
    links = materialize(link_totals.filter("tgmv > 0"))
    site_totals = links.groupBy("site").agg(F.expr("sum(tgmv) AS site_tgmv"))
    ranked = links.withColumn(
        "link_rank", F.rank().over(Window.partitionBy("site").orderBy(F.desc("tgmv")))
    )
    return (
        touches.join(ranked.filter(f"link_rank <= {limit:d}"), LINK_KEY)
        .select(*REPORT_KEY, "session_id", "link_rank", "tgmv")
        .distinct()
        .groupBy(*LINK_KEY, "link_rank", "tgmv")
        .agg(F.expr("count(*) AS sessions"))
        .join(site_totals, "site")
        .select(
            *(*LINK_KEY, "link_rank", "sessions", "tgmv"),
            safe_divide("tgmv", "site_tgmv").alias("site_share"),
            safe_divide("tgmv", "sessions").alias("value_per_session"),
        )
    )


def rolling_link_reach(touches: DataFrame, settings: Settings) -> DataFrame:
    """Count each link's exact distinct visitors per day, over the trailing week, and since the run's first day.

    A visit counts towards the seven-day window only once the visitor's previous visit has dropped out of it.
    This makes the distinct counts additive, so visits can be aggregated before being exploded over seven days.
    """
    visits = touches.select(*LINK_KEY, "visitor_id", "event_date").distinct()
    previous_date = F.lag("event_date").over(
        Window.partitionBy(*LINK_KEY, "visitor_id").orderBy("event_date")
    )
    visit_gaps = visits.withColumn("absence", F.datediff("event_date", previous_date))
    visit_counts = visit_gaps.groupBy(*LINK_KEY, "event_date", "absence").count()
    daily_reach = (
        visit_counts.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .withColumn("event_date", F.expr("event_date + age"))
        .filter(F.col("event_date") <= settings.last_day)
        .groupBy(*LINK_KEY, "event_date")
        .agg(
            F.expr("sum(IF(age = 0, count, 0)) AS day_visitors"),
            F.expr("sum(IF(absence + age < 7, 0, count)) AS week_visitors"),
            F.expr("sum(IF(age = 0 AND absence IS NULL, count, 0)) AS newcomers"),
        )
    )
    cumulative_window = Window.partitionBy(*LINK_KEY).orderBy("event_date")
    return daily_reach.withColumn(
        "total_visitors", F.sum("newcomers").over(cumulative_window)
    ).drop("newcomers")


def landing_funnel(
    touches: DataFrame, sessions: DataFrame, tracks: DataFrame, settings: Settings
) -> DataFrame:
    """Count each link's sessions that reached product view, cart, checkout and purchase, in that order.

    The funnel is evaluated in reverse, once per session instead of once per link. This gives a cutoff for each
    outcome: the latest time from which the session still reached it. A link's session counts towards an outcome
    if its first touch precedes the cutoff. ``touches`` is scanned multiple times.
    """
    session_key = ["site", "session_id"]
    steps = materialize(funnel_steps(touches, sessions, settings))
    cutoffs = (
        tracks.withColumnRenamed("track_session_id", "session_id")
        .groupBy(*session_key)
        .agg(F.expr("max(track_time) + INTERVAL 1 MICROSECOND AS purchased"))
    )
    outcomes = ["purchased"]
    for outcome, category in reversed(FUNNEL_STEPS.items()):
        cutoff_exprs = [
            f"max(local_time) FILTER (WHERE local_time < {later}) AS {later}"
            for later in outcomes
        ]
        cutoffs = (
            skew_join(
                steps.filter(F.col("event_category") == category),
                cutoffs,
                session_key,
                "left",
            )
            .groupBy(*session_key)
            .agg(F.expr(f"max(local_time) AS {outcome}"), *map(F.expr, cutoff_exprs))
        )
        outcomes.insert(0, outcome)
    first_touches = touches.groupBy(*session_key, "event_label").agg(
        F.expr("min(touch_time) AS started")
    )
    return (
        skew_join(
            first_touches.filter("started IS NOT NULL"), cutoffs, session_key, "left"
        )
        .groupBy(*LINK_KEY)
        .agg(
            F.expr("count(*) AS sessions"),
            *(F.expr(f"count_if(started < {name}) AS {name}") for name in outcomes),
        )
    )


def funnel_steps(
    touches: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return product, cart and checkout hits for sessions with a touch, plus a few Bloom filter false positives.

    A session's rows can have any date, so the scan is pruned by site and start time instead. Start times with
    a different number of digits can concatenate to the same session id, so they are never pruned.
    """
    start_expr = "CAST(substr(session_id, length(visitor_id) + 1) AS BIGINT)"
    min_start, max_start = touches.selectExpr(
        f"coalesce(min({start_expr}), 0)", f"coalesce(max({start_expr}), 0)"
    ).first()
    fewer_digits_bound = 10 ** (len(str(max_start)) - 1)
    more_digits_bound = min(10 ** len(str(max(min_start, 0))), 2**63 - 1)
    start_time = F.col("visit_start_time")
    is_candidate = (
        start_time.between(min_start, max_start)
        | (start_time < fewer_digits_bound)
        | (start_time >= more_digits_bound)
    )
    candidates = sessions.filter(
        F.col("site").isin(*settings.sites) & is_candidate
    ).withColumn("session_id", session_id())
    hits = flatten_hits(
        split_by_keys(candidates, touches.select("site", "session_id"))[0], settings
    )
    steps = hits.filter(F.col("event_category").isin(*FUNNEL_STEPS.values())).filter(
        "local_time IS NOT NULL"
    )
    return steps.select("site", "session_id", "event_category", "local_time")
