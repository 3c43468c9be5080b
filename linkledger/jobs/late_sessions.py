"""Load the JSON export of late-arriving sessions that are missing or truncated in the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import run_concurrently, materialize, scratch_scope
from linkledger.plans.touches import hit_count
from linkledger.sources.day_table import DatePartitionedTable, distinct_days
from linkledger.sources.partitioned_table import Patch
from linkledger.sources.session_dump import parse_session_lines

SESSION_KEY = ["full_visitor_id", "visit_start_time", "session_date"]

_LINE_KEY = ["file_name", "line_id"]


def session_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{root}/sessions", "session_date")


def quarantine_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{root}/quarantine", "quarantined_on")


def get_latest_exports(parsed: DataFrame) -> DataFrame:
    """Return the latest exported version of each session, with its ``line_id``."""
    return keep_first(
        _select_loaded_sessions(parsed).drop("file_name"),
        SESSION_KEY,
        [F.desc("line_id")],
    )


def load_dump(lines: DataFrame, root: str) -> DataFrame:
    """Write each line once, as a typed session or to quarantine, and return a per-line summary of both tables."""
    spark = lines.sparkSession
    sessions = session_table(spark, root)
    quarantine = quarantine_table(spark, root)
    with scratch_scope():
        parsed = parse_and_materialize(lines)
        run_concurrently(
            spark,
            lambda: sessions.append(
                sessions.missing(
                    _select_loaded_sessions(parsed), [*_LINE_KEY, "session_date"]
                )
            ),
            lambda: _quarantine_rejected(parsed, quarantine),
        )
    loaded = sessions.read().select(
        "line_id", F.lit("loaded").alias("status"), *_summary_columns()
    )
    return loaded.unionByName(
        quarantine.read().select("line_id", "status"), allowMissingColumns=True
    )


def merge_late_sessions(sessions: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Upsert exported sessions into a stored copy of ``sessions``, created on the first merge.

    Stored rows retain their ``line_id``, so an out-of-order export cannot overwrite a newer one. Returns
    the merged table without its hits, and with each row's ``origin``: kept, replaced or inserted.
    """
    spark = sessions.sparkSession
    table = session_table(spark, root)

    def initialize_table() -> None:
        if not table.exists:
            table.overwrite(
                sessions.selectExpr(
                    "*", "CAST(NULL AS BIGINT) AS line_id", "'kept' AS origin"
                )
            )

    def parse_and_quarantine() -> DataFrame:
        parsed = parse_and_materialize(lines)
        _quarantine_rejected(parsed, quarantine_table(spark, root))
        return parsed

    with scratch_scope():
        _, parsed = run_concurrently(spark, initialize_table, parse_and_quarantine)
        stored_versions = (
            table.matching(_select_loaded_sessions(parsed).select(*SESSION_KEY))
            .groupBy(*SESSION_KEY)
            .agg(
                F.expr("max(line_id) AS stored_line"),
                F.expr("bool_or(origin != 'inserted') AS in_source"),
            )
        )
        upserts = materialize(
            get_latest_exports(parsed)
            .join(stored_versions, SESSION_KEY, "left")
            .filter("stored_line IS NULL OR line_id > stored_line")
            .selectExpr(
                *sessions.columns,
                "line_id",
                "IF(in_source, 'replaced', 'inserted') AS origin",
            )
        )
        table.merge(
            Patch(upserts.select(*SESSION_KEY), upserts, wide=True),
            distinct_days(upserts, "session_date"),
        )
    return table.read().select(*_summary_columns(), "origin")


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse the lines into a scratch table, since each filter on the lazy plan would otherwise parse them again."""
    # Exports are highly compressed and slow to parse, so partitioning by file size leaves cores idle.
    parsed = parse_session_lines(
        lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)
    )
    return materialize(
        parsed.withColumn("line_text", F.expr("IF(status = 'loaded', NULL, line_text)"))
    )


def _select_loaded_sessions(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'loaded'").select("session.*", *_LINE_KEY)


def _quarantine_rejected(parsed: DataFrame, quarantine: DatePartitionedTable) -> None:
    rejected = (
        parsed.filter("status != 'loaded'")
        .drop("session")
        .withColumn("quarantined_on", F.current_date())
    )
    quarantine.append(quarantine.missing(rejected, _LINE_KEY))


def _summary_columns() -> list:
    return [*SESSION_KEY, "site", "business_unit", hit_count().alias("hit_count")]
