"""Base class and helpers for streaming jobs: checkpointing, triggers and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkledger.operators.scratch import scratch_scope
from linkledger.settings import Settings
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.partitioned_table import PartitionedTable
from linkledger.sources.retention import GRACE_PERIOD, expire_versions
from linkledger.sources.stored_settings import ensure_settings_match


class StreamingJob(ABC):
    """Consumes a stream and maintains tables under ``root``, where it also stores its checkpoint and settings.

    A new job with the same ``root`` resumes from the checkpoint and must use the same settings.

    Attributes:
        result: the output table.
        state: the other tables that micro-batches update.
        covers_one_run: false if the job processes all dates and can therefore resume with any run date.
    """

    result: PartitionedTable
    state: Sequence[PartitionedTable] = ()
    covers_one_run = True

    def __init__(self, stream: DataFrame, root: str, settings: Settings) -> None:
        ensure_settings_match(
            stream.sparkSession, root, settings, any_run_date=not self.covers_one_run
        )
        self.spark = stream.sparkSession
        self.stream = stream
        self.root = root
        self.settings = settings

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, because Spark replays interrupted batches."""

    def read(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.result.read()

    def start(
        self,
        trigger_interval: str | None = None,
        *,
        name: str | None = None,
        grace: timedelta = GRACE_PERIOD,
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, such as ``5 minutes``, process available data and stop.

        Args:
            name: a catalog name for the result table.
            grace: how long to retain superseded files written by this job, so active readers can finish.
        """
        self.result.keep_name(name)
        earliest_expiry = datetime.now(UTC) + grace

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, batch_id)
            if datetime.now(UTC) > earliest_expiry:
                for table in (self.result, *self.state):
                    expire_versions(table, grace)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StaticLookup:
    """The static side of a stream-static join. The first batch buckets it, so later ones read only the buckets needed."""

    table: BucketedTable
    compute: Callable[[], DataFrame]

    def fill(self) -> None:
        if not self.table.exists:
            self.table.overwrite(self.compute())

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` map to."""
        return self.table.read(self.table.partitions_of(keys))


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union two streams, each in its own struct column, so that one checkpoint covers both."""
    first, second = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def side(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a micro-batch of ``union_streams`` output."""
    return batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
