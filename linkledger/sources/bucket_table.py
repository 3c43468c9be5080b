"""Hash-partitioned tables for state that is read and updated a few keys at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkledger.sources.partitioned_table import PartitionedTable

# Spark config key and default for a new table's bucket count. An update reads one bucket per
# affected key, so choose a count that keeps each bucket at a few hundred megabytes.
BUCKETS_SETTING = "spark.linkledger.stateBuckets"
DEFAULT_NUM_BUCKETS = 16


class BucketedTable(PartitionedTable):
    """A table bucketed by a hash of the ``key`` columns. The bucket count is fixed at table creation."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path, "bucket", cluster_by=key)
        self._buckets = self.properties.get("buckets") or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_NUM_BUCKETS))
        )
        self._new_properties["buckets"] = self._buckets

    def _deciding_columns(self) -> list[str]:
        return self.cluster_by

    def _partition(self) -> Column:
        return F.pmod(F.xxhash64(*self.cluster_by), F.lit(self._buckets)).cast("int")
