"""Tables partitioned by date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from linkledger.sources.partitioned_table import PartitionedTable

Day = date | None


def distinct_days(rows: DataFrame, day_column: str) -> list[Day]:
    """Collect a column's distinct dates to the driver. The result is small regardless of row count."""
    return [day for (day,) in rows.select(day_column).distinct().collect()]


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by a nullable date ``column``."""

    def overwrite_days(
        self, rows: DataFrame, days: Iterable[Day] = (), **properties: Any
    ) -> None:
        """Overwrite the date partitions present in ``rows`` and clear any others listed in ``days``."""
        self._overwrite_partitions(rows, days, properties)
