"""Clean up superseded table data after a grace period that lets active readers finish.

A job deletes only the directories it wrote itself. Expired directories from earlier runs are reported
instead, for the storage owner to delete.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from linkledger.sources.partitioned_table import (
    PartitionedTable,
    iter_commits,
    write_of,
)

GRACE_PERIOD = timedelta(hours=6)


class ExpirationResult(NamedTuple):
    removed: list[str]
    left_by_earlier_runs: list[str]


def expire_versions(
    table: PartitionedTable,
    grace: timedelta = GRACE_PERIOD,
    now: datetime | None = None,
) -> ExpirationResult:
    """Delete the expired directories written through ``table`` and report the paths of other expired ones.

    The grace period starts when a version is superseded. For files orphaned by an interrupted job, it starts at the
    next commit, since until then they look like an in-progress write. Expiration is safe to interrupt and rerun.
    """
    if grace < timedelta(0):
        raise ValueError("the grace period must not be negative")
    expired = _find_expired_folders(
        table, (now or datetime.now(UTC)).astimezone(UTC) - grace
    )
    if expired:
        PartitionedTable.open(table.spark, table.path).refresh_name()
    result = ExpirationResult([], [])
    for folder in expired:
        if write_of(folder) in table.own_writes:
            table.data.remove(folder)
            table.own_writes.discard(folder)
            result.removed.append(f"{table.data.path}/{folder}")
        else:
            result.left_by_earlier_runs.append(f"{table.data.path}/{folder}")
    return result


def _find_expired_folders(table: PartitionedTable, cutoff: datetime) -> list[str]:
    """Return write or partition directories unreferenced since ``cutoff``, excluding writes that may still commit."""
    referenced = set()
    running_writes = set()
    cutoff_version = 0
    for state in iter_commits(table.spark, table.path):
        referenced.update(state["folders"])
        running_writes.update(state["running_writes"])
        if datetime.fromisoformat(state["committed_at"]) < cutoff:
            cutoff_version = state["version"]
            break
    referenced_writes = set(map(write_of, referenced))
    expired = []
    for write_dir in table.data.find("v*-*"):
        if (
            int(write_dir[1:].partition("-")[0]) < cutoff_version
            and write_dir not in running_writes
        ):
            expired += (
                sorted(set(table.data.find(f"{write_dir}/*=*")) - referenced)
                if write_dir in referenced_writes
                else [write_dir]
            )
    return expired
