"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linkledger.sources.folders import Folder

_active_scopes: ContextVar[tuple[ScratchScope, ...]] = ContextVar(
    "scratch_owners", default=()
)


class ScratchScope:
    """Tracks related scratch tables so that they can be cleaned up together."""

    def __init__(self) -> None:
        self.folders: list[Folder] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track the tables that ``materialize`` creates within this context."""
        token = _active_scopes.set((*_active_scopes.get(), self))
        try:
            yield
        finally:
            _active_scopes.reset(token)

    def release(self) -> None:
        """Delete all tracked tables."""
        while self.folders:
            folder = self.folders.pop()
            folder.filesystem.delete(folder.location, True)
            folder.filesystem.cancelDeleteOnExit(folder.location)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/linkledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it can be reused without recomputation.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the planner accurate
    size statistics. It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    rows.write.mode("errorifexists").parquet(folder.path)
    folder.filesystem.deleteOnExit(folder.location)
    for scope in _active_scopes.get():
        scope.folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created within this context."""
    scope = ScratchScope()
    try:
        with scope.collecting():
            yield
    finally:
        scope.release()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
