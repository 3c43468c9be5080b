"""Persist and validate the settings used to build a job's state, stored alongside that state."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from linkledger.settings import Settings
from linkledger.sources.folders import Folder

_SETTINGS_FILE = "_settings.json"


def load_stored_settings(spark: SparkSession, root: str) -> Settings | None:
    folder = Folder(spark, root)
    return (
        Settings.from_dict(json.loads(folder.read_text(_SETTINGS_FILE)))
        if folder.has(_SETTINGS_FILE)
        else None
    )


def ensure_settings_match(
    spark: SparkSession, root: str, settings: Settings, *, any_run_date: bool = False
) -> None:
    """Store the settings on first use of ``root``, and raise if a later run's settings differ.

    Rows filtered out by the original settings are not reprocessed, so resuming with new ones would silently miss them.
    """
    settings_json = json.dumps(asdict(settings), default=str)
    stored = load_stored_settings(spark, root)
    if stored is None:
        Folder(spark, root).create_text(_SETTINGS_FILE, settings_json)
        return
    requested = asdict(
        Settings.from_dict(json.loads(settings_json)).on(
            stored.run_date if any_run_date else settings.run_date
        )
    )
    mismatches = [
        f"{name} {value}, not {requested[name]}"
        for name, value in asdict(stored).items()
        if value != requested[name]
    ]
    if mismatches:
        raise ValueError(
            f"{root} was built with other settings ({'; '.join(mismatches)}): keep them, or take a new target"
        )
