"""Fault injection helpers that fail a job just before or after a commit."""

import itertools
from contextlib import contextmanager
from unittest.mock import patch

from linkledger.sources.folders import Folder


class InjectedFailure(Exception):
    def __init__(self):
        super().__init__("stopped on purpose")


@contextmanager
def stop_before_commit(number=1):
    """Fail every commit from attempt ``number`` onward, leaving data files written but uncommitted."""
    original_create_text = Folder.create_text
    attempts = itertools.count(1)

    def commit_or_fail(*args):
        if next(attempts) >= number:
            raise InjectedFailure
        original_create_text(*args)

    with patch.object(Folder, "create_text", commit_or_fail):
        yield


@contextmanager
def stop_after_commit():
    """Fail the job after it commits to one table and before it commits to the next."""
    original_create_text = Folder.create_text

    def commit_then_fail(*args):
        original_create_text(*args)
        raise InjectedFailure

    with patch.object(Folder, "create_text", commit_then_fail):
        yield
