"""Inject job failures immediately before or after a table commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tallyard import Warehouse
from tallyard.sources.folders import Folder

_ORIGINAL_PUBLISH_TEXT = Folder.publish_text
_FAILURE_MESSAGE = "stopped on purpose"
# Hooks that replace publish_text, keyed by the table's versions directory.
_FAILURE_HOOKS = {}


def publish_unless_trapped(folder: Folder, name: str, text: str) -> None:
    """Route ``Folder.publish_text`` through per-path hooks so concurrent tests stay isolated."""
    _FAILURE_HOOKS.get(folder.path, _ORIGINAL_PUBLISH_TEXT)(folder, name, text)


def fail_before_commit(warehouse: Warehouse, table: str, after: int = 0):
    """Allow ``after`` commits to ``table``, then fail the next once its data files are written."""
    attempts = count()

    def failure_hook(folder: Folder, name: str, text: str) -> None:
        if next(attempts) >= after:
            raise OSError(_FAILURE_MESSAGE)
        _ORIGINAL_PUBLISH_TEXT(folder, name, text)

    return _expect_injected_failure(warehouse, table, failure_hook)


def fail_after_commit(warehouse: Warehouse, table: str):
    """Fail as soon as a commit to ``table`` is visible, before it is acknowledged."""

    def failure_hook(folder: Folder, name: str, text: str) -> None:
        _ORIGINAL_PUBLISH_TEXT(folder, name, text)
        raise OSError(_FAILURE_MESSAGE)

    return _expect_injected_failure(warehouse, table, failure_hook)


@contextmanager
def _expect_injected_failure(warehouse: Warehouse, table: str, trap) -> Iterator[None]:
    versions_dir = f"{warehouse.folder}/{table}/versions"
    _FAILURE_HOOKS[versions_dir] = trap
    try:
        with pytest.raises(Exception, match=_FAILURE_MESSAGE):
            yield
    finally:
        del _FAILURE_HOOKS[versions_dir]
