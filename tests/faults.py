"""Fault injection helpers that simulate a crash at a given commit or corrupt files that a job must not read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pytest

from facetframe import StoredTable


@contextmanager
def stopped_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) commit ``number``, counted across all tables."""
    original_commit, calls = StoredTable.commit, []

    def failing_commit(table, staged, **metadata):
        calls.append(table)
        if len(calls) < number:
            return original_commit(table, staged, **metadata)
        if after:
            original_commit(table, staged, **metadata)
        raise RuntimeError("stopped by the test")

    with patch.object(StoredTable, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with zeros so that reads fail. Requires at least one file."""
    backups = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in files)
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)
