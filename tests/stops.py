"""Fault injection helpers that simulate an application crash at a chosen write."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tracesift.sources.files import HadoopFileSystem


@contextmanager
def stop_before_move(target_pattern: str) -> Iterator[None]:
    """Inject a failure before any rename to a path matching `target_pattern`, and assert that the block raises it."""
    original_move = HadoopFileSystem._move

    def move_or_raise(fs: HadoopFileSystem, source: str, target: str) -> None:
        if re.search(target_pattern, target):
            raise RuntimeError("planned stop")
        original_move(fs, source, target)

    with mock.patch.object(HadoopFileSystem, "_move", move_or_raise), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


def crash_before_commit(table: str, write_name: str = "") -> AbstractContextManager:
    """Inject and expect a failure after a write to `table` is staged on disk but before it is committed."""
    return stop_before_move(f"/{table}/(write=|pending/){write_name}")


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
