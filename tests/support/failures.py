"""Fault injection for simulating a job failure just before a write is committed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyloom.sources.stored import SUCCESS_MARKER, VersionedDirectory


@contextmanager
def stopped_while_writing(table_name: str) -> Iterator[None]:
    """Fail writes to the table, leaving all data files but no success marker, and expect the block to raise."""
    original_commit = VersionedDirectory._commit

    def failing_commit(
        self: VersionedDirectory, kind: str, batch: str | None, write: Callable
    ) -> str:
        def write_and_fail(directory) -> None:
            write(directory)
            Path(directory.path.removeprefix("file:"), SUCCESS_MARKER).unlink(
                missing_ok=True
            )
            raise OSError("stopped on purpose")

        return original_commit(
            self,
            kind,
            batch,
            write_and_fail if self.path.endswith(f"/{table_name}") else write,
        )

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(VersionedDirectory, "_commit", failing_commit)
        yield
