"""Fault injection that interrupts a job after it writes its data but before it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from clickloom.sources.versions import Version, VersionedFolder


@contextmanager
def stopped_before_commit(in_folder: str = "") -> Iterator[None]:
    """Fail commits to paths containing ``in_folder`` and assert the block raises that error."""
    original_commit = VersionedFolder.commit

    def failing_commit(
        folder: VersionedFolder, version: Version, **manifest
    ) -> Version:
        if in_folder in version.path:
            raise InterruptedError("stopped by the test")
        return original_commit(folder, version, **manifest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
