"""Fault injection helper that simulates a job crashing between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from paywarden.sources.versions import VersionedFolder


@contextmanager
def stopped_before_writing(folder: str) -> Iterator[None]:
    """Fail the first write to a path containing `folder`, and assert that the enclosed job raises the error."""
    original_write = VersionedFolder.write

    def failing_write(self: VersionedFolder, *args, **kwargs) -> str:
        if folder in self.path:
            raise InterruptedError(self.path)
        return original_write(self, *args, **kwargs)

    with patch.object(VersionedFolder, "write", failing_write), pytest.raises(
        InterruptedError
    ):
        yield
