"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallymill.runtime import filesystem

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_publishing(path_part: str, after: int = 0) -> Iterator[None]:
    """Fail a publish to a path containing ``path_part`` and expect the block to raise.

    The first ``after`` matching publishes are allowed to succeed.
    """
    original_publish = filesystem.publish
    published_paths = []

    def publish_or_fail(spark, staging_path, destination):
        if path_part in destination:
            if len(published_paths) == after:
                raise OSError(INJECTED_FAILURE_MESSAGE)
            published_paths.append(destination)
        original_publish(spark, staging_path, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(filesystem, "publish", publish_or_fail)
        yield
