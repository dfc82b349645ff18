"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager
from fnmatch import fnmatch
from itertools import count
from unittest.mock import patch

import pytest

from boreline.sources.files import Location


@contextmanager
def fail_before_publish(pattern, after=0):
    """Inject a failure between writing and publishing files, and assert that the block raises it.

    Only paths under ``pattern`` are affected, and the first ``after`` matching publishes succeed.
    """
    original_publish = Location.publish_as
    match_counter = count()

    def publish_or_fail(staged, target):
        if fnmatch(target.path, f"{pattern}/*") and next(match_counter) >= after:
            raise OSError("stopped for the test")
        original_publish(staged, target)

    with patch.object(Location, "publish_as", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
