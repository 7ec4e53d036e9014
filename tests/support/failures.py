"""Fault injection for failing a job at a specific commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from spokeflow.sources.locations import Location


@contextmanager
def stopped_at_commit(number, after=False):
    """Inject a failure just before (or ``after``) table commit ``number`` and assert that the block raises it."""
    original_move = Location.move_to
    commit_counter = count(1)

    def failing_move(source, target):
        should_fail = "/commits/" in target.path and next(commit_counter) == number
        if after or not should_fail:
            original_move(source, target)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(Location, "move_to", failing_move), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
