"""Tests for rolling back named loads."""

import pytest

from rowsieve.plans.loading.history import HistoryConflict, LoadHistory
from tests.support import to_multiset


def read_target_rows(targets):
    return to_multiset(targets.clean.read()), to_multiset(targets.rejected.read())


def test_failed_load_is_not_committed_and_only_latest_load_can_be_rolled_back(
    warehouse,
):
    history = LoadHistory(warehouse)
    with pytest.raises(OSError, match="lost"), history.loading("first"):
        raise OSError("lost")
    assert LoadHistory(warehouse).current is None

    for name in ("first", "second"):
        with history.loading(name):
            pass
    with pytest.raises(HistoryConflict, match="Only the latest"):
        history.undo("first")
    history.undo("second")
    assert LoadHistory(warehouse).current == "first"
    with pytest.raises(HistoryConflict, match="new name"), history.loading("second"):
        pass
