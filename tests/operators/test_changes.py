"""Tests for building version history from a change feed, checked against a Python replay."""

import random

import pytest
from pyspark.sql import functions as F

from rowsieve.operators.changes import build_version_history
from tests.support import to_multiset, frame


def feed() -> list[tuple]:
    """Generate change events with timestamp ties, duplicates, nulls and long runs of no-op updates."""
    rng = random.Random(6)
    changes = []
    state = (True, None)
    for sequence in range(900):
        if rng.random() < (0.01 if sequence < 500 else 0.6):
            state = (rng.random() < 0.3, rng.choice([None, "a", "b"]))
        changes.append(
            (
                rng.choice([0, 0, 0, 1, rng.randrange(40)]),
                sequence // 3,
                sequence,
                *state,
            )
        )
    return rng.sample(changes * 2, 1_500)


def replay(changes) -> list[list]:
    latest = {
        (key, time): (deleted, value)
        for key, time, _, deleted, value in sorted(changes, key=lambda c: c[:3])
    }
    versions_by_key = {}
    for (key, time), (deleted, value) in latest.items():
        versions = versions_by_key.setdefault(key, [])
        if versions and versions[-1][3] is None:
            if not deleted and versions[-1][4] == value:
                continue
            versions[-1][3] = time
        if not deleted:
            versions.append([key, len(versions) + 1, time, None, value])
    return [version for versions in versions_by_key.values() for version in versions]


@pytest.mark.parametrize(
    "busy_above", [0, 100, 10_000], ids=["many sliced", "some sliced", "none sliced"]
)
def test_version_history_matches_python_replay(spark, busy_above):
    changes_df = frame(
        spark, feed(), "id int, at int, sequence int, deleted boolean, value string"
    )
    state = F.when(~F.col("deleted"), F.struct("value"))
    assert to_multiset(
        build_version_history(changes_df, "id", "at", "sequence", state, busy_above)
    ) == to_multiset(replay(feed()))
