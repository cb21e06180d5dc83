"""Tests for keep-first duplicate detection."""

import random

import pytest
from pyspark.sql import functions as F

from rowsieve.operators.firsts import find_later_duplicates, flag_duplicates
from tests.support import to_multiset, frame

COLUMNS = "position bigint, scope int, number bigint, word string"


@pytest.fixture
def rows():
    rng = random.Random(1)
    words = [None, "", "a", "A", "1", *map(str, range(60))]
    return [
        (
            position,
            rng.randrange(3),
            rng.choice([None, 1, rng.randrange(100)]),
            rng.choice(words),
        )
        for position in rng.sample(range(-500, 500), 200)
    ]


@pytest.mark.parametrize("within", [[], ["scope"]])
def test_duplicate_flags_match_brute_force(spark, rows, within):
    def is_duplicate(row, column):
        earlier_rows = (
            other
            for other in rows
            if other[0] < row[0] and (not within or other[1] == row[1])
        )
        return any(other[column] == row[column] for other in earlier_rows)

    keys = {"same_number": F.col("number"), "same_word": F.col("word")}
    flagged_df = flag_duplicates(frame(spark, rows, COLUMNS), "position", keys, within)
    assert to_multiset(flagged_df) == to_multiset(
        (*row, is_duplicate(row, 2), is_duplicate(row, 3)) for row in rows
    )


def test_find_later_duplicates_ignores_nulls_and_checks_keys_independently(
    spark, either_join, rows
):
    expected = [
        (row[0], key_index, first_position)
        for row in rows
        for key_index, column in enumerate([2, 3])
        if row[column] is not None
        if (
            first_position := min(
                other[0] for other in rows if other[column] == row[column]
            )
        )
        < row[0]
    ]
    keys = {"number": F.col("number"), "word": F.col("word")}
    assert to_multiset(
        find_later_duplicates(frame(spark, rows, COLUMNS), "position", keys)
    ) == to_multiset(expected)
