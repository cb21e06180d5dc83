"""Tests for the edit-distance join, checked against brute-force pairwise comparison."""

import random
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from rowsieve.operators.similarity import find_similar_pairs
from tests.support import to_multiset, frame


@cache
def edits(a: str, b: str) -> int:
    prev_row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def misspelt_rows() -> list[tuple]:
    rng, alphabet = random.Random(11), "abcdé🏠 "
    texts = ["", "", "a", None]
    for length in [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 13, 25]:
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            text = original
            for _ in range(rng.randrange(4)):
                position = rng.randint(0, len(text))
                text = (
                    text[:position]
                    + rng.choice(["", rng.choice(alphabet)])
                    + text[position + rng.randrange(2) :]
                )
            texts.append(text)
    rng.shuffle(texts)
    return [
        (row_id, rng.choice(["x", "x", "x", "x", "", None]), text)
        for row_id, text in enumerate(texts)
    ]


def every_short_text() -> list[tuple]:
    texts = (
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    )
    return [(row_id, "x", text) for row_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("make_rows", "max_edits"),
    [(misspelt_rows, 1), (misspelt_rows, 2), (misspelt_rows, 3), (every_short_text, 2)],
)
@pytest.mark.parametrize(
    "crowded_above", [2, 1_000], ids=["fine pieces", "coarse pieces"]
)
def test_similar_pairs_match_brute_force(spark, make_rows, max_edits, crowded_above):
    rows = make_rows()
    expected = [
        (id_a, id_b, edits(text_a, text_b))
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
            (r for r in rows if None not in r), 2
        )
        if block_a == block_b and edits(text_a, text_b) <= max_edits
    ]
    df = frame(spark, rows, "number bigint, area string, name string")
    result_df = find_similar_pairs(
        df, "number", ["area"], F.col("name"), max_edits, crowded_above, rows_per_tile=3
    )
    assert to_multiset(result_df) == to_multiset(expected)
