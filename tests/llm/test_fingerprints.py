"""Tests for the algebraic properties of fingerprints and the accuracy of their cosine similarity estimates."""

import math
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from rowsieve.llm.fingerprints import (
    combine_fingerprints,
    delete,
    fingerprint,
    from_hex,
    insert,
    estimate_similarity,
    to_hex,
)
from tests.llm.support import generate_text
from tests.support import apply_column_function, frame


def test_fingerprint_depends_on_paragraph_content_but_not_order(spark):
    equivalent_texts = ["a\nb\nb", "b\r\n\r\na\nb\n"]
    distinct_texts = ["a\nb", "a\na\nb", "a\nb\nb ", "A\nb\nb", "ab\nb", ""]
    hex_fingerprints = apply_column_function(
        spark, lambda text: to_hex(fingerprint(text)), equivalent_texts + distinct_texts
    )
    assert hex_fingerprints[0] == hex_fingerprints[1]
    assert len(set(hex_fingerprints)) == 1 + len(distinct_texts)


def test_incremental_updates_match_recomputed_fingerprint(spark):
    pairs = [
        (generate_text(200, seed), generate_text(50, 10 + seed) if seed else None)
        for seed in range(5)
    ]
    df = frame(spark, pairs, "a string, b string")
    a = F.col("a")
    b = F.col("b")
    combined = fingerprint(F.concat_ws("\n", "b", "a"))
    invariants = [
        insert(fingerprint(a), b) == combined,
        delete(combined, b) == fingerprint(a),
        combine_fingerprints(fingerprint(a), fingerprint(b)) == combined,
        from_hex(to_hex(combined)) == combined,
    ]
    assert {tuple(row) for row in df.select(*invariants).collect()} == {
        (True,) * len(invariants)
    }


def test_estimated_similarity_approximates_length_weighted_cosine(spark):
    def cosine_similarity(left_lines: list[str], right_lines: list[str]) -> float:
        def weighted_dot(left: Counter, right: Counter) -> int:
            return sum(len(line) * count * right[line] for line, count in left.items())

        a, b = Counter(left_lines), Counter(right_lines)
        return weighted_dot(a, b) / math.sqrt(weighted_dot(a, a) * weighted_dot(b, b))

    lines = [
        generate_text(5 + seed % 40, seed).replace("\n", " ") for seed in range(2_000)
    ]
    pairs = [(lines[20 * i :][:10], lines[20 * i + i % 11 :][:10]) for i in range(99)]
    df = frame(
        spark, [tuple(map("\n".join, pair)) for pair in pairs], "a string, b string"
    ).coalesce(1)
    estimates_df = df.select(
        estimate_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    )
    estimates = [value for (value,) in estimates_df.collect()]
    errors = [
        abs(estimate - cosine_similarity(*pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert estimates[0] == 1
    assert all(0 <= estimate <= 1 for estimate in estimates)
    assert mean(errors) < 0.07
    assert max(errors) < 0.3


def test_empty_text_is_similar_only_to_empty_text(spark):
    def similarity_to_empty(text):
        return estimate_similarity(fingerprint(text), fingerprint(F.lit("")))

    assert apply_column_function(spark, similarity_to_empty, [None, "\n", "a"]) == [
        1,
        1,
        0,
    ]
