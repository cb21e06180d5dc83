"""Tests for text validation and normalisation functions."""

from rowsieve.functions import text
from tests.support import apply_column_function, frame


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    cases = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\N{NO-BREAK SPACE}": False,
        " a": False,
    }
    assert apply_column_function(spark, text.is_blank, cases) == list(cases.values())


def test_proper_case_splits_words_only_on_spaces(spark):
    cases = {
        " smith-LEE ": "Smith-lee",
        "VAN  DYKE": "Van  Dyke",
        "a\tb": "A\tb",
        "øLE жОРА": "Øle Жора",
        "": "",
    }
    assert apply_column_function(spark, text.proper_case, cases) == list(cases.values())


def test_proper_case_capitalises_only_first_letter_of_digraph(spark):
    assert apply_column_function(spark, text.proper_case, ["ǆon", "ǄON", "ßa"]) == [
        "ǅon",
        "ǅon",
        "Ssa",
    ]


def test_is_full_match_rejects_trailing_newline(spark):
    matches = apply_column_function(
        spark,
        lambda value: text.is_full_match(value, "a|bc"),
        ["a", "bc", "ac", "a\n", None],
    )
    assert matches == [True, True, False, False, None]


def test_text_after_splits_on_first_separator(spark):
    cases = {"a@b": "b", "a@b@c": "b@c", "🏠@é": "é", "a@": "", "a": "", None: None}
    assert apply_column_function(
        spark, lambda value: text.text_after(value, "@"), cases
    ) == list(cases.values())


def test_stored_length_counts_code_points_without_trailing_spaces(spark):
    assert apply_column_function(
        spark, text.stored_length, ["CA  ", " CA", "CA\t", "🏠🏠", None]
    ) == [2, 3, 3, 2, None]


def test_shape_of_masks_ascii_letters_and_digits(spark):
    assert apply_column_function(
        spark, text.shape_of, ["$75,000", "n/a", "", "é1 xY"]
    ) == ["$99,999", "A/A", "", "é9 A"]


def test_fingerprint_differs_by_column_and_propagates_nulls(spark):
    df = frame(spark, [("x", "x", None)], "a string, b string, c string")
    fingerprint_a, fingerprint_b, fingerprint_ac = df.select(
        *map(text.fingerprint, (["a"], ["b"], ["a", "c"]))
    ).first()
    assert fingerprint_a != fingerprint_b
    assert fingerprint_ac is None
