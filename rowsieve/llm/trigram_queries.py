"""Convert a regular expression into a query for the trigrams that any matching text must contain.

See Cox, "Regular expression matching with a trigram index" (2012). Unsupported syntax is treated as matching any text,
so a query can have false positives but no false negatives. Trigrams consist of lowercased printable ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_STRINGS = 64
_MAX_CLASS = 8


@dataclass(frozen=True)
class AllOf:
    """Logical AND of ``parts``. Matches any text if ``parts`` is empty."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of ``parts``."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a trigram query that is satisfied by every text containing a match for the pattern."""
    with warnings.catch_warnings():
        # Python warns about character classes that Java, which runs the pattern, would parse differently.
        warnings.simplefilter("error")
        try:
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
        except (re.error, FutureWarning):
            return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset(
        inner
        for part in parts
        for inner in (part.parts if isinstance(part, AllOf) else [part])
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    distinct = frozenset(parts)
    return (
        MATCH_ALL
        if MATCH_ALL in distinct
        else next(iter(distinct)) if len(distinct) == 1 else AnyOf(distinct)
    )


def _as_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings that the concatenated items match if it is small, otherwise a query."""
    required, exact = [], {""}
    for result in (_analyse_item(*item) for item in items):
        if not isinstance(result, set):
            required, exact = [*required, _as_query(exact), result], {""}
        elif len(exact) * len(result) > _MAX_STRINGS:
            required, exact = [*required, _as_query(exact)], result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in result}
    return _all_of([*required, _as_query(exact)]) if required else exact


def _analyse_item(opcode: object, value: object) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _analyse_char_class([value])
    if opcode is syntax.IN and all(
        op in (syntax.LITERAL, syntax.RANGE) for op, _ in value
    ):
        ranges = [
            range(codes[0], codes[1] + 1) if op is syntax.RANGE else [codes]
            for op, codes in value
        ]
        return _analyse_char_class(
            [code for codes in ranges for code in codes[: _MAX_CLASS + 1]]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyse_sequence(value[2])
        if min_repeats:
            return _as_query(_analyse_sequence(list(value[2]) * min(min_repeats, 3)))
        return body | {""} if max_repeats == 1 and isinstance(body, set) else MATCH_ALL
    return MATCH_ALL


def _analyse_char_class(code_points: list[int]) -> set[str] | Query:
    is_indexable = len(code_points) <= _MAX_CLASS and all(
        ord(" ") <= code <= ord("~") for code in code_points
    )
    return {chr(code).lower() for code in code_points} if is_indexable else MATCH_ALL
