"""Rendering conversations as training text that provably reads back as the same turns, with built-in functions only.

The grammar of a rendered conversation is::

    conversation = begin, {turn}
    turn         = role's opening, text, role's closing | other opening, role, other middle, text, other closing

where neither a text nor a role contains a marker. Each turn is rendered, parsed and compared with its source. If they
differ, it is escaped one step further and tried again, so a turn without conflicts stays exactly as it was written.
Escaping puts a backslash after a marker's first character, so that no tokenizer can find the marker there either.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import prefix_scan, bind_once

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around each role's turns. Turns of ``other`` roles spell their role out between the first two."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        special = {marker[:1] for marker in self.markers} | {"\\"}
        if any(
            len(marker) < 2 or marker[0] == "\\" or special & set(marker[1:])
            for marker in self.markers
        ):
            raise ValueError(
                "Markers need two characters, no backslash, and first characters that they use only so."
            )
        if any(a != b and a.startswith(b) for a in self.markers for b in self.markers):
            raise ValueError("No marker may begin with another.")
        if len(
            {self.other[0], *(opening for opening, _ in self.roles.values())}
        ) <= len(self.roles):
            raise ValueError("Each role needs an opening of its own.")

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def render_turn(self, role: Column, text: Column) -> Column:
        """Render a turn with the least escaping that parses back to it: none, markers, or what looks escaped too."""
        source = F.array(F.struct(role.alias("role"), text.alias("text")))

        def if_it_reads_back(rendered: Column) -> Column:
            return F.when(self._parse_turns(rendered) == source, rendered)

        attempts = [self._mark(role, text)]
        for backslashes in ("", r"\\*+"):
            conflict = self._before_marker_ends("", backslashes)
            attempts.append(
                self._mark(
                    *(
                        F.regexp_replace(part, conflict, r"$1\\")
                        for part in (role, text)
                    )
                )
            )
        verified = (bind_once(attempt, if_it_reads_back) for attempt in attempts)
        return F.coalesce(
            *verified, F.raise_error("No escaping makes this turn read back.")
        )

    def parse(self, formatted: Column) -> Column:
        """Return the ``role`` and unescaped ``text`` of each turn, or null if the text doesn't follow the grammar."""
        turns = F.substr(formatted, F.lit(len(self.begin) + 1))
        return F.when(formatted.startswith(self.begin), self._parse_turns(turns))

    def unescape(self, text: Column) -> Column:
        """Give a piece of rendered text without markers back as it was written."""
        return F.regexp_replace(text, self._before_marker_ends(r"\\", r"\\*+"), "$1")

    def _before_marker_ends(self, taken: str, skipped: str) -> str:
        firsts = _regex_alternation(marker[0] for marker in self.markers)
        ends = _regex_alternation(marker[1:] for marker in self.markers)
        return f"({firsts}){taken}(?={skipped}{ends})"

    def _mark(self, role: Column, text: Column) -> Column:
        known = (
            F.when(role == name, _wrap_with_markers(marks, text))
            for name, marks in self.roles.items()
        )
        return F.coalesce(*known, _wrap_with_markers(self.other, role, text))

    def _parse_turns(self, rendered: Column) -> Column:
        marker = _regex_alternation(self.markers)
        body = f"(?:[^{_escape_regex(''.join(each[0] for each in self.markers))}]++|(?!{marker})(?s:.))*+"
        turn = "|".join(
            body.join(map(_escape_regex, marks))
            for marks in [*self.roles.values(), self.other]
        )

        def read(piece: Column) -> Column:
            parts = F.split(piece, marker)
            known = (
                F.when(piece.startswith(opening), name)
                for name, (opening, _) in self.roles.items()
            )
            role = F.coalesce(*known, self.unescape(parts[1]))
            text = self.unescape(F.element_at(parts, -2))
            return F.struct(role.alias("role"), text.alias("text"))

        pieces = F.regexp_extract_all(rendered, F.lit(turn), 0)
        return bind_once(
            pieces,
            lambda found: F.when(
                F.array_join(found, "") == rendered, F.transform(found, read)
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with its ``loss_mask``.

    The mask lists the ``start`` and ``end``, in code points, of each text of the trained role. There is one row per
    ``conv_id`` and ``part``. A part covers ``turns_per_part`` turn numbers, so an endless conversation is spread over
    tasks. ``escaped_turns`` counts the turns that needed escaping.

    A null text or role is empty, and texts of any length are kept whole. Rows with a null ``conv_id`` form one
    conversation. Null turn numbers come last in part 0, ties go by role and then text, and repeated rows are repeated
    turns. An empty table stays empty, and other columns play no part.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    entry = F.struct(
        F.isnull("turn"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        template.render_turn(role, text).alias("out"),
    )
    entries = turns.select("conv_id", part.alias("part"), entry.alias("entry"))
    parts = entries.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )

    opening, closing = template.roles[template.trained_role]

    def span(turn: Column, end: Column) -> Column:
        end = end + len(template.begin)
        bounds = F.struct(
            (end - F.length(turn.out) + len(opening)).alias("start"),
            (end - len(closing)).alias("end"),
        )
        return F.when(turn.role == template.trained_role, bounds)

    def if_it_reads_back(formatted: Column) -> Column:
        source = F.transform(
            "entries",
            lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text")),
        )
        failure = F.raise_error("A conversation doesn't read back as its turns.")
        return F.when(template.parse(formatted) == source, formatted).otherwise(failure)

    ends = prefix_scan(F.transform("entries", lambda turn: F.length(turn.out)), add)
    return parts.select(
        "conv_id",
        "part",
        bind_once(
            F.concat(F.lit(template.begin), F.array_join("entries.out", "")),
            if_it_reads_back,
        ).alias("formatted"),
        F.array_compact(F.zip_with("entries", ends, span)).alias("loss_mask"),
        F.size(
            F.filter("entries", lambda turn: template.unescape(turn.out) != turn.out)
        ).alias("escaped_turns"),
    )


def extract_target_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The texts that a model is trained to write: what lies under each span of the mask, unescaped."""
    return F.transform(
        loss_mask,
        lambda at: template.unescape(
            F.substr(formatted, at.start + 1, at.end - at.start)
        ),
    )


def _wrap_with_markers(markers: tuple[str, ...], *parts: Column) -> Column:
    return F.concat(
        *(piece for pair in zip(map(F.lit, markers), parts) for piece in pair),
        F.lit(markers[-1]),
    )


def _escape_regex(literal: str) -> str:
    return "".join(
        letter if letter.isalnum() else f"\\x{{{ord(letter):x}}}" for letter in literal
    )


def _regex_alternation(literals: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(_escape_regex, sorted(set(literals))))})"
