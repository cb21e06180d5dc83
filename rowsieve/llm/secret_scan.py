"""Finding and masking credentials in documents, with built-in functions only.

Each rule's pattern gives a Boolean query on trigrams. An inverted index answers these, and the pattern then runs on
the few candidates alone, so a further rule costs next to nothing. A rule without mandatory trigrams reads every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import prefix_scan, bind_once
from rowsieve.llm.trigram_index import build_index, search
from rowsieve.llm.trigram_queries import MATCH_ALL, build_trigram_query
from rowsieve.operators.joins import lookup


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``group`` of each leftmost non-overlapping match, if it has ``min_length`` characters.

    The pattern must match no empty text, and the group must end the match. Use a lookahead for what has to follow.
    With ``whole_match``, the group's length still decides, but the span also covers what leads up to the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to a telling name, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/=-]{20,})", 1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1),
)


def with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``start``, exclusive ``end`` (in code points) and ``kind`` of each secret in ``text``.

    They are sorted by start and then by the order of the rules, and those of different kinds may overlap. ``index`` is
    a stored :func:`~rowsieve.llm.trigram_index.build_index` of these documents, if there is one.

    Null and empty texts have no secrets, and texts of any length are read whole. Every row is kept and judged on its
    own text, even if its ``doc_id`` is null or repeated. An empty table stays empty. Other columns pass through, unless
    they have the added name.
    """
    scanned = _scan(docs, rules, index)
    return scanned.select(
        F.col("row").withField("secrets", F.col("secrets")).alias("row")
    ).select("row.*")


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Put ``mask`` in place of each secret of :func:`with_secrets`, or run of overlapping ones, and keep all else.

    A row that had secrets also gets its new number of code points in ``length_column``, if that is given.
    """
    text = F.col("row.text")
    secrets = F.col("secrets")

    def masked(reached: Column) -> Column:
        def up_to(secret: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reached, at - 1), F.lit(0))
            return F.when(
                secret.start >= done,
                F.concat(F.substr(text, done + 1, secret.start - done), F.lit(mask)),
            )

        return F.concat(
            F.array_join(F.transform(secrets, up_to), ""),
            F.substr(text, F.element_at(reached, -1) + 1),
        )

    def changed(new_text: Column) -> Column:
        row = F.col("row").withField("text", new_text)
        return (
            row.withField(length_column, F.length(new_text)) if length_column else row
        )

    new_row = F.when(
        F.size(secrets) > 0,
        bind_once(bind_once(prefix_scan(secrets.end, F.greatest), masked), changed),
    )
    return _scan(docs, rules, None).select(
        F.inline(F.array(new_row.otherwise(F.col("row"))))
    )


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each ``row`` as a struct, beside its ``secrets``."""
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own.")
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    if queries:
        candidates = search(build_index(docs) if index is None else index, queries)
        rows = lookup(rows, candidates, ["doc_id"], spread_by="row.text")

    def is_candidate(rule: SecretRule) -> Column:
        return (
            F.array_contains("names", rule.kind) | F.isnull("doc_id")
            if rule.kind in queries
            else F.lit(True)
        )

    text = F.col("row.text")
    found = [
        F.when(is_candidate(rule), _match_rule(text, rule, rank))
        for rank, rule in enumerate(rules)
    ]
    in_order = F.sort_array(F.flatten(F.array_compact(F.array(*found))))
    return rows.select(
        "row",
        F.transform(in_order, lambda secret: secret.dropFields("rank")).alias(
            "secrets"
        ),
    )


def _match_rule(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's secrets in a text, or null. A match ends where the matches and gaps so far add up to."""

    def lengths(texts: Column) -> Column:
        return F.transform(texts, lambda each: F.length(each))

    def span_length(match: Column, group: Column) -> Column:
        return F.when(group >= rule.min_length, match if rule.whole_match else group)

    def secret(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.when(
            length.isNotNull(),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    matches, groups = (
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    ends = prefix_scan(
        F.zip_with(
            lengths(F.split(text, rule.pattern)),
            matches,
            lambda gap, match: gap + match,
        ),
        add,
    )
    secrets = F.zip_with(F.zip_with(matches, groups, span_length), ends, secret)
    return F.when(text.rlike(rule.pattern), F.array_compact(secrets))
