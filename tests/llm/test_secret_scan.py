"""Tests for secret scanning, checked against a brute-force regex scan. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rowsieve.llm.queries import document_secrets
from rowsieve.llm.secret_scan import BASE_RULES, RULES, mask_secrets, with_secrets
from rowsieve.llm.trigram_index import build_index, search
from rowsieve.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from rowsieve.settings import overriding
from tests.llm.support import documents, collect_sorted
from tests.support import NO_BROADCASTS, to_multiset

# Secret kind -> (pattern, capture group containing the secret, minimum secret length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *("token", "PassWd", "api_key", "APIKEY", "secret", "to\N{KELVIN SIGN}en"),
    *("=", "=", ": ", '"', " ", "\n", "🏠", "İ"),
    *(
        "AKIA",
        "akia",
        "MADEUP123",
        "0123456789abcdef",
        "0123456789abcdef",
        "abcdef0",
        "x",
    ),
]


def by_brute_force(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(group), kind)
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def all_of(*parts):
    return AllOf(frozenset(parts))


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        (r"AKIA[A-Z]+", all_of("aki", "kia")),
        (
            r"\bke_?y\d+end",
            all_of(AnyOf(frozenset({"key", all_of("ke_", "e_y")})), "end"),
        ),
        (r"(abc)*x{4}", "xxx"),
        (r"abc|d", MATCH_ALL),
        (r"[0-9a-f]{32,}", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, query):
    assert build_trigram_query(pattern) == query


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(8)
    atoms = [
        "a",
        "b",
        "ab",
        "ba",
        "[ab]",
        "[^a]",
        ".",
        "(a|bb)",
        "(aab|b.a)",
        "(?=a)",
        "(?:ab)",
    ]
    texts = ["".join(rng.choices("aabbc", k=12)) for _ in range(60)]
    for _ in range(600):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(["", "", "", "?", "*", "+", "{2}"])
            for _ in range(4)
        )
        query = build_trigram_query(pattern)
        assert all(
            holds(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_finds_trigrams_for_any_offset_and_doc_id(spark):
    texts = [
        *("x" * offset + "AKIA" for offset in range(2_044, 2_050)),
        "kia aki",
        "akin",
        "akéia",
        None,
    ]
    doc_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1, 7, 8, 9, 10]
    candidates_df = search(
        build_index(documents(spark, texts, doc_id=doc_ids)),
        {"access": build_trigram_query("AKIA")},
    )
    assert to_multiset(candidates_df.select("doc_id")) == to_multiset(zip(doc_ids[:7]))


def test_spans_match_brute_force_scan(spark, either_join):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(800)
    ] + ["token=12345678 " * 3_000]
    actual = [
        list(map(tuple, row.secrets))
        for row in collect_sorted(with_secrets(documents(spark, texts), BASE_RULES))
    ]
    assert actual == list(map(by_brute_force, texts))
    assert {
        kind for secrets in actual for _, _, kind in secrets
    } == REFERENCE_PATTERNS.keys()


def test_reported_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    cases = {
        '🏠 Token = "12345678"': (1, 0, 0, "assign:2:19"),
        f"api_key={'f' * 32} secret:AKIA{'X' * 12}": (
            2,
            1,
            1,
            "assign:0:40,hex:8:40,assign:41:64,access:48:64",
        ),
        "password = 1234567": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in cases.values()
    ]
    assert [
        row[1:] for row in collect_sorted(document_secrets(spark, str(tmp_path)))
    ] == expected


def test_stored_index_determines_candidate_documents(spark, tmp_path):
    docs = documents(
        spark,
        ["token=12345678", "token=12345678", "token=12345678"],
        doc_id=[1, 2, None],
    )
    build_index(docs.filter("doc_id = 1")).write.parquet(str(tmp_path / "index"))
    result_df = with_secrets(
        docs, BASE_RULES, index=spark.read.parquet(str(tmp_path / "index"))
    )
    assert to_multiset(result_df.selectExpr("doc_id", "size(secrets)")) == to_multiset(
        [(1, 1), (2, 0), (None, 1)]
    )


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_hot_doc_id_is_spread_across_partitions(spark, hot_id):
    docs = spark.range(30_000).selectExpr(
        f"if(id % 2 = 0, {hot_id}, id) AS doc_id",
        "concat(if(id % 3 = 0, 'token=made-up-', 'plain '), id) AS text",
    )
    with overriding(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_secrets(docs, BASE_RULES).select(
            F.spark_partition_id().alias("task"), "secrets"
        )
        tasks = (
            result_df.groupBy("task")
            .agg(F.count("*").alias("rows"), F.sum(F.size("secrets")).alias("found"))
            .collect()
        )
    assert sum(task.found for task in tasks) == 10_000
    assert max(task.rows for task in tasks) < 7_500


def test_masks_each_secret_once_and_preserves_other_text(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    cases = {
        f'🏠 token = "x{"ab" * 16}y{"ab" * 16}z", AKIA{"X" * 16}{"f" * 32}.': '🏠 token = "#", ##.',
        f"{key} or ghp_{'x' * 36} or xoxb-{'x' * 10} or sk_live_{'x' * 16}": "# or # or # or #",
        f"Bearer eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9} at db://ana:made-up@db.test": "Bearer # at db://ana:#@db.test",
        "The password is short: token=1234567": "The password is short: token=1234567",
        None: None,
    }
    assert [
        row.text
        for row in collect_sorted(mask_secrets(documents(spark, cases), mask="#"))
    ] == list(cases.values())
