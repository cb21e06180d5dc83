"""Tests for benchmark decontamination against a brute-force n-gram search. The benchmark items are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pytest

from rowsieve.llm.corpus import SCHEMAS
from rowsieve.llm.decontamination import drop_contaminated, with_contamination
from rowsieve.llm.queries import benchmark_contamination
from rowsieve.sql_files import read_sql
from rowsieve.workspace import get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(
    text: str, items: list[tuple[int, str]], window: int
) -> tuple[int, int, list[str]]:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        width = min(window, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 250], ids=["one automaton", "several passes"]
)
def test_hit_counts_and_item_ids_match_brute_force(spark, automaton_bytes):
    rng = random.Random(4)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_random_text(rng.randint(3, 14))) for item_id in range(2, 14)
    ]
    items += [
        items[0],
        (None, make_random_text(4)),
        (20, items[1][1]),
        (21, "?!"),
        (22, None),
    ]
    texts = [make_random_text(rng.randrange(30)) for _ in range(150)]
    docs_df = documents(spark, texts)
    benchmark_df = frame(spark, items, SCHEMAS["benchmark"])
    result_rows = collect_sorted(
        with_contamination(
            docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in result_rows] == [
        brute_force_overlap(t, items, 4) for t in texts
    ]


def test_multi_pass_matches_single_pass_on_edge_cases_and_checkpoints_only_hits(
    spark, either_join
):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark)).rglob("*.parquet"))

    items = [
        (1, generate_text(80, seed=1)),
        (2, generate_text(80, seed=3)),
        (3, generate_text(80, seed=1)[:200]),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    ).withColumnRenamed("lang", "digest")
    benchmark_df = frame(spark, items, SCHEMAS["benchmark"])
    existing_files = list_checkpoint_files()
    multi_pass_rows = with_contamination(
        docs_df, benchmark_df, automaton_bytes=400
    ).collect()
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files() - existing_files)
        < 20_000
    )
    assert sorted(multi_pass_rows, key=repr) == sorted(
        with_contamination(docs_df, benchmark_df).collect(), key=repr
    )
    assert sorted(row.item_ids for row in multi_pass_rows if row.contaminated) == [
        ["1", "3"],
        ["1", "3"],
        ["2"],
    ]


def test_span_offsets_index_original_text_for_questions_and_answers(spark):
    benchmark_df = frame(
        spark,
        [("q1", "Où est la gare?", "À gauche")],
        "item_id string, question string, answer string",
    )
    texts = ["é", "🏠🏠 — «x» Où  EST\nla... GARE! Et puis: À (gauche)"]
    row = collect_sorted(
        with_contamination(
            documents(spark, texts).coalesce(1), benchmark_df, ["question", "answer"]
        )
    )[1]
    assert [row.text[span.start : span.end] for span in row.spans] == [
        "Où  EST\nla... GARE",
        "À (gauche",
    ]
    assert row.item_ids == ["q1"]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [item + " x" * 247, item + " x" * 248, item.removesuffix(" q12"), "q12 x"]
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = frame(spark, [(1, item)], SCHEMAS["benchmark"])
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id > 0")
    )
    assert to_multiset(
        drop_contaminated(docs_df, frame(spark, [], SCHEMAS["benchmark"]))
    ) == to_multiset(docs_df)


def test_sample_dataset_matches_reference_sql(spark, sample_dataset):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dataset}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(read_sql("benchmark_contamination")).to_arrow_table()
    actual = benchmark_contamination(spark, sample_dataset).drop("spans").toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert any(actual["contaminated"].to_pylist())
