"""Tests for the corpus pipeline with injected defects. The junk text, benchmark item and password are synthetic."""

import pytest

import corpus_pipeline
from rowsieve.llm.corpus import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, frame

BENCHMARK_ITEM = generate_text(30, seed=900)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(150, seed) for seed in range(60)]
    text_with_secret = f"{generate_text(150, seed=70)} password=made-up-1 Done."
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in generate_text(60, seed).split())
        for seed in range(80, 86)
    ]
    texts = [
        *clean_texts,
        text_with_secret,
        *low_quality_texts,
        clean_texts[3],
        f"{clean_texts[4]} Again.",
        f"{generate_text(100, seed=71)} {BENCHMARK_ITEM}",
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    mix_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)])
    )
    expected_texts = [*clean_texts, text_with_secret.replace("made-up-1", "[SECRET]")]
    assert to_multiset(mix_df) == to_multiset(
        (doc_id, text, "en", "web", len(text), 1)
        for doc_id, text in enumerate(expected_texts)
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [0, 1, 2, 3, 7]),
        ("near_duplicates", [0, 2, 3, 4, 7]),
        ("decontamination", [0, 1, 3, 4, 5, 6, 7]),
        ("secrets", range(8)),
    ],
)
def test_stages_preserve_columns_of_edge_case_rows(spark, tmp_path, stage, kept):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, EDGE_CASE_ROWS[2][1])])
    )
    expected_df = with_conflicting_columns(
        frame(spark, [EDGE_CASE_ROWS[i] for i in kept], SCHEMAS["documents"])
    )
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_mix_sources_assigns_copy_numbers_to_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, "").filter(
        "source IS DISTINCT FROM 'books'"
    )
    assert mix_df.columns == docs_df.columns
    upsampled_rows = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 5, 6)]
    assert to_multiset(mix_df.select("doc_id", "text", "copy_no")) == to_multiset(
        (*row[:2], copy_no) for row in upsampled_rows for copy_no in (1, 2, 3)
    )
