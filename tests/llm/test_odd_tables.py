"""Edge-case tests for document operators: nulls, duplicates, long texts, column name conflicts and empty input."""

import re

import pytest
from pyspark.sql import functions as F

from rowsieve.llm.corpus import SCHEMAS
from rowsieve.llm.decontamination import with_contamination
from rowsieve.llm.fingerprints import LANES, with_fingerprints
from rowsieve.llm.pseudo_likelihood import with_pseudo_likelihood
from rowsieve.llm.quality import with_quality
from rowsieve.llm.secret_scan import with_secrets
from rowsieve.llm.token_counts import with_token_counts
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, get_physical_plan

# Expected values of each operator's output columns when the text is null or empty.
EXPECTED_FOR_EMPTY_TEXT = {
    "quality": {"quality": 0, "keep": False},
    "likelihood": {"n_tokens": 0, "log_likelihood": 0, "perplexity": None},
    "fingerprints": {"fingerprint": [0] * LANES},
    "contamination": {
        "n_words": 0,
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
        "contaminated": False,
    },
    "token_counts": {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    "secrets": {"secrets": []},
}


@pytest.fixture
def operators(spark, tokenizer_dir):
    benchmark_df = frame(spark, [(1, "an be"), (None, None)], SCHEMAS["benchmark"])
    return {
        "quality": with_quality,
        "likelihood": with_pseudo_likelihood,
        "fingerprints": with_fingerprints,
        "contamination": lambda df: with_contamination(df, benchmark_df),
        "token_counts": lambda df: with_token_counts(
            df, str(tokenizer_dir / "byte_bpe_50k.json")
        ),
        "secrets": with_secrets,
    }


@pytest.mark.parametrize("name", EXPECTED_FOR_EMPTY_TEXT)
def test_preserves_rows_and_other_columns_with_consistent_results_for_duplicate_texts(
    spark, operators, name
):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    output_defaults = EXPECTED_FOR_EMPTY_TEXT[name]
    result = operators[name](docs_df).toArrow()
    assert sorted(result.column_names) == sorted({*docs_df.columns, *output_defaults})
    passthrough_columns = [
        column for column in docs_df.columns if column not in output_defaults
    ]
    assert to_multiset(result.select(passthrough_columns)) == to_multiset(
        docs_df.select(passthrough_columns)
    )
    assert set(output_defaults) & set(CONFLICTING_COLUMNS)

    expected_by_text = {None: output_defaults, "": output_defaults}
    for row in result.to_pylist():
        values = {column: row[column] for column in output_defaults}
        rounded = {
            column: round(value, 1) if isinstance(value, float) else value
            for column, value in values.items()
        }
        assert rounded == expected_by_text.setdefault(row["text"], rounded)


@pytest.mark.parametrize("name", EXPECTED_FOR_EMPTY_TEXT)
def test_empty_input_returns_empty_output(spark, operators, name):
    result_df = operators[name](frame(spark, [], SCHEMAS["documents"]))
    assert set(EXPECTED_FOR_EMPTY_TEXT[name]) <= set(result_df.columns)
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["fingerprints", "secrets"])
def test_native_operators_do_not_use_python_udfs(spark, operators, name):
    docs_df = spark.range(3).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(operators[name](docs_df))
    )
