"""Queries that run the training-data operators on full tables in a corpus directory, with production parameters."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.llm.corpus import read_documents, read_table
from rowsieve.llm.decontamination import with_contamination
from rowsieve.llm.html_extraction import extract_main_text
from rowsieve.llm.jaccard_join import find_similarity_classes
from rowsieve.llm.mixing import plan_mix, assign_cyclic_weights
from rowsieve.llm.pseudo_likelihood import with_pseudo_likelihood
from rowsieve.llm.quality import with_quality
from rowsieve.llm.secret_scan import BASE_RULES, RULES, with_secrets
from rowsieve.llm.token_counts import with_token_counts

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose and a flag for whether to keep it."""
    return with_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality", "keep"
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the same corpus."""
    scored = with_pseudo_likelihood(read_documents(spark, data_dir))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and its number of similar documents."""
    return find_similarity_classes(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with the matching spans and benchmark items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    annotated = with_contamination(docs, read_table(spark, data_dir, "benchmark"))
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)), ","
    ).alias("spans")
    return annotated.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated", spans
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with_counts = with_token_counts(read_documents(spark, data_dir), path)
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of the same size as the corpus."""
    docs = read_documents(spark, data_dir)
    report = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the three most common kinds.

    Spans for those three kinds cover the whole match, so an assignment's span starts at its name, not its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule.kind in base_kinds) for rule in RULES]
    return with_secrets(
        read_documents(spark, data_dir).select("doc_id", "text"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
