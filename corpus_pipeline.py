"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask secrets and mix sources.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is checkpointed as
Parquet in the shared directory before the next stage starts, so losing an executor never recomputes an earlier stage.

All stages handle nulls in any column, text of any length, duplicate rows and empty tables, and preserve extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.llm.corpus import read_documents, read_table
from rowsieve.llm.decontamination import drop_contaminated
from rowsieve.llm.jaccard_join import drop_near_duplicates
from rowsieve.llm.mixing import plan_mix, assign_cyclic_weights
from rowsieve.llm.quality import drop_low_quality
from rowsieve.llm.queries import SOURCE_WEIGHTS
from rowsieve.llm.secret_scan import mask_secrets
from rowsieve.workspace import discarding_snapshots, snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, and those rated low quality by a classifier trained on the input."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group and one copy of identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Rows without secrets, including those with null text, are unchanged."""
    return mask_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by ``copy_no``, so word counts follow the source weights."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).take(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory and return the training mix."""
    docs = read_documents(spark, sf_dir)
    previous_snapshot = None
    for name, stage in STAGES:
        with discarding_snapshots() as retain:
            stage_snapshot = retain(snapshot(stage(spark, docs, sf_dir), name))
        if previous_snapshot:
            previous_snapshot.discard()
        docs = stage_snapshot.frame
        previous_snapshot = stage_snapshot
    return docs
