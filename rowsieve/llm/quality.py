"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's reliability
from their agreement, and the resulting soft labels train a linear scorer on hashed words, word shapes and repetitions.
The scorer also covers documents on which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.heuristics import (
    LABELLING_FUNCTIONS,
    repeated_pairs,
    count_consecutive_repeats,
    apply_labelling_functions,
    word_shapes,
)
from rowsieve.llm.label_model import LabelModel, fit_label_model, sigmoid
from rowsieve.llm.words import as_struct, hash_texts, split_words, make_text_udf

# Words and shapes hash into separate bucket ranges. Two extra features count consecutive repeats and repeated pairs.
_WORD_BUCKETS, _SHAPE_BUCKETS = 1 << 13, 1 << 12
_STUTTER = _WORD_BUCKETS + _SHAPE_BUCKETS
_REPEATED_PAIR = _WORD_BUCKETS + _SHAPE_BUCKETS + 1
_NUM_BUCKETS = _REPEATED_PAIR + 1
# Feature counts are divided by the word count plus this constant, so very short texts provide little evidence.
_SMOOTHING_WORDS = 10
_STEPS = 600
_STEP_DOCUMENTS = 128
_LEARNING_RATE = 4.0
_MOMENTUM = 0.9


@dataclass(frozen=True)
class QualityModel:
    """The trained scorer and the label model used to train it. Created by :func:`fit_quality_model`."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high-quality prose, or 0 if it is null or has no words."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        row_indices, buckets, values = _extract_features(texts)
        evidence = np.bincount(row_indices, self.weights[buckets] * values, len(texts))
        has_words = np.bincount(row_indices, minlength=len(texts)) > 0
        return pa.array(sigmoid(self.labels.prior_log_odds + evidence) * has_words)


def with_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality`` score and ``keep`` flag for each row's ``text``, fitting a model to ``docs`` if none is given.

    Null and empty texts score 0, and texts are never truncated. All rows are preserved, and identical texts get the
    same score. Empty input produces empty output. Other columns pass through unless an output column overwrites them.
    """
    scored = docs.withColumn(
        "quality", (model or fit_quality_model(docs)).score("text")
    )
    return scored.withColumn("keep", F.col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`with_quality` would flag as ``keep``, with all their columns unchanged."""
    return docs.filter((model or fit_quality_model(docs)).score("text") >= threshold)


def fit_quality_model(
    docs: DataFrame, training_rows: int = 5000, seed: int = 0
) -> QualityModel:
    """Fit the label model to the votes on all documents, and the scorer to a sample of at most ``training_rows``.

    The driver collects only the vote pattern counts (at most 3**n for n labelling functions) and the features of the
    training rows. Those rows are sampled by hash, so the model doesn't depend on the partitioning.
    """
    votes = make_text_udf(_compute_votes, "array<tinyint>")("text").alias("votes")
    patterns = sorted(docs.select(votes).groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns], np.int64)
    label_model = fit_label_model(
        _as_matrix([pattern for pattern, _ in patterns]), counts
    )

    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    sampled = docs.select("text", sample_key.alias("draw")).filter(
        F.col("draw") <= training_rows / max(1, int(counts.sum()))
    )
    features = make_text_udf(
        _extract_feature_lists, "buckets array<int>, shares array<float>"
    )("text").alias("features")
    examples = sampled.select("draw", votes, features).select(
        "draw", "votes", "features.*"
    )
    examples = examples.orderBy("draw").limit(training_rows).toArrow()
    targets = label_model.posterior(_as_matrix(examples["votes"].to_pylist()))
    return QualityModel(
        label_model, _train(examples, targets, label_model.prior_log_odds)
    )


def _as_matrix(votes: list[list[int]]) -> np.ndarray:
    return np.array(votes, np.int8).reshape(-1, len(LABELLING_FUNCTIONS))


def _compute_votes(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        apply_labelling_functions(texts).ravel(), len(LABELLING_FUNCTIONS)
    ).cast(pa.list_(pa.int8()))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and value of every nonzero feature, sorted by row."""
    words = split_words(texts)
    shapes = word_shapes(words.vocabulary)
    word_buckets = hash_texts(words.vocabulary) % _WORD_BUCKETS
    shape_buckets = (
        _WORD_BUCKETS
        + hash_texts(shapes.dictionary)[shapes.indices.to_numpy()] % _SHAPE_BUCKETS
    )
    row_offsets = np.arange(len(texts)) * _NUM_BUCKETS
    word_row_offsets = np.repeat(row_offsets, words.counts)
    occurrences = [
        word_row_offsets + word_buckets.astype(np.int32)[words.codes],
        word_row_offsets + shape_buckets.astype(np.int32)[words.codes],
        np.repeat(row_offsets + _STUTTER, count_consecutive_repeats(words)),
        np.repeat(row_offsets + _REPEATED_PAIR, repeated_pairs(words)),
    ]
    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, _NUM_BUCKETS)
    return row_indices, buckets, counts / (words.counts[row_indices] + _SMOOTHING_WORDS)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    row_indices, buckets, values = _extract_features(texts)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return as_struct(
        buckets=pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
        shares=pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    )


def _train(examples: pa.Table, targets: np.ndarray, bias: float) -> np.ndarray:
    """Fit a logistic regression to soft targets by mini-batch gradient descent with momentum and learning rate decay."""
    batches = []
    for start in range(0, len(examples), _STEP_DOCUMENTS):
        rows = slice(start, start + _STEP_DOCUMENTS)
        buckets, values = (
            examples[name][rows].combine_chunks() for name in ("buckets", "shares")
        )
        row_indices = np.repeat(np.arange(len(buckets)), buckets.value_lengths())
        batches.append(
            (
                row_indices,
                buckets.flatten().to_numpy(),
                values.flatten().to_numpy(),
                targets[rows],
            )
        )

    weights = np.zeros(_NUM_BUCKETS)
    velocity = np.zeros(_NUM_BUCKETS)
    for step in range(_STEPS if batches else 0):
        row_indices, buckets, values, batch_targets = batches[step % len(batches)]
        errors = (
            sigmoid(
                bias
                + np.bincount(
                    row_indices, weights[buckets] * values, len(batch_targets)
                )
            )
            - batch_targets
        )
        gradient = np.bincount(
            buckets, errors[row_indices] * values, _NUM_BUCKETS
        ) / min(len(examples), _STEP_DOCUMENTS)
        velocity = _MOMENTUM * velocity + gradient
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights
