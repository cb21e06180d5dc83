"""Tests for the label model on simulated votes and the quality scorer on held-out labelled documents."""

import numpy as np
import pytest

from rowsieve.llm.corpus import read_table
from rowsieve.llm.label_model import fit_label_model
from rowsieve.llm.quality import drop_low_quality, fit_quality_model, with_quality
from tests.llm.support import documents, generate_text
from tests.support import to_multiset


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.7, 0.4])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == is_good[:, 0])
        > np.mean(majority_preds == is_good[:, 0]) + 0.02
    )


def test_predictions_match_held_out_labels(spark, sample_dataset):
    docs = read_table(spark, sample_dataset, "documents")
    labels = read_table(spark, sample_dataset, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    model = fit_quality_model(docs.join(labels, "doc_id", "left_anti"))
    confusion_matrix = to_multiset(
        with_quality(docs.join(labels, "doc_id"), model).select("is_good", "keep")
    )
    assert confusion_matrix[True, False] <= 0.005 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [generate_text(1 + 3 * i, seed=i) for i in range(150)])
    assert drop_low_quality(docs).count() == 150


def test_drops_low_quality_documents_and_model_is_independent_of_partitioning(spark):
    # The low-quality documents are synthetic.
    corruptions = [
        lambda word: f"{word.upper()}?!",
        lambda word: f"<<{word}>> ==",
        lambda word: f"{word} " * 9,
    ]
    corrupted_texts = [
        " ".join(map(corruptions[i % 3], generate_text(60, seed=i).split()))
        for i in range(30)
    ]
    docs = documents(
        spark, [generate_text(100, seed=100 + i) for i in range(170)] + corrupted_texts
    )
    model = fit_quality_model(docs, training_rows=150)
    assert to_multiset(drop_low_quality(docs, model).select("doc_id")) == to_multiset(
        zip(range(170))
    )
    assert np.array_equal(
        fit_quality_model(docs.repartition(3), training_rows=150).weights, model.weights
    )
