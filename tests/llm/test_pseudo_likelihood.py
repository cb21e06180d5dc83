"""Tests for the window network's mathematical properties and for pseudo-likelihood scores on unseen text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from rowsieve.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.support import documents, collect_sorted

TOKENS = np.array([3, 0, 7, 19, 2, 11, 5])
OWNERS = np.array([0, 0, 0, 0, 0, 1, 1])


@pytest.fixture
def network():
    model = WindowNetwork(
        NetworkConfig(classes=5, embedding=3, hidden=4, step_tokens=100),
        100 / np.arange(1, 21),
        seed=0,
    )
    model.weights += (
        np.random.default_rng(0).normal(0, 0.5, len(model.weights)).astype(np.float32)
    )
    return model


def replace_token(position: int, token: int) -> np.ndarray:
    return np.where(np.arange(len(TOKENS)) == position, token, TOKENS)


def test_masked_token_probabilities_sum_to_one(network):
    probabilities = [
        np.exp(network.log_probabilities(replace_token(2, token), OWNERS)[2])
        for token in range(20)
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-5)


def test_context_window_is_two_tokens_per_side_within_document(network):
    baseline = network.log_probabilities(TOKENS, OWNERS)
    for position, affected in [(0, [0, 1, 2]), (3, [1, 2, 3, 4]), (5, [5, 6])]:
        perturbed = network.log_probabilities(replace_token(position, 1), OWNERS)
        assert np.flatnonzero(abs(perturbed - baseline) > 1e-5).tolist() == affected


def test_weight_update_matches_numerical_gradient(network):
    initial_weights = network.weights.copy()

    def log_likelihood(delta: np.ndarray) -> float:
        network.weights = initial_weights + delta
        return float(network.log_probabilities(TOKENS, OWNERS).sum(dtype=float))

    numerical_grad = [
        (log_likelihood(step) - log_likelihood(-step)) / 0.02
        for step in 0.01 * np.eye(len(initial_weights), dtype=np.float32)
    ]
    network.weights, squared_grads = initial_weights.copy(), np.ones_like(
        initial_weights
    )
    network.learn(TOKENS, OWNERS, squared_grads)
    applied_grad = (
        (network.weights - initial_weights)
        * np.sqrt(squared_grads)
        / network.design.learning_rate
    )
    assert applied_grad == pytest.approx(numerical_grad, abs=0.01)


def test_unseen_sentences_have_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(1)
    slots = [
        ("the", "a"),
        ("red", "old", "shy"),
        ("cat", "fox", "owl"),
        ("sees", "likes"),
        ("us", "them"),
        (".",),
    ]

    def generate_tokens() -> list[str]:
        return [rng.choice(words) for _ in range(20) for words in slots]

    corpus = documents(
        spark, [" ".join(generate_tokens()) for _ in range(200)]
    ).repartition(2)
    model = fit_masked_model(
        corpus, NetworkConfig(vocabulary=13, classes=4, step_tokens=128)
    )
    unseen = generate_tokens()
    texts = [
        " ".join(unseen),
        " ".join(rng.sample(unseen, len(unseen))),
        " ".join(["zzz"] * len(unseen)),
    ]
    natural, shuffled, out_of_vocab = collect_sorted(
        with_pseudo_likelihood(documents(spark, texts), model)
    )
    assert (natural.n_tokens, model.rare_tokens) == (120, 1)
    assert natural.perplexity == pytest.approx(np.exp(-natural.log_likelihood / 120))
    # With 72 equally likely six-token sentences, the best achievable perplexity is 72 ** (1 / 6).
    assert 2.0 < natural.perplexity < 2.4
    assert min(shuffled.perplexity, out_of_vocab.perplexity) > 20


def test_rare_token_probability_is_weighted_by_frequency_within_class(
    spark, either_join
):
    counts = {"the": 500, "a": 400} | {f"w{count}": count for count in range(1, 60)}
    tokens = list(Counter(counts).elements())
    random.Random(2).shuffle(tokens)
    corpus = [" ".join(tokens[start::20]) for start in range(20)]
    model = fit_masked_model(
        documents(spark, corpus), NetworkConfig(vocabulary=3, classes=4)
    )
    texts = [
        "the w50 a",
        "the w20 a",
        "the w2 a",
        "the w2 a",
        "w3 unseen w3 w40",
        *corpus,
    ]
    scores = [
        row.log_likelihood
        for row in collect_sorted(
            with_pseudo_likelihood(documents(spark, texts), model)
        )
    ]
    assert min(scores[:2]) > scores[2] + 1

    token_to_id = dict(
        zip(
            [*counts, "unseen"],
            model.scorer.vocabulary.encode(pa.array([*counts, "unseen"])),
        )
    )

    def in_class_probability(token: str) -> float:
        total = sum(
            count
            for other, count in counts.items()
            if token_to_id[other] == token_to_id[token]
        )
        return 1 if token in ("the", "a") else counts.get(token, 1) / (total + 1)

    def expected_score(words: list[str]) -> float:
        token_ids = np.array([token_to_id[word] for word in words])
        log_probs = model.scorer.network.log_probabilities(
            token_ids, np.zeros(len(words), int)
        )
        return (
            log_probs.sum()
            + np.log([in_class_probability(word) for word in words]).sum()
        )

    assert scores == pytest.approx(
        [expected_score(text.split()) for text in texts], rel=1e-5
    )


def test_learns_rare_token_cooccurrence(spark):
    corpus = documents(spark, [f"the left{i % 8} right{i % 8} ." for i in range(4_000)])
    model = fit_masked_model(
        corpus.repartition(1), NetworkConfig(vocabulary=3, classes=4, step_tokens=128)
    )
    texts = [
        f"the left{i} right{(i + shift) % 8} ." for shift in (0, 1) for i in range(8)
    ]
    scores = [
        row.log_likelihood
        for row in collect_sorted(
            with_pseudo_likelihood(documents(spark, texts), model)
        )
    ]
    assert np.mean(scores[:8]) > np.mean(scores[8:]) + 2
