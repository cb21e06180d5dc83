"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a two-level hierarchical
softmax (over token classes, then within the class), which is exactly normalised at a fraction of a full softmax's cost.
See Bengio et al., "A neural probabilistic language model" (2003), and Goodman, "Classes for fast maximum entropy
training" (2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Batches with few tokens use smaller minibatches, so that a small corpus still yields enough gradient updates.
_LEAST_STEPS, _LEAST_STEP_TOKENS = 64, 128


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions and training hyperparameters. ``reach`` is the number of context tokens on each side.

    Tokens outside the ``vocabulary`` share the embeddings and outputs of at most ``hashed_classes`` hash buckets.
    """

    vocabulary: int = 8192
    classes: int = 48
    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    step_tokens: int = 8192
    learning_rate: float = 0.15
    hashed_classes: int = 2048


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


class WindowNetwork:
    """A masked language model over a fixed context window.

    All weights are stored in one flat vector so that independently trained replicas can be averaged. The last hidden
    unit is fixed at 1 and acts as the bias.
    """

    def __init__(self, config: NetworkConfig, counts: np.ndarray, seed: int) -> None:
        """Initialise as a unigram model. Token ``counts`` must be positive and should be roughly descending."""
        self.design = config
        cumulative_mass = np.sqrt(counts).cumsum()
        splits = np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(1, config.classes) / config.classes,
        )
        self.class_starts = np.unique([0, 1, *splits, len(counts)])
        self.class_of = np.repeat(
            np.arange(len(self.class_starts) - 1), np.diff(self.class_starts)
        ).astype(np.uint16)
        # The extra embedding is for padding at either end of a text.
        self.shapes = _Layers(
            embeddings=(len(counts) + 1, config.embedding),
            hidden=(2 * config.reach * config.embedding, config.hidden),
            classes=(len(self.class_starts) - 1, config.hidden),
            tokens=(len(counts), config.hidden),
        )
        self.weights = np.zeros(
            sum(rows * columns for rows, columns in self.shapes), np.float32
        )
        layers = self._layers(self.weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, self.shapes.embeddings)
        layers.hidden[:] = rng.normal(
            0, self.shapes.hidden[0] ** -0.5, self.shapes.hidden
        )
        class_counts = np.add.reduceat(counts, self.class_starts[:-1])
        layers.classes[:, -1] = np.log(class_counts / counts.sum())
        layers.tokens[:, -1] = np.log(counts / class_counts[self.class_of])

    def log_probabilities(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-probability given its context. ``text_indices`` maps each token to its text."""
        log_probs = np.empty(len(tokens), np.float32)
        for positions, windows in self._steps(tokens, text_indices):
            log_probs[positions] = self._run(windows, tokens[positions], gradient=None)
        return log_probs

    def learn(
        self, tokens: np.ndarray, text_indices: np.ndarray, squared_grad_sum: np.ndarray
    ) -> None:
        """Train for one pass over the tokens with AdaGrad, updating the ``squared_grad_sum`` accumulator in place."""
        for positions, windows in self._steps(tokens, text_indices):
            gradient = np.zeros_like(self.weights)
            self._run(windows, tokens[positions], self._layers(gradient))
            squared_grad_sum += gradient * gradient
            self.weights -= (
                self.design.learning_rate * gradient / np.sqrt(squared_grad_sum)
            )

    def _layers(self, vector: np.ndarray) -> _Layers:
        ends = np.cumsum([rows * columns for rows, columns in self.shapes])
        return _Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(vector, ends[:-1]), self.shapes)
            )
        )

    def _steps(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each minibatch's token positions, sorted by class, and their context windows.

        Minibatches are strided so that each one samples across all texts.
        """
        radius = self.design.reach
        padded_positions = np.arange(len(tokens)) + radius * (text_indices + 1)
        padded = np.full(
            padded_positions.max(initial=0) + radius + 1, len(self.class_of), np.int32
        )
        padded[padded_positions] = tokens
        context_offsets = np.array([*range(-radius, 0), *range(1, radius + 1)])
        minibatch_size = min(
            self.design.step_tokens,
            max(_LEAST_STEP_TOKENS, len(tokens) // _LEAST_STEPS),
        )
        num_steps = -(-len(tokens) // minibatch_size)
        for step in range(num_steps):
            positions = step + num_steps * np.argsort(
                self.class_of[tokens[step::num_steps]], kind="stable"
            )
            yield positions, padded[padded_positions[positions, None] + context_offsets]

    def _run(
        self, windows: np.ndarray, targets: np.ndarray, gradient: _Layers | None
    ) -> np.ndarray:
        """Return the targets' log-probabilities. If ``gradient`` is given, backpropagate their negated sum into it."""
        layers = self._layers(self.weights)
        inputs = layers.embeddings.take(windows, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ layers.hidden)
        hidden[:, -1] = 1

        classes = self.class_of[targets]
        log_probs, logit_grads = _softmax(
            layers.classes @ hidden.T, classes, gradient is not None
        )
        if gradient is not None:
            gradient.classes[:] = logit_grads @ hidden
            hidden_grads = logit_grads.T @ layers.classes
        bounds = np.searchsorted(classes, np.arange(len(self.class_starts))).tolist()
        class_starts = self.class_starts.tolist()
        for start, end, vocab_start, vocab_end in zip(
            bounds, bounds[1:], class_starts, class_starts[1:]
        ):
            if start == end or vocab_end - vocab_start == 1:
                continue
            weights = layers.tokens[vocab_start:vocab_end]
            activations = hidden[start:end]
            token_log_probs, logit_grads = _softmax(
                weights @ activations.T,
                targets[start:end] - vocab_start,
                gradient is not None,
            )
            log_probs[start:end] += token_log_probs
            if gradient is not None:
                gradient.tokens[vocab_start:vocab_end] = logit_grads @ activations
                hidden_grads[start:end] += logit_grads.T @ weights

        if gradient is not None:
            hidden_grads *= 1 - hidden * hidden
            gradient.hidden[:] = inputs.T @ hidden_grads
            input_grads = (hidden_grads @ layers.hidden.T).reshape(windows.size, -1)
            context_tokens = windows.ravel().astype(np.intp)
            for dim, dim_grads in enumerate(input_grads.T):
                gradient.embeddings[:, dim] = np.bincount(
                    context_tokens, dim_grads, len(layers.embeddings)
                )
        return log_probs


def _softmax(
    logits: np.ndarray, targets: np.ndarray, with_gradient: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the targets' log-probabilities and, optionally, the loss gradient with respect to the logits.

    ``logits`` has one column per target and is overwritten.
    """
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if with_gradient:
        logits /= exp_sums
        logits[target_indices] -= 1
    return target_logits - np.log(exp_sums), logits if with_gradient else None
