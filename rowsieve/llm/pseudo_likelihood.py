"""Score documents by masked pseudo-likelihood: the sum of each token's log-probability given its surrounding context.

See Salazar et al., "Masked language model scoring" (ACL 2020). The model is trained on every token in the corpus. Each
task trains a replica on its own partition, and the weights are averaged after each of a few phases.

Tokens are lowercased words and runs of ASCII punctuation. The most frequent have their own embeddings and outputs. Rare
tokens are hashed into classes and share those of their class. A rare token's probability is that of its class given the
context, times its count divided by the class total. Each class total includes one unseen token. The full token counts
stay in a distributed table.
"""

import copy
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.window_network import NetworkConfig, WindowNetwork
from rowsieve.llm.words import (
    ISOLATE_PUNCTUATION,
    TokenizedBatch,
    as_struct,
    batch_by_bytes,
    hash_texts,
    split_words,
    make_text_udf,
)
from rowsieve.workspace import Snapshot, snapshot

_WEIGHTS_PER_ROW = 256
# Token counts that reach both this minimum and this fraction of the total are shipped with the tasks to avoid join skew.
_CARRIED_COUNT, _CARRIED_SHARE = 32, 1e-6


@dataclass(frozen=True)
class Vocabulary:
    """The network's token ids: one per ``common`` token, followed by one per hashed class of rare tokens."""

    common: pa.Array
    hashed_classes: int

    def encode(self, tokens: pa.Array) -> np.ndarray:
        """Map an array of distinct tokens to token ids."""
        token_ids = pc.index_in(tokens, self.common).fill_null(-1).to_numpy().copy()
        is_rare = token_ids < 0
        token_ids[is_rare] = len(self.common) + hash_texts(
            tokens.filter(is_rare)
        ) % np.uint64(self.hashed_classes)
        return token_ids


@dataclass(frozen=True)
class _Scorer:
    """The model state shipped with each task. ``totals`` holds the summed token counts for each token id."""

    vocabulary: Vocabulary
    network: WindowNetwork
    totals: np.ndarray
    carried: pa.Table

    def score(self, texts: pa.Array) -> pa.Array:
        """Score texts, using a count of 1 for tokens missing from ``carried`` and reporting how many there are."""
        words = _tokenize(texts)
        token_ids = self.vocabulary.encode(words.vocabulary)
        counts = self._carried_counts(words)
        within_class_log_probs = np.log(np.maximum(counts, 1) / self.totals[token_ids])
        class_log_probs = self.network.log_probabilities(
            token_ids[words.codes], words.owners
        )
        return as_struct(
            n_tokens=words.counts,
            n_uncounted=words.totals((counts == 0)[words.codes]),
            log_likelihood=words.totals(
                class_log_probs + within_class_log_probs[words.codes]
            ),
        )

    def uncounted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-text term frequencies for the tokens missing from ``carried``."""
        for batch in batches:
            digests = batch["digest"]
            for words in _tokenize_batches([batch]):
                is_missing = (self._carried_counts(words) == 0)[words.codes]
                vocab_size = len(words.vocabulary)
                pairs, counts = np.unique(
                    words.owners[is_missing] * vocab_size + words.codes[is_missing],
                    return_counts=True,
                )
                tokens = words.vocabulary.take(pairs % vocab_size).cast(pa.string())
                yield pa.record_batch(
                    {
                        "digest": digests.take(pairs // vocab_size),
                        "token": tokens,
                        "uses": counts,
                    }
                )
                digests = digests[len(words.counts) :]

    def _carried_counts(self, words: TokenizedBatch) -> np.ndarray:
        return (
            self.carried["n"]
            .take(pc.index_in(words.vocabulary, self.carried["token"]))
            .fill_null(0)
            .to_numpy()
        )


@dataclass(frozen=True)
class MaskedModel:
    """A network and the count ``n`` of every ``token`` in its training data. Created by :func:`fit_masked_model`."""

    scorer: _Scorer
    counts: Snapshot

    @property
    def rare_tokens(self) -> int:
        """The number of distinct tokens that are predicted through a hashed class."""
        return self.counts.rows - len(self.scorer.vocabulary.common)


def with_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel | None = None
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``perplexity`` (lower is more typical) for each row's ``text``.

    If no model is given, one is fitted to ``docs``. Null or empty text has no tokens, a log-likelihood of 0 and a null
    perplexity. Texts are never truncated. All rows are preserved, including duplicates, and empty input produces empty
    output. Other columns pass through unless an output column overwrites them.
    """
    fitted_model = model or fit_masked_model(docs)
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    texts = docs.select(digest.alias("digest"), "text")
    term_frequencies = texts.mapInArrow(
        fitted_model.scorer.uncounted, "digest binary, token string, uses bigint"
    )
    with_counts = term_frequencies.join(fitted_model.counts.frame, "token", "left")
    # Use a mean rather than a sum so that rows with duplicate text don't change the result.
    mean_log_count = F.sum(F.col("uses") * F.log(F.coalesce("n", F.lit(1)))) / F.sum(
        "uses"
    )
    means = snapshot(
        with_counts.groupBy("digest").agg(mean_log_count.alias("log_count")),
        "mean-log-counts",
    )
    if model is None:
        fitted_model.counts.discard()

    key_col, score_col, mean_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "partial", "log_count")
    )
    score_udf = make_text_udf(
        fitted_model.scorer.score,
        "n_tokens bigint, n_uncounted bigint, log_likelihood double",
    )
    scored = docs.withColumns({key_col: digest, score_col: score_udf("text")})
    score = F.col(score_col)
    log_likelihood = score.log_likelihood + score.n_uncounted * F.coalesce(
        mean_col, F.lit(0.0)
    )
    perplexity = F.exp(-F.try_divide(log_likelihood, score.n_tokens))
    outputs = {
        "n_tokens": score.n_tokens,
        "log_likelihood": log_likelihood,
        "perplexity": perplexity,
    }
    return (
        scored.join(means.frame.toDF(key_col, mean_col), key_col, "left")
        .withColumns(outputs)
        .drop(key_col, score_col, mean_col)
    )


def fit_masked_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    epochs: int = 1,
    phases: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Count the tokens in the corpus and train on all documents for ``epochs`` epochs.

    Each epoch splits the documents by hash into ``phases`` subsets and averages the tasks' weights after each subset.
    The model is deterministic for a given partitioning; a different partitioning produces a slightly different model.
    """
    texts = docs.select("text")
    counts_df = (
        texts.mapInArrow(_count_tokens, "token string, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts = snapshot(counts_df, "token-counts", total=F.sum("n"))
    common_tokens = (
        counts.frame.orderBy(F.desc("n"), "token")
        .limit(config.vocabulary - 1)
        .toArrow()["token"]
    )
    hashed_classes = max(
        1, min(config.hashed_classes, counts.rows - len(common_tokens))
    )
    vocabulary = Vocabulary(
        common_tokens.combine_chunks().cast(pa.large_string()), hashed_classes
    )

    totals = _sum_counts_by_token_id(counts.frame, vocabulary)
    min_count = max(_CARRIED_COUNT, _CARRIED_SHARE * (counts.metrics["total"] or 0))
    frequent_counts = (
        counts.frame.filter(F.col("n") >= min_count).toArrow().combine_chunks()
    )
    network = WindowNetwork(config, totals, seed)
    for epoch in range(epochs):
        assigned_phase = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(epoch), "text"), F.lit(phases)
        )
        for phase in range(phases):
            network.weights = _train_phase(
                network, vocabulary, texts.filter(assigned_phase == phase)
            )
    return MaskedModel(_Scorer(vocabulary, network, totals, frequent_counts), counts)


def _sum_counts_by_token_id(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Sum the token counts by token id, adding 1 to each hashed class for unseen tokens."""
    encode_udf = make_text_udf(
        lambda tokens: pa.array(vocabulary.encode(tokens.cast(pa.large_string()))),
        "int",
    )
    totals = np.repeat([0.0, 1.0], [len(vocabulary.common), vocabulary.hashed_classes])
    for token_id, total in (
        counts.select(encode_udf("token").alias("number"), "n")
        .groupBy("number")
        .sum("n")
        .collect()
    ):
        totals[token_id] += total
    return totals


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return split_words(pc.utf8_lower(texts), ISOLATE_PUNCTUATION)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
    return (
        _tokenize(texts) for batch in batches for texts in batch_by_bytes(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        yield pa.record_batch(
            {"token": words.vocabulary.cast(pa.string()), "n": np.bincount(words.codes)}
        )


def _train_phase(
    initial_network: WindowNetwork, vocabulary: Vocabulary, texts: DataFrame
) -> np.ndarray:
    """Train a replica per task and average the weights by token count. Only the average is collected to the driver."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, num_tokens = copy.deepcopy(initial_network), 0
        squared_gradients = np.ones_like(network.weights)
        for words in _tokenize_batches(batches):
            network.learn(
                vocabulary.encode(words.vocabulary)[words.codes],
                words.owners,
                squared_gradients,
            )
            num_tokens += len(words.codes)
        if num_tokens:
            starts = range(0, len(network.weights), _WEIGHTS_PER_ROW)
            yield _weights_to_batch(
                {
                    start: (
                        num_tokens,
                        network.weights[start : start + _WEIGHTS_PER_ROW],
                    )
                    for start in starts
                }
            )

    schema = "start bigint, seen bigint, weights binary"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .repartition("start")
        .mapInArrow(_average_weights, schema)
        .collect()
    )
    chunks = [np.frombuffer(row.weights, np.float32) for row in sorted(averaged)]
    return np.concatenate(chunks) if chunks else initial_network.weights


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_counts = defaultdict(int)
    sums = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            token_counts[row["start"]] += row["seen"]
            sums[row["start"]] += row["seen"] * np.frombuffer(
                row["weights"], np.float32
            ).astype(np.float64)
    if token_counts:
        yield _weights_to_batch(
            {
                start: (token_counts[start], sums[start] / token_counts[start])
                for start in token_counts
            }
        )


def _weights_to_batch(chunks: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [
        {
            "start": start,
            "seen": num_tokens,
            "weights": weights.astype(np.float32).tobytes(),
        }
        for start, (num_tokens, weights) in chunks.items()
    ]
    return pa.RecordBatch.from_pylist(rows)
