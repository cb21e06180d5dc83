"""Word n-gram hashing, MinHash banding and exact Jaccard similarity for the batches and tiles within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsieve.llm.words import as_struct, hash_texts, mix64, split_words

_NGRAM_BATCH_SIZE = 1 << 16
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the fewest false positives that reaches ``recall`` at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
    )


def sign(texts: pa.Array, n: int, banding: Banding) -> pa.Array:
    """Compute each text's 128-bit n-gram ``digest`` and its LSH ``buckets``, one per band."""
    ngrams, offsets = _hash_ngrams(texts, n)
    multipliers = _random_odd_integers(banding.bands * banding.rows, seed=1).astype(
        np.uint32
    )
    high_bits = (ngrams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minhashes = np.empty((len(multipliers), len(texts)), np.uint32)
    batch_bounds = np.unique(
        [
            *np.searchsorted(offsets, np.arange(0, len(ngrams), _NGRAM_BATCH_SIZE)),
            len(texts),
        ]
    )
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch = high_bits[offsets[start] : offsets[end]]
        batch_offsets = offsets[start:end] - offsets[start]
        permuted = np.empty_like(batch)
        for row, multiplier in zip(minhashes, multipliers):
            np.minimum.reduceat(
                np.multiply(batch, multiplier, out=permuted),
                batch_offsets,
                out=row[start:end],
            )

    mixed = mix64(minhashes + _random_odd_integers(len(minhashes), seed=2)[:, None])
    buckets = (
        mixed.reshape(banding.bands, banding.rows, -1)
        .sum(axis=1)
        .T.ravel()
        .view(np.int64)
    )
    digests = np.stack(
        [np.add.reduceat(hashes, offsets[:-1]) for hashes in (ngrams, mix64(ngrams))],
        axis=1,
    )
    return as_struct(
        digest=pa.array([digest.tobytes() for digest in digests]),
        buckets=pa.FixedSizeListArray.from_arrays(buckets, banding.bands).cast(
            pa.list_(pa.int64())
        ),
    )


def gram_sets(texts: pa.Array, n: int) -> pa.Array:
    """Return each text's distinct n-grams as sorted 64-bit hashes packed into bytes."""
    ngrams, offsets = _hash_ngrams(texts, n)
    return pa.array(
        [_distinct(hashes).tobytes() for hashes in np.split(ngrams, offsets[1:-1])],
        pa.binary(),
    )


def majority_ngrams(ngram_sets: list[bytes]) -> bytes:
    """Return the n-grams present in more than half of the given sets, encoded as by :func:`gram_sets`."""
    ngrams = np.sort(np.frombuffer(b"".join(ngram_sets), np.uint64))
    half = len(ngram_sets) // 2
    return _distinct(
        ngrams[half:][ngrams[half:] == ngrams[: len(ngrams) - half]]
    ).tobytes()


def jaccard(left: bytes, right: bytes) -> float:
    """Return the Jaccard similarity of two sets from :func:`gram_sets`."""
    combined = np.frombuffer(left + right, np.uint64)
    return len(combined) / len(_distinct(combined)) - 1


def pairwise_jaccard(
    ngram_sets: list[bytes], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarities of many pairs among a few :func:`gram_sets`, using incidence matrix products."""
    sizes = np.array([len(ngram_set) // 8 for ngram_set in ngram_sets])
    ngrams = np.frombuffer(b"".join(ngram_sets), np.uint64)
    order = np.argsort(ngrams)
    is_repeat = np.concatenate([[False], np.diff(ngrams[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = np.repeat(np.arange(len(ngram_sets)), sizes)[order][is_shared]
    columns = (~is_repeat[:-1][is_shared]).cumsum() - 1

    left_unique, left_inverse = _to_dense_ids(left_idx, len(ngram_sets))
    right_unique, right_inverse = _to_dense_ids(right_idx, len(ngram_sets))
    overlaps = np.zeros((len(left_unique), len(right_unique)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(ngram_sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += incidence[left_unique] @ incidence[right_unique].T
    intersection_sizes = overlaps[left_inverse, right_inverse]
    return intersection_sizes / (
        sizes[left_idx] + sizes[right_idx] - intersection_sizes
    )


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of lowercased word n-grams and per-text offsets. Short texts are padded to one n-gram."""
    words = split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.counts, n)
    padded_offsets = padded_lengths.cumsum() - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    positions = np.arange(len(words.codes)) + np.repeat(
        padded_offsets - words.bounds[:-1], words.counts
    )
    padded[positions] = hash_texts(words.vocabulary)[words.codes]

    window_hashes = sum(
        padded[i : len(padded) - n + 1 + i] * factor
        for i, factor in enumerate(_random_odd_integers(n, seed=0))
    )
    ngram_counts = padded_lengths - n + 1
    starts = np.arange(ngram_counts.sum()) + np.repeat(
        (n - 1) * np.arange(len(texts)), ngram_counts
    )
    return mix64(window_hashes[starts]), np.concatenate([[0], ngram_counts.cumsum()])


def _random_odd_integers(count: int, seed: int) -> np.ndarray:
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _to_dense_ids(ids: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    is_present = np.bincount(ids, minlength=upper_bound) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1)[ids]
