"""Compute exact token counts by encoding in batches and returning only the lengths to Spark.

Texts are split at boundaries that no token can span, so a long text never produces one huge encoding. The segments
repeat often, so each task caches recent counts and encodes only cache misses. Batches are sized by bytes, not by rows.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsieve.llm.words import (
    from_utf8_bytes,
    batch_by_bytes,
    index_words,
    to_utf8_bytes,
)

_ENCODE_BATCH_BYTES = 64 << 10
_CACHE_BYTES = 16 << 20
_SPACE, _LINE_FEED = b" \n"
# UTF-8 byte lengths and prefixes that cover all non-ASCII whitespace and SentencePiece's space marker.
_MULTIBYTE_SPACE_PREFIXES = [
    (2, b"\xc2"),
    (3, b"\xe1"),
    (3, b"\xe2"),
    (3, "\N{IDEOGRAPHIC SPACE}".encode()),
    (3, b"\xef"),
]
_PROBE_TEXTS = [
    "It's one of the 12 345 ways , isn't it ? In the end : yes .\n a  b été <s> <|endoftext|> x ",
    *(
        "one\ntwo",
        "End.\nNext",
        "End.\n\nNext",
        "if x:\n    y",
        "日本。\n語",
        "<s>\nx",
        "<|endoftext|>\nx",
    ),
]

TokenLengthsFn = Callable[[list[str]], list[int]]
TokenCountFn = Callable[[pa.Array], np.ndarray]


class _SplitConfig(NamedTuple):
    """Options for splitting text before spaces. ``at_line_feeds`` also splits at line feeds, for scripts without spaces.

    ``restores_space`` means the tokenizer prepends a space to each input, so the space at each split must be removed.
    """

    at_line_feeds: bool = False
    restores_space: bool = False


class _TokenCountCache:
    """An LRU cache of token counts per segment, limited to ``max_bytes`` of segment text."""

    def __init__(self, lengths: TokenLengthsFn, max_bytes: int) -> None:
        self.lengths, self.most_bytes = lengths, max_bytes
        self.pieces = pa.array([], pa.large_string())
        self.tokens = np.zeros(0, np.int64)

    def count(self, segments: pa.Array) -> np.ndarray:
        """Return the token counts for an array of distinct segments, encoding only cache misses."""
        positions = pc.index_in(self.pieces, segments).fill_null(-1).to_numpy()
        is_hit = positions >= 0
        counts = np.full(len(segments), -1)
        counts[positions[is_hit]] = self.tokens[is_hit]
        is_miss = counts < 0
        counts[is_miss] = _count_whole(segments.filter(is_miss), self.lengths)

        latest_first = pa.concat_arrays([segments, self.pieces.filter(~is_hit)])
        cutoff = np.searchsorted(
            pc.binary_length(latest_first).to_numpy().cumsum(), self.most_bytes, "right"
        )
        self.pieces, self.tokens = (
            latest_first[:cutoff],
            np.concatenate([counts, self.tokens[~is_hit]])[:cutoff],
        )
        return counts


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each row's ``text``.

    Null text is treated as empty, and texts are never truncated. All rows are preserved, including duplicates, and
    empty input produces empty output. Other columns pass through unless an output column overwrites them.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer_path)}
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(
    text: Column | str, tokenizer_path: str, batch_bytes: int = 8 << 20
) -> Column:
    """Count the tokens in a text, without added special tokens, truncation or padding.

    ``tokenizer_path`` points to a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``). The file is
    read on the driver and shipped with the UDF.
    """
    model = Path(tokenizer_path).read_bytes()
    is_sentencepiece = tokenizer_path.endswith(".model")

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _make_token_counter(
            _make_sentencepiece_lengths_fn(model)
            if is_sentencepiece
            else _make_tokenizers_lengths_fn(model)
        )
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [count(batch) for batch in batch_by_bytes(texts, batch_bytes)]
                )
            )

    return count_tokens(text)


def _make_tokenizers_lengths_fn(model: bytes) -> TokenLengthsFn:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _make_sentencepiece_lengths_fn(model: bytes) -> TokenLengthsFn:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


def _make_token_counter(
    lengths: TokenLengthsFn, cache_bytes: int = _CACHE_BYTES
) -> TokenCountFn:
    """Build a token counter by probing for a safe split config. Fall back to whole texts if tokens span spaces."""
    probes = pa.array(_PROBE_TEXTS)
    count_whole = partial(_count_whole, lengths=lengths)
    for split_config in (
        _SplitConfig(at_line_feeds=True),
        _SplitConfig(),
        _SplitConfig(restores_space=True),
    ):
        if _count_in_pieces(probes, count_whole, split_config).tolist() == lengths(
            _PROBE_TEXTS
        ):
            cache = _TokenCountCache(lengths, cache_bytes)
            return lambda texts: _count_in_pieces(texts, cache.count, split_config)
    return count_whole


def _count_whole(texts: pa.Array, lengths: TokenLengthsFn) -> np.ndarray:
    batches = batch_by_bytes(texts, _ENCODE_BATCH_BYTES)
    return np.array(
        [
            length
            for batch in batches
            for length in lengths(batch.to_numpy(False).tolist())
        ],
        np.int64,
    )


def _count_in_pieces(
    texts: pa.Array, count_tokens: TokenCountFn, split_config: _SplitConfig
) -> np.ndarray:
    data, offsets = to_utf8_bytes(texts)
    is_split = _find_safe_splits(data, offsets, split_config.at_line_feeds)
    is_boundary = is_split.copy()
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = from_utf8_bytes(data, boundaries)
    if split_config.restores_space:
        segments = pc.if_else(
            is_split[boundaries[:-1]], pc.utf8_slice_codeunits(segments, 1), segments
        )
    words = index_words(segments, boundaries[:-1], offsets)
    return words.totals(count_tokens(words.vocabulary)[words.codes])


def _find_safe_splits(
    data: np.ndarray, offsets: np.ndarray, at_line_feeds: bool
) -> np.ndarray:
    """Mark single spaces, and optionally line feeds, known to follow a non-whitespace character in the same text."""
    is_split = np.append(data == _SPACE, False)
    is_split[:-2] &= data[1:] > _SPACE
    if at_line_feeds:
        is_split[:-1] |= data == _LINE_FEED
    is_split[1:] &= (data > _SPACE) & (data != 0x7F)
    for width, prefix in _MULTIBYTE_SPACE_PREFIXES:
        starts = np.flatnonzero(data[: 1 - width] == prefix[0])
        for i, byte in enumerate(prefix[1:], 1):
            starts = starts[data[starts + i] == byte]
        is_split[starts + width] = False
    is_split[offsets] = is_split[offsets - 1] = False
    return is_split
