"""Detect benchmark questions and answers in training documents with an Aho-Corasick automaton.

Both inputs use the same normalisation: A to Z are lower-cased, and words are runs of ASCII letters, digits and
non-ASCII characters. The automaton indexes every word n-gram in the benchmark. It matches words rather than
characters, which keeps it small and gives match positions as word indices that map directly to the original text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import total
from rowsieve.llm.words import (
    DROP_PUNCTUATION,
    TokenizedBatch,
    as_struct,
    batch_by_bytes,
    split_words,
    to_utf8_bytes,
)
from rowsieve.operators.joins import lookup
from rowsieve.workspace import Snapshot, discarding_snapshots, snapshot

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_MATCH_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>>"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    threshold_percent: int = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add columns describing the overlap of each row's ``text`` with benchmark ``fields``, such as question and answer.

    Each field is split into n-grams of ``window`` words; a shorter field forms a single n-gram. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``spans``: the maximal runs of matched words, with ``start`` and ``end`` in code points of the original text;
    - ``item_ids``: the IDs of items with a matching n-gram, as sorted distinct strings;
    - ``contaminated``: whether at least one word, and at least ``threshold_percent`` percent of all words, matched.

    The benchmark's size is checked before it is broadcast. An automaton takes about 200 bytes per byte of benchmark, so
    a benchmark larger than ``automaton_bytes`` is sharded and the documents are scanned once per shard, with the same
    result. Only the matches are materialised between scans, not the documents.

    Null texts and fields have no words, and texts are never truncated. An item with a null ``item_id`` still matches
    but isn't listed, and duplicate items count once. All document rows are kept, including duplicates, and either
    table may be empty. Other columns pass through, unless their names collide with the added columns.
    """
    scanned = _scan(docs, benchmark, fields, window, automaton_bytes)
    added_cols = {
        name: F.col("found")[name] for name in ("n_words", "item_ids", "spans")
    }
    added_cols |= {
        "n_hit": _matched_word_count(),
        "contaminated": _is_contaminated(threshold_percent),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return scanned.select(
        *passthrough_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    threshold_percent: int = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` flags as contaminated, leaving all columns unchanged."""
    return (
        _scan(docs, benchmark, fields, window, automaton_bytes)
        .filter(~_is_contaminated(threshold_percent))
        .select("row.*")
    )


def _matched_word_count() -> Column:
    return total(
        F.transform("found.spans", lambda span: span.end_word - span.first_word)
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (F.size("found.spans") > 0) & (
        100 * _matched_word_count() >= threshold_percent * F.col("found.n_words")
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    automaton_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""

    def broadcast_automaton(shard: DataFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            _build_automaton(shard.toArrow(), window)
        )

    with discarding_snapshots() as retain:
        *prior_shards, last_shard = _parts(benchmark, fields, automaton_bytes)
        prior_matches = (
            retain(
                _merge_matches(
                    [
                        _snapshot_matches(docs, broadcast_automaton(shard))
                        for shard in prior_shards
                    ]
                )
            )
            if prior_shards
            else None
        )
        match_udf = _make_match_udf(broadcast_automaton(last_shard))

    rows = docs.select(F.struct("*").alias("row"))
    if prior_matches is None:
        return rows.withColumn("found", match_udf("row.text", _empty_match_result()))
    # Salt the join with the non-text columns, so that heavily duplicated texts don't cause skew.
    salt = F.col("row").withField("text", F.lit("")).cast("string").alias("others")
    rows = lookup(
        rows.select("row", _digest("row.text"), salt),
        prior_matches,
        ["digest"],
        spread_by="others",
    )
    return rows.select(
        "row",
        match_udf("row.text", F.coalesce("found", _empty_match_result())).alias(
            "found"
        ),
    )


def _parts(
    benchmark: DataFrame, fields: Sequence[str], automaton_bytes: int
) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    size_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size_bytes <= automaton_bytes:
        return [items]
    distinct_items = snapshot(items.distinct(), "benchmark")
    n_shards = math.ceil(distinct_items.size_bytes / automaton_bytes)
    return [
        distinct_items.frame.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        for shard in range(n_shards)
    ]


def _snapshot_matches(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    """Snapshot ``found`` for the matching texts, deduplicated by ``digest``, then destroy the broadcast automaton."""
    scanned = docs.select(
        _digest("text"),
        _make_match_udf(automaton)("text", _empty_match_result()).alias("found"),
    )
    matches = snapshot(
        scanned.filter(F.size("found.spans") > 0).dropDuplicates(["digest"]), "hits"
    )
    automaton.destroy()
    return matches.frame


def _merge_matches(shard_matches: list[DataFrame]) -> Snapshot:
    """Merge each text's match results (at most one per benchmark shard). The merged spans may overlap."""
    merged_arrays = (
        F.flatten(F.collect_list(F.col("found")[name]))
        for name in ("item_ids", "spans")
    )
    merged_result = (
        F.struct(F.max("found.n_words"), *merged_arrays)
        .cast(_MATCH_SCHEMA)
        .alias("found")
    )
    return snapshot(
        reduce(DataFrame.union, shard_matches).groupBy("digest").agg(merged_result),
        "findings",
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest")


def _empty_match_result() -> Column:
    return F.struct(F.lit(0), F.array(), F.array()).cast(_MATCH_SCHEMA)


def _make_match_udf(automaton: Broadcast) -> Callable[[str, Column], Column]:
    """Create an Arrow UDF that scans each text and merges its matches with those from prior scans."""

    @F.arrow_udf(_MATCH_SCHEMA)
    def match_ngrams(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        results = []
        for batch in batch_by_bytes(texts):
            results.append(
                _find_matches(batch, prior_matches[: len(batch)], *automaton.value)
            )
            prior_matches = prior_matches[len(batch) :]
        return pa.concat_arrays(results)

    return match_ngrams


def _normalised_words(texts: pa.Array) -> TokenizedBatch:
    return split_words(pc.ascii_lower(texts), DROP_PUNCTUATION)


def _encode_word_ids(word_ids: np.ndarray, vocab_size: int) -> str:
    """Encode word IDs up to ``vocab_size`` as two symbols each, to keep the automaton's branching factor low.

    First and second symbols come from disjoint ranges, so a match can't begin inside a word.
    """
    base = math.isqrt(vocab_size) + 1
    return (
        np.stack([word_ids // base + 1, word_ids % base + base + 1], axis=1)
        .astype("<u2")
        .tobytes()
        .decode("utf-16-le")
    )


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[ahocorasick.Automaton | None, pa.Array]:
    """Return an automaton that maps each n-gram to its length and item IDs, and the vocabulary used to encode it."""
    words = _normalised_words(items["text"].combine_chunks())
    encoded = _encode_word_ids(words.codes, len(words.vocabulary))
    item_ids_by_ngram = defaultdict(set)
    for item_id, start, end in zip(
        items["item_id"].to_pylist(), words.bounds, words.bounds[1:]
    ):
        length = min(window, end - start)
        for ngram_start in range(start, end - length + 1) if length else ():
            item_ids_by_ngram[
                encoded[2 * ngram_start : 2 * (ngram_start + length)]
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (len(ngram) // 2, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton if item_ids_by_ngram else None, words.vocabulary


def _find_matches(
    texts: pa.Array,
    prior_matches: pa.Array,
    automaton: ahocorasick.Automaton | None,
    benchmark_vocab: pa.Array,
) -> pa.Array:
    """Scan a batch of texts as one string and merge the results with ``prior_matches``."""
    words = _normalised_words(texts)
    text_indices = words.owners
    item_ids = [set(ids) for ids in prior_matches.field("item_ids").to_pylist()]
    is_matched = np.zeros(len(words.codes), bool)
    for word_offset, spans in zip(
        words.bounds, prior_matches.field("spans").to_pylist()
    ):
        for span in spans:
            is_matched[
                word_offset + span["first_word"] : word_offset + span["end_word"]
            ] = True

    word_ids = (
        pc.index_in(words.vocabulary, benchmark_vocab)
        .fill_null(len(benchmark_vocab))
        .to_numpy()[words.codes]
    )
    for last_symbol, (length, matched_ids) in (
        automaton.iter(_encode_word_ids(word_ids, len(benchmark_vocab)))
        if automaton
        else ()
    ):
        end = last_symbol // 2 + 1
        if text_indices[end - length] == text_indices[end - 1]:
            is_matched[end - length : end] = True
            item_ids[text_indices[end - 1]].update(matched_ids)

    sorted_ids = pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string()))
    return as_struct(
        n_words=words.counts,
        item_ids=sorted_ids,
        spans=_build_spans(texts, words, text_indices, is_matched),
    )


def _build_spans(
    texts: pa.Array,
    words: TokenizedBatch,
    text_indices: np.ndarray,
    is_matched: np.ndarray,
) -> pa.Array:
    """Build spans from runs of matched words. Byte offsets survive normalisation and only need mapping to code points."""
    continues_span = np.zeros(len(is_matched) + 1, bool)
    continues_span[1:-1] = is_matched[1:] & is_matched[:-1]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_matched & ~continues_span[:-1])
    last_words = np.flatnonzero(is_matched & ~continues_span[1:])
    span_text_indices = text_indices[first_words]

    data, offsets = to_utf8_bytes(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    end_bytes = (
        words.first_bytes[last_words]
        + pc.binary_length(words.vocabulary).to_numpy()[words.codes[last_words]]
    )
    spans = as_struct(
        start=to_code_points(words.first_bytes[first_words])
        - to_code_points(offsets[span_text_indices]),
        end=to_code_points(end_bytes) - to_code_points(offsets[span_text_indices]),
        first_word=first_words - words.bounds[span_text_indices],
        end_word=last_words + 1 - words.bounds[span_text_indices],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.bounds).astype(np.int32), spans, _SPANS
    )
