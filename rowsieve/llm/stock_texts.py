"""Detect boilerplate: text that repeats at the same layout position across a host's pages.

A position (``place``) is the path of container elements leading to a text, so pages can be compared without alignment.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.html_tree import Node, parse
from rowsieve.llm.words import make_text_udf
from rowsieve.llm.wrapper import BOXES, get_node_label
from rowsieve.workspace import discarding_snapshots, snapshot

_CONTAINER_TAGS = BOXES | {
    "article",
    "aside",
    "footer",
    "form",
    "header",
    "main",
    "nav",
}
# Sentinel key for the path itself, so one aggregation counts both its texts and the pages that contain it.
_ANY_TEXT = 0
_PAGE_ENTRIES_TYPE = pa.struct(
    {
        "witness": pa.int64(),
        "entries": pa.list_(pa.struct({"place": pa.int64(), "key": pa.int64()})),
    }
)


def iter_node_hashes(
    node: Node, path_hash: int = 0
) -> Iterator[tuple[Node, tuple[int, int]]]:
    """Yield each node of a page with the hashes of its container path and its text."""
    yield node, (path_hash, _hash(node.text) if node.text else _ANY_TEXT)
    label_counts = defaultdict(int)
    for child in node.children:
        if child.tag in _CONTAINER_TAGS:
            label_counts[label := get_node_label(child)] += 1
            yield from iter_node_hashes(
                child, _hash(f"{path_hash} {label} {label_counts[label]}")
            )
        else:
            yield from iter_node_hashes(child, path_hash)


def find_boilerplate_texts(
    pages: DataFrame, dedup_key: Callable[[Node], str], thresholds: tuple[int, float]
) -> DataFrame:
    """Return the ``host``, ``draw`` and boilerplate texts (``stock``) of each page that contains boilerplate.

    A repeated text is boilerplate if it appears on enough of the ``pages`` that contain its path, or if enough of the
    texts at that path are repeated. ``thresholds`` sets the minimum count and minimum fraction for both checks. Pages
    with the same ``dedup_key`` are counted once.
    """

    def meets_thresholds(count_column: str, total_column: str) -> Column:
        return (F.col(count_column) >= thresholds[0]) & (
            F.col(count_column) >= thresholds[1] * F.col(total_column)
        )

    def fingerprint_page(page: Node) -> dict:
        return {
            "witness": _hash(dedup_key(page)),
            "entries": sorted({entry for _, entry in iter_node_hashes(page)}),
        }

    fingerprint_udf = make_text_udf(
        lambda batch: pa.array(
            [fingerprint_page(parse(html)) for html in batch.to_pylist()],
            _PAGE_ENTRIES_TYPE,
        ),
        "witness bigint, entries array<struct<place: bigint, key: bigint>>",
    )
    is_text = F.col("key") != _ANY_TEXT
    repeats = F.col("repeats")
    is_repeated = is_text & (repeats > 1)
    with discarding_snapshots() as retain:
        fingerprints = pages.select(
            "host", "draw", fingerprint_udf("html").alias("page")
        )
        page_entries = snapshot(fingerprints, "page-entries").frame.select(
            "host", "draw", "page.*"
        )
        deduplicated = page_entries.groupBy("host", "witness").agg(
            F.min("entries").alias("entries")
        )
        entries = deduplicated.select("host", F.inline("entries"))
        aggregated = entries.groupBy("host", "place", "key").agg(
            F.count("*").alias("repeats")
        )
        text_counts = snapshot(aggregated, "text-counts").frame
        path_totals = text_counts.groupBy("host", "place").agg(
            F.sum(F.when(~is_text, repeats)).alias("pages"),
            F.sum(F.when(is_text, repeats)).alias("blocks"),
            F.sum(F.when(is_repeated, repeats)).alias("repeated_blocks"),
        )
        candidates = text_counts.filter(is_repeated).join(
            snapshot(path_totals, "place-totals").frame, ["host", "place"]
        )
        is_boilerplate = meets_thresholds("repeats", "pages") | meets_thresholds(
            "repeated_blocks", "blocks"
        )
        boilerplate = snapshot(candidates.filter(is_boilerplate), "stock-texts").frame
        matches = (
            page_entries.select("host", "draw", F.inline("entries"))
            .filter(is_text)
            .join(boilerplate, ["host", "place", "key"])
        )
        texts = F.collect_set(F.struct("place", "key", "repeats", "pages")).alias(
            "stock"
        )
        return retain(
            snapshot(matches.groupBy("host", "draw").agg(texts), "stock-by-page")
        ).frame


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
