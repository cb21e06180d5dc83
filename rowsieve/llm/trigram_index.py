"""An inverted index from trigrams to documents, built and searched with built-in functions only.

A trigram's postings are stored as one 64-bit bitmap per *segment* of 64 consecutive document ids. Row size stays
constant regardless of corpus size or trigram frequency, and intersections and unions are bitwise operations.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.trigram_queries import AllOf, Query, trigrams_in

_CHUNK_BYTES = 2048


def build_index(docs: DataFrame) -> DataFrame:
    """Return the postings of all documents with an integer ``doc_id``, as ``trigram``, ``segment`` and ``docs``.

    Text is lowercased, and each run of non-ASCII characters is replaced with one placeholder. A search pushes its
    trigram filter down into this plan, so an unmaterialised index is only computed for the queried trigrams.
    """
    normalised = F.lower(F.regexp_replace("text", r"[^\x00-\x7E]+", "\x7f")).cast(
        "binary"
    )
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.shiftright(F.col("doc_id").cast("long"), 6).alias("segment"),
        F.expr("shiftleft(1L, int(doc_id & 63)) AS bit"),
        normalised.alias("bytes"),
    )
    # Unlike strings, binary values can be sliced at an offset in constant time. Chunking keeps intermediate rows small.
    trigrams = _split_into_chunks(
        _split_into_chunks(texts, _CHUNK_BYTES), 1
    ).withColumn("trigram", F.col("bytes").cast("string"))
    postings = trigrams.filter(F.octet_length("trigram") == 3).groupBy(
        "trigram", "segment"
    )
    return postings.agg(F.bit_or("bit").alias("docs"))


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``doc_id`` with the ``names`` of the queries it matches. No query may be match-all."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
        "postings"
    )
    segments = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(postings)
    )
    hits = [
        F.struct(F.lit(name).alias("query"), _evaluate(query).alias("docs"))
        for name, query in queries.items()
    ]
    segments = segments.select(
        "segment", F.filter(F.array(*hits), lambda hit: hit.docs != 0).alias("hits")
    )

    bits = segments.select(
        "*",
        F.explode(F.when(F.size("hits") > 0, F.sequence(F.lit(0), F.lit(63)))).alias(
            "place"
        ),
    )
    names = F.filter("hits", lambda hit: F.getbit(hit.docs, "place") == 1).query.alias(
        "names"
    )
    return bits.select(
        (F.col("segment") * 64 + F.col("place")).alias("doc_id"), names
    ).filter(F.size("names") > 0)


def _evaluate(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    bitmaps = [_evaluate(part) for part in query.parts]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if isinstance(query, AllOf) else a.bitwiseOR(b),
        bitmaps,
    )


def _split_into_chunks(texts: DataFrame, stride: int) -> DataFrame:
    """Split ``bytes`` into a chunk every ``stride`` bytes, with a two-byte overlap so that no trigram is lost."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)), F.lit(stride)
    )
    exploded = texts.withColumn("start", F.explode(starts))
    return exploded.select(
        "segment",
        "bit",
        F.substring("bytes", F.col("start"), stride + 2).alias("bytes"),
    )
