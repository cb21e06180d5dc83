"""A Bloom filter for pruning wide rows before a join in which they would have no match."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.workspace import Snapshot

_BITS_PER_KEY = 32
_MAX_WORDS = 1 << 22


def build_bloom_filter(table: Snapshot, key: str) -> Callable[[Column | str], Column]:
    """Return a membership test for the 64-bit hash column ``key``, with no false negatives and few false positives.

    The filter uses at most 32 MB. With hundreds of millions of keys it saturates and passes most rows, which affects
    performance but not correctness.
    """
    n_words = min(_MAX_WORDS, 1 + table.rows * _BITS_PER_KEY // 64)
    word_idx = F.pmod(F.shiftright(key, 6), F.lit(n_words)).alias("word")
    word_bits = (
        table.frame.groupBy(word_idx)
        .agg(F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    broadcast_bitmap = table.frame.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        hashes = keys.to_numpy()
        return pa.array(
            broadcast_bitmap.value[(hashes >> 6) % n_words] >> (hashes & 63) & 1 == 1
        )

    return might_contain
