"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on a row's partition and its position within it. These values don't, so they are stable across
repartitioning, task retries and reruns on another cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.functions.measures import first_matching_label

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate per-row random values by hashing the ``key`` column. Different salts give independent values."""

    key: str
    seed: int = DEFAULT_SEED

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return (
            F.shiftrightunsigned(self._bits(salt), 64 - _DOUBLE_BITS)
            * 2.0**-_DOUBLE_BITS
        )

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self._bits(salt), F.lit(high - low + 1)) + low

    def day(self, salt: str, start: date, end: date) -> Column:
        """Return a random date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(salt, 0, (end - start).days).cast("int")
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Pick one of the options uniformly at random."""
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def label(
        self, salt: str, probabilities: Mapping[str, float], otherwise: str
    ) -> Column:
        """Sample a label with the given probabilities, assigning the remaining probability to ``otherwise``."""
        sample = self.uniform(salt)
        thresholds = accumulate(probabilities.values())
        return first_matching_label(
            {
                label: sample < threshold
                for label, threshold in zip(probabilities, thresholds)
            },
            otherwise,
        )

    def _bits(self, salt: str) -> Column:
        # Spark constant-folds the inner hash, so it is evaluated only once.
        return F.xxhash64(F.xxhash64(F.lit(f"{self.seed}:{salt}")), self.key)
