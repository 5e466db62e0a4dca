"""Deterministic, hash-based random values.

``rand(seed)`` depends on partitioning. These expressions hash the seed, a tag and the row key
instead, so a row gets the same value on any cluster and across task retries. Values generated
with different tags are independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRandom:
    """Generator of uniform random values for the row identified by ``key``."""

    seed: int
    key: Column

    def below(self, tag: str, upper_bound: int | Column) -> Column:
        """Return a random BIGINT from 0 to ``upper_bound - 1``."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self.seed}:{tag}"), self.key), F.lit(upper_bound)
        )

    def between(self, tag: str, low: int, high: int) -> Column:
        """Return a random INT from ``low`` to ``high``, both inclusive."""
        return (self.below(tag, high - low + 1) + low).cast("int")

    def choice(self, tag: str, values: Sequence[str | int]) -> Column:
        """Return a random element from a short list of values."""
        if not values:
            raise ValueError(f"cannot draw {tag} from an empty list")
        return F.lit(list(values))[self.between(tag, 0, len(values) - 1)]
