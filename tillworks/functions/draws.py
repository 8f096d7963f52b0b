"""Deterministic pseudorandom column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

DOUBLE_BITS = 53


@dataclass(frozen=True)
class DeterministicSampler:
    """Samples uniform values by hashing a seed, a salt and the row's ``key`` column.

    Unlike ``rand()``, the values do not depend on partitioning or row order, so a retried task
    produces the same results. Samples with different salts are independent.
    """

    seed: int
    key: str

    def fraction(self, salt: str) -> Column:
        """Sample a double in [0, 1)."""
        return shiftrightunsigned(self._bits(salt), 64 - DOUBLE_BITS) / float(
            2**DOUBLE_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.fraction(salt) < probability

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return pmod(self._bits(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, values: Sequence[str | None]) -> Column:
        """Sample one element of ``values``."""
        return get(
            lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def _bits(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{salt}"), self.key)
