"""Hash positions for the bit filters and counter tables, as column expressions.

All positions come from Spark's built-in 64-bit xxHash of ``(seed, i, key)``, reduced with
``pmod``; keys are cast to ``bigint`` first so that an int and a long key hash alike. Because
the hash is a JVM expression the positions are computed inside generated code, and any two
summaries built with the same seed and size use the same positions, so they can be merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant in the bit-count formula of a Bloom filter: ln(0.6185) = -(ln 2)^2 for the
# optimal number of hashes.
BLOOM_LN_BASE = 0.6185


def hash_position(key: Column, i: Column, size: int, seed: int) -> Column:
    """``pmod(xxhash64(seed, i, key), size)`` as a long."""
    return F.pmod(F.xxhash64(F.lit(seed), i.cast("int"), key.cast("bigint")), F.lit(size).cast("long"))


@dataclass(frozen=True)
class BloomSpec:
    """A Bloom filter of ``m`` bits probed by ``k`` hashes."""

    m: int
    k: int
    seed: int = 17

    @staticmethod
    def sized(n: int, fp: float, seed: int = 17) -> "BloomSpec":
        """``m = floor(n ln fp / ln 0.6185)`` bits and ``k = ceil(ln 2 * m / n)`` hashes."""
        if not 0 < fp < 1:
            raise ValueError(f"false-positive rate {fp} outside (0, 1)")
        n = max(int(n), 1)
        m = max(int(math.floor(n * math.log(fp) / math.log(BLOOM_LN_BASE))), 1)
        k = max(int(math.ceil(math.log(2) * m / n)), 1)
        return BloomSpec(m, k, seed)

    @property
    def n_bytes(self) -> int:
        return (self.m + 7) // 8

    def positions(self, key: Column) -> Column:
        """Array of the ``k`` bit positions of ``key``."""
        return F.transform(F.sequence(F.lit(0), F.lit(self.k - 1)), lambda i: hash_position(key, i, self.m, self.seed))


@dataclass(frozen=True)
class CountMinSpec:
    """A Count-Min table of ``depth`` rows and ``width`` counters per row."""

    depth: int
    width: int
    seed: int = 29

    @staticmethod
    def sized(eps: float, confidence: float, seed: int = 29) -> "CountMinSpec":
        """``width = ceil(e / eps)``, ``depth = ceil(ln(1 / (1 - confidence)))``."""
        if not 0 < eps < 1 or not 0 < confidence < 1:
            raise ValueError("eps and confidence must lie in (0, 1)")
        width = int(math.ceil(math.e / eps))
        depth = max(int(math.ceil(math.log(1 / (1 - confidence)))), 1)
        return CountMinSpec(depth, width, seed)

    @property
    def n_bytes(self) -> int:
        """Counters are longs."""
        return self.depth * self.width * 8

    def cells(self, key: Column) -> Column:
        """Array of ``struct(row, cell)`` for ``key``, one per table row."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.depth - 1)),
            lambda i: F.struct(i.alias("row"), hash_position(key, i, self.width, self.seed).alias("cell")),
        )
