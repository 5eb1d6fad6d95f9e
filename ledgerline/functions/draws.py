"""Seeded, partitioning-independent draws for synthetic batches.

``rand(seed)`` depends on how rows are split into partitions.  These draws hash
a seed, a field name and a row key instead, so the same inputs give the same
values on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bits(seed: int, field: str, key: Column) -> Column:
    """A non-negative 32-bit integer derived from seed, field and key."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, field: str, key: Column, low: int, high: int) -> Column:
    """An integer from ``low`` to ``high``, both included."""
    return F.lit(low) + F.pmod(hash_bits(seed, field, key), F.lit(high - low + 1))


def uniform_real(seed: int, field: str, key: Column, low: float, high: float) -> Column:
    """A real number in [low, high)."""
    return F.lit(low) + (hash_bits(seed, field, key) / F.lit(float(2**32))) * F.lit(high - low)


def choice(seed: int, field: str, key: Column, values: list[str]) -> Column:
    """One of ``values``, chosen uniformly."""
    idx = uniform_int(seed, field, key, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def uuid_text(seed: int, key: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex), stable for seed and key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("uuid"), key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
