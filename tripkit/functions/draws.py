"""Repeatable random draws from a seed and a row id.

A draw is a 64-bit xxHash of (seed, slot, id): it depends only on those
values, never on partitioning or row order, so a job gives the same rows
on any cluster.  ``uniform_index`` maps a draw to 0..n-1 and ``coin`` to a
Bernoulli outcome.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COIN_RESOLUTION = 1_000_000


def draw(seed: int, slot: str, row_id) -> Column:
    """A 64-bit hash of (seed, slot, row id)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.xxhash64(F.lit(seed), F.lit(slot), rid)


def uniform_index(seed: int, slot: str, row_id, n) -> Column:
    """A uniform index in 0..n-1 (``n`` a column or int)."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(draw(seed, slot, row_id), n.cast("long"))


def coin(seed: int, slot: str, row_id, p: float) -> Column:
    """True with probability ``p``."""
    u = F.pmod(draw(seed, slot, row_id), F.lit(COIN_RESOLUTION))
    return u < F.lit(int(round(p * COIN_RESOLUTION)))
