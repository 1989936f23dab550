"""Seeded random samples that depend on the rows alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 1_000_000


def sampled(identity: Sequence[str], fraction: float, seed: int) -> Column:
    """True for a row with probability ``fraction``, decided by a hash of the seed and the columns ``identity``.

    The same seed and rows give the same sample for any split of the input.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(STEPS)) < F.lit(round(fraction * STEPS))
