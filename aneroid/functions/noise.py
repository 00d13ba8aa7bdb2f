"""Deterministic noise.

``rand(seed)`` depends on how rows are partitioned. These functions hash the row's key columns
instead, so results are stable across repartitioning, task retries and reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.measures import finite_or_null

DEFAULT_SEED = 42
READING_KEY = ("id", "observed_at")


def row_hash(salt: str, seed: int, identity: Sequence[str] = READING_KEY) -> Column:
    """Return a 64-bit hash of the ``identity`` columns, independent across salts and seeds."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *identity)


def uniform_noise(
    salt: str, amplitude: float, seed: int, identity: Sequence[str] = READING_KEY
) -> Column:
    """Return a uniform sample from the open interval ``(-amplitude, amplitude)``."""
    signed_bits = F.shiftright(row_hash(salt, seed, identity), 32)
    return (signed_bits + 0.5) / 2**31 * amplitude


def perturb_float(
    column: str,
    amplitude: float,
    seed: int = DEFAULT_SEED,
    identity: Sequence[str] = READING_KEY,
) -> Column:
    """Add uniform noise to the column without clamping. Non-finite values become null."""
    return finite_or_null(column) + uniform_noise(column, amplitude, seed, identity)


def perturb_int(
    column: str,
    amplitude: float,
    seed: int = DEFAULT_SEED,
    identity: Sequence[str] = READING_KEY,
) -> Column:
    """Add uniform noise to the column and truncate the result toward zero."""
    return perturb_float(column, amplitude, seed, identity).try_cast("int")
