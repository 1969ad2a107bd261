"""Deterministic sampling based on a hash of the row key, stable across task retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 0


def seeded_hash(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def bernoulli_trial(
    probability: float, key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a boolean column that is true for each key with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A chance must lie between 0 and 1, not {probability}.")
    return F.shiftrightunsigned(seeded_hash(key_cols, salt, seed), 2) < int(
        probability * 2**62
    )
