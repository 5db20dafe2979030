"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, shiftrightunsigned, xxhash64


def uniform_hash(key: str) -> Column:
    """Hash the key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 12) / float(1 << 52)


def oversample_fraction(sample_size: int, population_size: int) -> float:
    """Return a sampling fraction that almost certainly yields at least `sample_size` items, with little excess."""
    return (1.5 * sample_size + 100) / max(population_size, 1)


def presample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Filter to the rows of the `sample_size` keys with the lowest hashes, plus a margin, without a shuffle.

    A sort and limit alone would send `sample_size` rows from every partition to one task.
    """
    (n_keys,) = df.agg(approx_count_distinct(xxhash64(key))).first()
    return df.filter(uniform_hash(key) < oversample_fraction(sample_size, n_keys))


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes. Keys must be unique."""
    return (
        presample_by_hash(df, key, sample_size)
        .orderBy(uniform_hash(key), key)
        .limit(sample_size)
    )
