"""Compact, deterministic hashes of wide keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64

FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"


def fingerprint(columns: Sequence[str], salt: int = 0) -> Column:
    """Return a 128-bit hash of `columns`, treating null as distinct from every other value.

    A signature is about 700 bytes of text. Jobs that only count signatures shuffle these 16 bytes instead; among a
    trillion distinct keys, the probability of any collision is about one in 10^15. Each `salt` gives
    an independent set of fingerprints.
    """
    # Spark's hash functions skip nulls, so pair each value with a null flag to preserve its position.
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return expr(
        f"named_struct('high', xxhash64({2 * salt}, {fields}), 'low', xxhash64({2 * salt + 1}, {fields}))"
    )


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in [0, `num_buckets`). Deterministic, so task retries give the same result."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random value in [0, 1)."""
    return hash_bucket(1 << 53, *columns) / float(1 << 53)
