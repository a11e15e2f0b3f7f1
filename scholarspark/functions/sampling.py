"""Deterministic pseudo-random values derived from row contents, so task retries give the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a number in ``[0, 1)``, uniformly distributed over distinct inputs."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
