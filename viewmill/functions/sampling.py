"""Deterministic, hash-based sampling.

A row's assignment depends only on its key and the seed, so it is stable across clusters, row
orderings and appends. ``randomSplit`` guarantees none of this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

SEED = 42
TEST_FRACTION = 0.2


def hash_to_uniform(key: str, seed: int | str) -> Column:
    """Hash a key to a uniform value in [0, 1). Reproducible in any engine that supports MD5."""
    digest = md5(concat_ws(":", lit(str(seed)), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def assign_split(
    key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign about ``test_fraction`` of the keys to ``'test'`` and the rest to ``'train'``."""
    return when(hash_to_uniform(key, seed) < test_fraction, "test").otherwise("train")
