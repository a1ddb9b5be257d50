"""String matching and normalization."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def contains_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether a string contains a match for any of the ``LIKE`` patterns."""
    return any_of(text.like(f"%{pattern}%") for pattern in patterns)


def normalize_name(column: str) -> Column:
    """Lowercase and trim a name column, converting empty results to null."""
    return nullif(trim(lower(column)), lit(""))


def is_empty_or_untrimmed(text: Column) -> Column:
    """Check whether a string is empty or has a leading or trailing space."""
    return (text == "") | text.startswith(" ") | text.endswith(" ")
