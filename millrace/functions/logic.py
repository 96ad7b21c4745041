"""Helpers for combining predicates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree that supports Parquet predicate pushdown.

    A long `IN` list would be pushed down to the page index only as a min/max range.
    """
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])
