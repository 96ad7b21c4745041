"""Aggregation helpers for reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning zero if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def build_aggregate_report(
    df: DataFrame, rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Build a report from fixed rows of aggregate expressions in a single pass over `df`.

    Every row is returned even if `df` is empty.
    """
    structs = (
        F.struct(*(expr.alias(name) for name, expr in row.items())) for row in rows
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
