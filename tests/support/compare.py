"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.streaming.runner import Run, read_reports


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        if len(row) != len(expected_row) or not all(
            map(_values_match, row, expected_row)
        ):
            assert row == expected_row
    assert actual_rows[len(expected_rows) :] == expected_rows[len(actual_rows) :]


def sum_job_counters(spark: SparkSession, run: Run) -> dict[str, int]:
    """Return a job's counters summed across all batches."""
    return dict(
        read_reports(spark, run.checkpoint).groupBy("counter").sum("value").collect()
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
