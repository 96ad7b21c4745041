"""Jobs that process an online shop's order logs, with one package per subject area.

In each package, `jobs` defines the entry points, which take paths and settings. `queries` runs
those jobs, or a report, on a directory of the shop's tables and returns a DataFrame. `sql`
contains the equivalent DuckDB queries, which the tests use as a reference.
"""
