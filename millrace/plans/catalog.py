"""Registry of all jobs and queries by name."""

import importlib
import inspect
from collections.abc import Callable

SUBJECTS = (
    "separation",
    "totals",
    "windows",
    "lateness",
    "processors",
    "pairing",
    "users",
    "wire",
    "upkeep",
    "models",
)


def all_jobs() -> dict[str, Callable]:
    """Return all job entry points by name. Each takes a session, then its paths and settings."""
    return _public_functions("jobs")


def all_queries() -> dict[str, Callable]:
    """Return all queries by name. Each takes a session and a directory of the shop's tables."""
    return _public_functions("queries")


def _public_functions(module_name: str) -> dict[str, Callable]:
    functions = {}
    for subject in SUBJECTS:
        module = importlib.import_module(f"{__package__}.{subject}.{module_name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                functions[name] = member
    return functions
