"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from millrace.operators.folds import Fold
from millrace.plans.catalog import all_jobs, all_queries
from millrace.schemas import RecordSchema, SchemasById
from millrace.session import build_session
from millrace.streaming.processor import Processor
from millrace.streaming.runner import Run, await_termination

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 500ms, 30s, 5m, 1h or 2d."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 30s or 5m, not {text!r}"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def schemas_file(path: str) -> SchemasById:
    """Load a JSON file that maps schema ids to Avro record schemas."""
    avro_schemas = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        int(schema_id): RecordSchema.from_avro(avro)
        for schema_id, avro in avro_schemas.items()
    }


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_OPTION_FORMS: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    SchemasById: {"type": schemas_file, "metavar": "FILE.json"},
    Fold: {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
    Processor: {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
}

# Help text for path options shared across jobs.
_PATH_HELP = {
    "source": "the input, a Parquet file or folder",
    "appliances": "the log of appliance orders, keyed by user",
    "electronics": "the log of electronic orders, keyed by user",
    "orders": "the log of orders, keyed by user",
    "users": "the user changelog",
    "output": "the folder for the result",
    "quarantine": "the folder for records that are set aside",
    "model": "the folder of the saved model",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose result holds the function to call (`command`) and its arguments."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run a job or a query."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        _add_options(job_parser, job)
        job_parser.set_defaults(command=job)

    query_parser = subparsers.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and block until it completes or its streaming query is stopped."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = options.pop("command")
    if "checkpoint" in options:
        options["run"] = Run(*map(options.pop, ("checkpoint", "every", "max_files")))
    query = command(build_session(f"millrace {command.__name__}"), **options)
    if query is not None:
        await_termination(query)


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation is Run:
            command.add_argument(
                "--checkpoint", required=True, help="the job's own shared folder"
            )
            command.add_argument(
                "--every", type=duration, help="run endlessly at this interval"
            )
            command.add_argument(
                "--max-files", type=int, help="input files per micro-batch"
            )
        elif parameter.annotation is not SparkSession:
            kwargs = dict(_OPTION_FORMS[parameter.annotation])
            if parameter.default is parameter.empty:
                kwargs |= {"required": True, "help": _PATH_HELP.get(parameter.name)}
            elif isinstance(parameter.default, str | int | float | timedelta):
                kwargs["help"] = f"default: {parameter.default}"
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(option, default=argparse.SUPPRESS, **kwargs)


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a query over a folder of the shop's tables."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
