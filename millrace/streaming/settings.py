"""Tying a checkpoint to the settings that its saved state was made with."""

import inspect
import json
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql.types import DataType
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.paths import SharedPath

Job = Callable[..., StreamingQuery]

# These leave the meaning of saved state alone, so a job may resume with other values.
MUTABLE_SETTINGS = {"strict", "clock_ms", "schemas", "topics"}


def keeps_settings(job: Job) -> Job:
    """Make a streaming job refuse a checkpoint that another job or other settings began.

    The settings are the job's keyword-only parameters. Totals of hourly windows, for example,
    would be published as false results if the job went on with windows of ten minutes.
    """
    signature = inspect.signature(job)
    names = {
        name for name, p in signature.parameters.items() if p.kind is p.KEYWORD_ONLY
    }

    @wraps(job)
    def checked(*positional: Any, **named: Any) -> StreamingQuery:
        call = signature.bind(*positional, **named)
        call.apply_defaults()
        given = call.arguments
        settings = {"job": job.__name__} | {
            name: given[name] for name in names - MUTABLE_SETTINGS
        }
        _save_or_validate_settings(
            SharedPath(given["spark"], given["run"].checkpoint), settings
        )
        return job(*positional, **named)

    return checked


def _save_or_validate_settings(
    checkpoint: SharedPath, settings: dict[str, Any]
) -> None:
    path = checkpoint / "settings.json"
    text = json.dumps(settings, default=_plain, sort_keys=True)
    # Spark notes a batch in `offsets` before it runs it. Until then there is no state to protect.
    if not (path.exists() and (checkpoint / "offsets").names()):
        path.write_text(text)
    saved = json.loads(path.read_text())
    changes = [
        f"{name} was {saved.get(name)!r} and is now {value!r}"
        for name, value in json.loads(text).items()
        if json.dumps(saved.get(name)) != json.dumps(value)
    ]
    if changes:
        raise ValueError(
            f"{checkpoint} belongs to other settings: {'; '.join(changes)}"
        )


def _plain(value: Any) -> Any:
    """What identifies a setting that JSON has no form for, alike in every process."""
    if isinstance(value, DataType):
        return value.simpleString()
    if hasattr(value, "__qualname__"):
        return value.__qualname__
    if hasattr(value, "__dict__"):
        return {type(value).__qualname__: vars(value)}
    return str(value)
