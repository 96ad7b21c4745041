"""String functions with stricter semantics than the equivalent Spark built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or the whole string if it is not found."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + len(delimiter))).otherwise(
        text
    )


def to_long(text: Column, *, strict: bool = False) -> Column:
    """Parse an optional sign and ASCII digits as a long. Unlike a cast, this rejects whitespace.

    Invalid or out-of-range input returns null, or fails the job if `strict`. Null stays null.
    """
    parsed = F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("long"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a 64-bit whole number: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))
