"""Binary encodings for primitive keys and values: UTF-8 strings and IEEE 754 doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_SIZE = 8


def encode_text(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes to a string, returning null if they are malformed."""
    return F.try_validate_utf8(data.cast("string"))


def encode_double(number: Column) -> Column:
    """Encode a double as eight big-endian bytes."""
    bits = _call_java_method("java.lang.Double", "doubleToLongBits", number).cast(
        "long"
    )
    return F.when(
        number.isNotNull(), F.unhex(F.lpad(F.hex(bits), 2 * DOUBLE_SIZE, "0"))
    )


def decode_double(data: Column) -> Column:
    """Decode eight big-endian bytes to a double, returning null for any other length."""
    bits = F.conv(F.hex(data), 16, -10).cast("long")
    number = _call_java_method("java.lang.Double", "longBitsToDouble", bits).cast(
        "double"
    )
    return F.when(F.length(data) == DOUBLE_SIZE, number)


def _call_java_method(class_name: str, method: str, argument: Column) -> Column:
    # Spark SQL has no bit-preserving cast for doubles; reflection keeps the conversion in the JVM.
    return F.reflect(F.lit(class_name), F.lit(method), argument)
