"""Helpers for building records that conform to a schema and finding missing required fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.schemas import Field, RecordSchema


def cast_with_default(value: Column, field: Field, *, strict: bool = False) -> Column:
    """Cast `value` to the field's type, replacing null with the field's default.

    A missing required field stays null, or fails the job if `strict`.
    """
    fallback = F.lit(field.default)
    if strict and field.default is None:
        fallback = F.raise_error(F.lit(f"required field {field.name} is not set"))
    return F.coalesce(value.cast(field.spark_type), fallback.cast(field.spark_type))


def build_record(schema: RecordSchema, /, **values: Column) -> Column:
    """Build a struct for `schema` from named field values, using defaults for omitted fields."""
    unknown = values.keys() - {field.name for field in schema.fields}
    if unknown:
        raise ValueError(f"{schema.name} has no field {', '.join(sorted(unknown))}")
    return F.struct(
        *(
            cast_with_default(values.get(f.name, F.lit(None)), f).alias(f.name)
            for f in schema.fields
        )
    )


def with_defaults(
    record: Column, schema: RecordSchema, *, strict: bool = False
) -> Column:
    """Fill the null fields of `record` with their defaults. A null record stays null."""
    fields = (
        cast_with_default(record[f.name], f, strict=strict).alias(f.name)
        for f in schema.fields
    )
    return F.when(record.isNotNull(), F.struct(*fields))


def missing_fields(record: Column, schema: RecordSchema) -> Column:
    """Return the missing required field names, comma-separated in schema order, or '' if none.

    A null record is a tombstone and has no missing fields.
    """
    names = (
        F.when(record.isNotNull() & record[field.name].isNull(), field.name)
        for field in schema.fields
        if field.default is None
    )
    return F.concat_ws(",", *names)
