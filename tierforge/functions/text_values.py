"""Strict parsing of strings into typed values and CSV fields.

Spark's casts are lenient: they trim whitespace, accept ``2024`` as a date and round ``1.005`` to ``1.01``. Ingestion
must detect such values rather than coerce them, so strings are validated against the type's format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tierforge.functions.basic import matches

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Pattern for feeds whose timestamps must be exactly yyyy-MM-dd HH:mm:ss.
TIMESTAMP_SECONDS_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"


def parse_text(text: Column, data_type: DataType, pattern: str | None = None) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. ``pattern`` overrides the type's default regex."""
    validation_pattern = pattern or _default_pattern(data_type)
    value = text.try_cast(data_type)
    return (
        F.when(matches(text, validation_pattern), value)
        if validation_pattern
        else value
    )


def count_or_zero(text: Column) -> Column:
    """Parse a log counter as a 64-bit integer, defaulting to 0 if it is null or invalid."""
    return F.coalesce(parse_text(text, LongType()), F.lit(0))


def csv_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into unquoted, untrimmed fields, returning null if the quoting is malformed."""
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'"(?:[^"]++|"")*+"|[^"{separator_pattern}]*+'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(f"{separator_pattern}({field_pattern})")
    )
    unquoted_fields = F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    is_well_formed = matches(
        line, f"(?:{field_pattern})(?:{separator_pattern}(?:{field_pattern}))*+"
    )
    # Fast path: Spark skips the regex engine when splitting on a literal character.
    split_fields = F.split(line, separator if separator in ",;" else separator_pattern)
    return F.when(~line.contains('"'), split_fields).when(
        is_well_formed, unquoted_fields
    )


def _default_pattern(data_type: DataType) -> str | None:
    match data_type:
        case IntegralType():
            return r"-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            integer_pattern = (
                f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
            )
            return (
                rf"-?{integer_pattern}(?:\.[0-9]{{1,{scale}}})?"
                if scale
                else f"-?{integer_pattern}"
            )
        case FractionalType():
            return r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
        case BooleanType():
            return "(?i:true|false)"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,9}})?Z?"
        case TimestampType():
            return rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,9}})?(?:Z|[+-][0-9]{{2}}:?[0-9]{{2}})?"
    return None
