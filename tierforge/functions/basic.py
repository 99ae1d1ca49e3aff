"""Helpers for identifiers, predicates, config string parsing and timestamps."""

import hashlib
import json
import operator
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted values for boolean flags (case-insensitive).
TRUE_STRINGS = ("y", "yes", "true", "1")
FALSE_STRINGS = ("n", "no", "false", "0")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def digest(value: object) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]


def column(name: str) -> Column:
    """Reference a column by its literal name, since source column names can contain dots and slashes."""
    return F.col(quoted(name))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    return all_of(column(name).isNotNull() for name in column_names)


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def struct_of(column_names: Iterable[str]) -> Column:
    """Combine columns into a struct, which compares field by field. Nulls sort first and compare equal."""
    return F.struct(*map(quoted, column_names))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces from ``text``, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-empty items, in order. Null yields an empty array."""
    items = F.split(F.trim(null_to_empty(text)), " *, *")
    return F.array_remove(items, "")


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean flag, returning null for unrecognized values."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns, truncated toward zero."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")
