"""Joins between change feeds."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.errors import ConfigError
from tierforge.functions.basic import column, quoted
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.fan_out import join_many_to_many
from tierforge.operators.merge import content_hash
from tierforge.operators.ordering import (
    OrderedGroups,
    last_non_null,
    get_latest_per_key,
)

_IDENTIFIER_PATTERN = r"(?:\w+|`[^`]+`)"
_EQUALITY_PATTERN = re.compile(
    rf"\s*(({_IDENTIFIER_PATTERN})\.{_IDENTIFIER_PATTERN})\s*==?\s*(({_IDENTIFIER_PATTERN})\.{_IDENTIFIER_PATTERN})\s*"
)


class JoinSide(NamedTuple):
    """An aliased join input. Every side except the first requires a SQL join condition in ``on``."""

    rows: DataFrame
    alias: str
    on: str | None = None


def join_sides(
    sides: Sequence[JoinSide],
    join_type: str = "inner",
    columns: Sequence[str] = (),
    is_to_one: bool = False,
) -> DataFrame:
    """Join the sides from left to right and select the SQL expressions in ``columns`` (all columns by default).

    Many-to-many join keys are distributed across tasks. Set ``is_to_one`` if each row has at most one match,
    in which case adaptive query execution (AQE) handles skewed keys on its own.
    """
    first_side, *other_sides = sides
    if aliases_without_condition := [side.alias for side in other_sides if not side.on]:
        raise ConfigError(
            f"'{alias}' is joined without a condition"
            for alias in aliases_without_condition
        )
    joined_df = first_side.rows.alias(first_side.alias)
    for side in other_sides:
        join_keys = (
            []
            if is_to_one
            else [
                (F.expr(left), F.expr(right))
                for left, right in parse_equi_join_keys(side.on, side.alias)
            ]
        )
        joined_df = join_many_to_many(
            joined_df,
            side.rows.alias(side.alias),
            join_keys,
            F.expr(side.on),
            join_type,
        )
    return joined_df.selectExpr(*(columns or build_select_expressions(sides)))


def parse_equi_join_keys(condition: str, alias: str) -> list[tuple[str, str]]:
    """Extract qualified equi-join key pairs from a simple conjunction, with the column from ``alias`` second."""
    if re.search(r"""(?i)\b(?:OR|CASE|BETWEEN)\b|[('"]|--|/\*""", condition):
        return []
    matches = filter(
        None, map(_EQUALITY_PATTERN.fullmatch, re.split(r"(?i)\bAND\b", condition))
    )
    key_pairs = (
        {match[i + 1].strip("`").lower() == alias.lower(): match[i] for i in (1, 3)}
        for match in matches
    )
    return [(pair[False], pair[True]) for pair in key_pairs if len(pair) == 2]


def join_incremental(
    sides: Sequence[JoinSide], new_rows: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the rows that ``new_rows``, keyed by alias, add to the inner join of ``sides``.

    At least one side must have new rows. Each side's new rows are joined with the updated sides before it and the
    original sides after it, so no match is emitted twice.
    """
    sides, join_deltas = list(sides), []
    for index, side in enumerate(sides):
        if (new_df := new_rows.get(side.alias)) is not None:
            join_deltas.append(
                join_sides(
                    [*sides[:index], side._replace(rows=new_df), *sides[index + 1 :]],
                    "inner",
                    columns,
                )
            )
            sides[index] = side._replace(rows=side.rows.unionByName(new_df))
    return reduce(DataFrame.unionByName, join_deltas)


def join_as_of(
    facts: DataFrame,
    changes: DataFrame,
    spec: ChangeSpec,
    fact_time_column: str,
    output_column: str = "version",
) -> DataFrame:
    """Join each fact to the change in effect for its key at ``fact_time_column``, as the struct ``output_column``.

    The struct is null before the key's first change and after a delete. Both inputs must use the same key
    column names. A range join would compare every fact with every version of its key, so this instead
    unions the inputs into one timeline per key and forward-fills the latest change onto each fact.
    """
    keys = list(map(quoted, spec.keys))
    time_column = spec.sequence_by[0]
    valid_df = changes.filter(spec.is_usable)

    def to_version_events(df: DataFrame) -> DataFrame:
        version = F.struct(
            F.when(~spec.is_delete, F.struct(*map(quoted, changes.columns))).alias(
                "row"
            )
        )
        return df.select(
            *keys, column(time_column).alias("_time"), version.alias("_version")
        )

    # Changes have a null _spread, so they sort before facts with the same timestamp.
    # _spread also allows those facts to be split across slices.
    fact_events_df = facts.select(
        *keys,
        column(fact_time_column).alias("_time"),
        content_hash(facts.schema).alias("_spread"),
        F.struct(*map(quoted, facts.columns)).alias("_fact"),
    )
    deduplicated_df = get_latest_per_key(
        valid_df, [*spec.keys, time_column], spec.total_order(changes.schema)
    )
    timeline = OrderedGroups.of(
        fact_events_df.unionByName(
            to_version_events(deduplicated_df), allowMissingColumns=True
        ),
        spec.keys,
        ["_time", "_spread"],
        like=fact_events_df.unionByName(
            to_version_events(valid_df), allowMissingColumns=True
        ),
    )
    filled_df = timeline.scan(_found=last_non_null(F.col("_version"))).rows
    return filled_df.filter(F.col("_fact").isNotNull()).select(
        "_fact.*", F.col("_found.row").alias(output_column)
    )


def build_select_expressions(sides: Sequence[JoinSide]) -> list[str]:
    """Build SQL select expressions for all columns, prefixing duplicate names with their side's alias."""
    expressions, used_names = [], set()
    for side in sides:
        for name in side.rows.columns:
            output_name = f"{side.alias}_{name}" if name.lower() in used_names else name
            used_names.add(output_name.lower())
            expressions.append(
                f"{quoted(side.alias)}.{quoted(name)} AS {quoted(output_name)}"
            )
    return expressions
