"""Change data capture (CDC): order a change feed and derive the current row per key (SCD Type 1).

Results depend only on the set of changes. They are unaffected by arrival order, batch boundaries and
duplicate deliveries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.functions.basic import all_not_null, column, is_true, struct_of
from tierforge.operators.merge import HIDDEN, content_hash, filter_visible_rows
from tierforge.operators.ordering import get_latest_per_key


@dataclass(frozen=True)
class ChangeSpec:
    """Defines the keys, ordering and delete semantics of a change feed.

    Changes to a key are ordered by ``sequence_by``, nulls first. A change is ignored if any key column or
    the first sequence column is null. Changes with equal sequence values are duplicates, and the one with the
    highest ``tie_breakers`` is kept; without tie breakers, a content hash is used. A change is a delete
    if the SQL ``delete_condition`` is true. ``tracked_columns`` limits history to changes in those
    columns; by default every change creates a new version.
    """

    keys: tuple[str, ...] = ()
    sequence_by: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = ()
    delete_condition: str | None = None
    tracked_columns: tuple[str, ...] = ()

    @property
    def is_usable(self) -> Column:
        return all_not_null([*self.keys, self.sequence_by[0]])

    @property
    def has_watermark(self) -> Column:
        return all_not_null(self.sequence_by[:1])

    @property
    def is_delete(self) -> Column:
        return (
            is_true(F.expr(self.delete_condition))
            if self.delete_condition
            else F.lit(False)
        )

    @property
    def position(self) -> Column:
        return self.as_position(struct_of(self.sequence_by))

    def as_position(self, sequence_struct: Column) -> Column:
        """Convert a struct of sequence columns to the version bound format, unwrapping a single-field struct."""
        return (
            sequence_struct
            if len(self.sequence_by) > 1
            else sequence_struct[self.sequence_by[0]]
        )

    def tie_order(
        self, schema: StructType, get_column: Callable[[str], Column] = column
    ) -> list[Column]:
        return list(map(get_column, self.tie_breakers)) or [
            content_hash(schema, get_column)
        ]

    def total_order(
        self, schema: StructType, get_column: Callable[[str], Column] = column
    ) -> list[Column]:
        return [*map(get_column, self.sequence_by), *self.tie_order(schema, get_column)]


def get_latest_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change per key. Deletes are kept as tombstones so late-arriving data cannot restore a key."""
    latest_changes = get_latest_per_key(
        changes.filter(spec.is_usable), spec.keys, spec.total_order(changes.schema)
    )
    return latest_changes.withColumn(HIDDEN, spec.is_delete)


def get_current_rows(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change per key, excluding deleted keys."""
    return filter_visible_rows(get_latest_changes(changes, spec))
