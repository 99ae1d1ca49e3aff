"""Skew-tolerant window operations over ordered groups of rows.

A plain window sorts each group in a single task, and one hot key, such as a standing order, can make up a third
of a feed. ``get_latest_per_key`` reduces each group before the shuffle. ``OrderedGroups`` is for results that need
every row: it splits large groups into contiguous slices, evaluates the window per slice and propagates one summary
row between adjacent slices. The result is exact regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierforge.functions.basic import column, quoted, struct_of
from tierforge.operators.cuts import IS_CUT, SLICE, Cuts

NEXT_POSITION = "_next_position"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as lowest.

    Spark plans a filter on the first row number as a partial group limit, so each input task shuffles one row
    per key regardless of skew. Unlike ``max_by`` over a struct of the row, this also allows unused columns
    to be pruned from the scan.
    """
    descending_order = [
        (column(col) if isinstance(col, str) else col).desc_nulls_last()
        for col in order_by
    ]
    rank = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*descending_order)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class WindowScan:
    """A window computation that can be evaluated per slice and then combined.

    ``inside`` computes the result within a slice. ``summary`` aggregates a slice, given the rows' sort position.
    ``across`` derives the other slices' contribution from those summaries, and ``combine`` merges the two results.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def next_value(value: Column) -> WindowScan:
    """Build a ``lead`` scan. The next row's ``value`` must be non-null, so wrap nullable values in a struct."""
    return WindowScan(
        inside=F.lead(value).over,
        summary=lambda position: F.min_by(value, position),
        across=lambda first, window: F.lead(first).over(window),
        combine=F.coalesce,
    )


def previous_value(value: Column) -> WindowScan:
    """Build a ``lag`` scan. The previous row's ``value`` must be non-null, so wrap nullable values in a struct."""
    return WindowScan(
        inside=F.lag(value).over,
        summary=lambda position: F.max_by(value, position),
        across=lambda last, window: F.lag(last).over(window),
        combine=F.coalesce,
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a forward-fill scan: the last non-null ``value`` up to and including the current row."""
    return WindowScan(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        combine=F.coalesce,
    )


def running_max(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` up to and including the current row."""
    return _running_aggregate(F.max, value, F.greatest)


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` up to and including the current row. Summing 1 yields row numbers."""
    return _running_aggregate(
        F.sum, value, lambda current, prior: F.coalesce(current + prior, current, prior)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first), prepared for window scans."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect large groups and split them into slices. This reads the key and ordering columns up to twice.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``like``.
        """
        cuts = Cuts.find(df if like is None else like, keys, order_by)
        return cls(cuts.apply(df) if cuts else df, keys, order_by, bool(cuts))

    @classmethod
    def one_per_position(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        tie_order: Sequence[Column],
    ) -> "OrderedGroups":
        """Like ``of``, but deduplicate rows that tie on ``order_by``, keeping the last by ``tie_order``.

        Also adds the next row's ordering columns as the struct ``NEXT_POSITION``. This needs only one shuffle
        and no slice summaries, because each slice starts exactly at its cut position.
        """
        cuts = Cuts.find(df, keys, order_by)
        if cuts and cuts.has_crowded_position:
            df = get_latest_per_key(df, [*keys, *order_by], tie_order)
        groups = cls(cuts.apply(df) if cuts else df, keys, order_by, bool(cuts))
        next_position = F.lead(struct_of(order_by)).over(groups._window(*tie_order))
        with_next_df = groups.sliced.withColumn(
            NEXT_POSITION,
            F.coalesce(next_position, cuts.slice_end) if cuts else next_position,
        )
        return replace(
            groups,
            sliced=with_next_df.filter(
                ~F.col(NEXT_POSITION).eqNullSafe(struct_of(order_by))
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(IS_CUT, SLICE)

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan. Chained calls can reference these columns and reuse the same shuffle."""
        window = self._window()
        scanned_df = self.sliced.withColumns(
            {name: scan.inside(window) for name, scan in scans.items()}
        )
        if not self.has_cuts:
            return replace(self, sliced=scanned_df)

        join_condition = F.col("_carried_to") == F.when(
            F.col(IS_CUT), struct_of([*self.keys, SLICE])
        )
        # A group with n cuts has n + 1 slices, so at most 2 * MAX_CUTS rows are broadcast.
        joined_df = scanned_df.join(
            F.broadcast(self._carried(scans)), join_condition, "left"
        )
        nullable_schema = scanned_df.schema.toNullable()
        combined_columns = {
            name: scan.combine(F.col(name), F.col("_carried")[name]).cast(
                nullable_schema[name].dataType
            )
            for name, scan in scans.items()
        }
        return replace(
            self,
            sliced=joined_df.withColumns(combined_columns).drop(
                "_carried_to", "_carried"
            ),
        )

    def _window(self, *tie_order: Column) -> WindowSpec:
        # Partitioning by IS_CUT lets Spark push the filter in _carried down through the windows of earlier scans.
        slice_keys = [IS_CUT, SLICE] if self.has_cuts else []
        return Window.partitionBy(*map(quoted, self.keys), *slice_keys).orderBy(
            *map(quoted, self.order), *tie_order
        )

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """For each slice of a split group, compute the other slices' contribution to each scan."""
        keys = list(map(quoted, self.keys))
        position = struct_of(self.order)
        summary_df = (
            self.sliced.filter(F.col(IS_CUT))
            .groupBy(*keys, IS_CUT, SLICE)
            .agg(*(scan.summary(position).alias(name) for name, scan in scans.items()))
        )
        window = Window.partitionBy(*keys).orderBy(SLICE)
        carryover = F.struct(
            *(
                scan.across(F.col(name), window).alias(name)
                for name, scan in scans.items()
            )
        )
        return summary_df.select(
            struct_of([*self.keys, SLICE]).alias("_carried_to"),
            carryover.alias("_carried"),
        )


def _running_aggregate(
    aggregate: Callable[[Column], Column], value: Column, combine: Callable
) -> WindowScan:
    return WindowScan(
        inside=lambda window: aggregate(value).over(_cumulative_window(window, 0)),
        summary=lambda _: aggregate(value),
        across=lambda partial, window: aggregate(partial).over(
            _cumulative_window(window, -1)
        ),
        combine=combine,
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
