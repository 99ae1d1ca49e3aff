"""Range-partition skewed groups that are too large for one task into slices.

Slice boundaries are estimated by sampling. The sample affects only how work is distributed, never which rows
are processed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tierforge.functions.basic import is_true, named_struct, quoted, struct_of
from tierforge.session import MIN_SLICE_ROWS

# Whether a row's group is split, and its slice index, which increases with the row's sort position.
IS_CUT = "_is_cut"
SLICE = "_slice"
# Caps the number of boundaries embedded in the query plan as literals. Beyond this limit, slices get larger.
MAX_CUTS = 65_536
_SAMPLES_PER_SLICE = 32
# Slices are hash-partitioned, so several are needed per shuffle partition to balance the load.
_SLICES_PER_PARTITION = 8
_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries. ``places`` holds the key and position of the row that starts each slice, sorted, as JSON.

    Rows with the same position cannot be split. ``has_crowded_position`` is true if such rows would fill a slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    places: list[str]
    place_type: DataType
    key_hashes: set[int]
    has_crowded_position: bool

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Cuts | None":
        """Find boundaries for slices much smaller than an average shuffle partition.

        Return ``None`` if no group is large enough to split.
        """
        spark, row_count = df.sparkSession, df.count()
        num_slices = min(
            _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
            MAX_CUTS // 2,
        )
        rows_per_slice = max(MIN_SLICE_ROWS.of(spark), row_count // num_slices)
        if row_count <= rows_per_slice:
            return None
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        samples = df.sample(stride / rows_per_slice, seed=0).select(
            _place(keys, order_by).alias("place")
        )
        row_number = F.row_number().over(
            Window.partitionBy("place.key").orderBy("place.position")
        )
        candidates = samples.withColumn("number", row_number).filter(
            F.col("number") % stride == 0
        )
        boundary_type = samples.schema["place"].dataType
        boundary_json = F.to_json("place", _PRECISE_TIMESTAMP_OPTIONS)
        can_round_trip = F.from_json(
            boundary_json, boundary_type, _PRECISE_TIMESTAMP_OPTIONS
        ) == F.col("place")
        boundaries = (
            candidates.filter(can_round_trip)
            .orderBy("place")
            .select(boundary_json, F.xxhash64("place.key"))
            .take(MAX_CUTS)
        )
        if not boundaries:
            return None
        key_hashes = dict(boundaries)
        return cls(
            keys,
            order_by,
            list(key_hashes),
            boundary_type,
            set(key_hashes.values()),
            len(key_hashes) < len(boundaries),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``IS_CUT`` flag and the ``SLICE`` index, which counts the boundaries at or before the row.

        The binary search uses one projection per level so that it stays within Spark codegen.
        """
        is_cut = F.expr(
            f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({', '.join(map(str, self.key_hashes))})"
        )
        sort_key = F.when(is_cut, _place(self.keys, self.order))
        df = df.withColumns({IS_CUT: is_cut, SLICE: F.lit(0), "_place": sort_key})
        for level in reversed(range(len(self.places).bit_length())):
            midpoints = self._literal(self.places[2**level - 1 :: 2 ** (level + 1)])
            is_upper_half = is_true(F.col("_place") >= F.get(midpoints, F.col(SLICE)))
            df = df.withColumn(SLICE, 2 * F.col(SLICE) + is_upper_half.cast("int"))
        return df.drop("_place")

    @property
    def slice_end(self) -> Column:
        """The start position of the next slice in the row's group, or null in the group's last slice."""
        next_boundary = F.get(self._literal(self.places), F.col(SLICE))
        return F.when(
            F.col(IS_CUT) & (next_boundary["key"] == struct_of(self.keys)),
            next_boundary["position"],
        )

    def _literal(self, boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.place_type),
            _PRECISE_TIMESTAMP_OPTIONS,
        )


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return named_struct(key=struct_of(keys), position=struct_of(order_by))
