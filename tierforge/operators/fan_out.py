"""Many-to-many joins with salting for skewed keys.

Adaptive query execution splits partitions by input size and does not account for join fan-out. This module first
counts rows per key on both sides, then spreads each skewed key's row pairs over a salt grid whose cells are
distributed across tasks. Salting affects only how work is distributed, not the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import all_of
from tierforge.session import MIN_SLICE_ROWS, cached, create_local_dataframe

# Cells are hash-partitioned, so several are needed per shuffle partition to balance the load.
_CELLS_PER_PARTITION = 16


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[Column, Column]],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Run ``left.join(right, condition, how)``, salting skewed keys.

    ``condition`` must imply that each pair of join keys in ``keys`` is equal.
    """
    keys = [
        pair
        for pair in keys
        if left.select(pair[0]).dtypes[0][1] == right.select(pair[1]).dtypes[0][1]
    ]
    if not keys or how == "full":
        return left.join(right, condition, how)
    left_keys, right_keys = zip(*keys, strict=True)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grids = _plan_salt_grids(
        _count_by_key_hash(left, left_keys, "left").join(
            _count_by_key_hash(right, right_keys, "right"), "_hash"
        ),
        num_partitions,
        how,
    )
    if not grids:
        return left.join(right, condition, how)
    grids = F.broadcast(
        create_local_dataframe(
            left.sparkSession, grids, "_hash bigint, _height int, _width int"
        )
    )
    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))

    def add_salt_columns(df: DataFrame, join_keys: Sequence[Column]) -> DataFrame:
        salted = df.withColumn("_salt", F.xxhash64(F.struct("*").cast("string")))
        return salted.join(grids, F.xxhash64(*join_keys) == F.col("_hash"), "left")

    row_start = F.pmod("_salt", height) * width
    column_start = F.pmod("_salt", width)
    row_cells = F.sequence(row_start, row_start + width - 1)
    column_cells = F.sequence(column_start, height * width - 1, width)
    temp_columns = ("_salt", "_hash", "_height", "_width")
    left = (
        add_salt_columns(left, left_keys)
        .withColumn("_cell", F.explode(row_cells))
        .drop(*temp_columns)
    )
    right = (
        add_salt_columns(right, right_keys)
        .withColumn("_same_cell", F.explode(column_cells))
        .drop(*temp_columns)
    )
    # An explicit partition count prevents AQE from coalescing the small partitions.
    repartitioned = left.repartition(num_partitions, *left_keys, "_cell")
    return repartitioned.join(
        right, condition & (F.col("_cell") == F.col("_same_cell")), how
    ).drop("_cell", "_same_cell")


def _count_by_key_hash(
    df: DataFrame, keys: Sequence[Column], count_column: str
) -> DataFrame:
    non_null_df = df.filter(all_of(key.isNotNull() for key in keys))
    return non_null_df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(
        F.count("*").cast("double").alias(count_column)
    )


def _plan_salt_grids(
    key_counts: DataFrame, num_partitions: int, how: str
) -> list[dict]:
    """Compute salt grid dimensions for each key that produces more row pairs than fit in one cell.

    The number of such keys is always less than the target cell count.
    """
    pair_count = F.col("left") * F.col("right")
    with cached(key_counts):
        total_pairs, max_pairs = key_counts.agg(
            F.sum(pair_count), F.max(pair_count)
        ).first()
        pairs_per_cell = max(
            (total_pairs or 0) / (_CELLS_PER_PARTITION * num_partitions),
            MIN_SLICE_ROWS.of(key_counts.sparkSession),
        )
        skewed_keys = (
            key_counts.filter(pair_count > pairs_per_cell).collect()
            if (max_pairs or 0) > pairs_per_cell
            else []
        )
    grids = []
    for key_hash, left_count, right_count in skewed_keys:
        num_cells = math.ceil(left_count * right_count / pairs_per_cell)
        # Square cells minimize row replication. The preserved side of an outer join must never be replicated.
        height = {"left": num_cells, "right": 1}.get(
            how, min(math.ceil(left_count / math.sqrt(pairs_per_cell)), num_cells)
        )
        grids.append(
            {
                "_hash": key_hash,
                "_height": height,
                "_width": math.ceil(num_cells / height),
            }
        )
    return grids
