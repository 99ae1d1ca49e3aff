"""DataFrame helpers shared by several operators: prefix sums, size-checked broadcasts and hash bucket counts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.words import iter_text_slices
from tierforge.session import create_local_dataframe
from tierforge.tables.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of a materialized DataFrame and add a broadcast hint if it is small enough.

    Larger inputs use a shuffle join, where adaptive query execution handles skewed keys. The result is the same.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(df[name]), F.lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **sum_columns: str
) -> DataFrame:
    """For each ``name=column``, add the exclusive prefix sum of that non-null column, ordered by ``order``.

    Rows are range-partitioned and each partition is summed independently. The driver collects only partition totals.
    """
    partitioned = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )

    def add_local_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(sum_columns, 0)
        for batch in batches:
            for name, column in sum_columns.items():
                sums = np.cumsum(
                    np.concatenate([[running_totals[name]], batch[column].to_numpy()])
                )
                batch, running_totals[name] = (
                    batch.append_column(name, pa.array(sums[:-1])),
                    sums[-1],
                )
            yield batch

    schema_df = partitioned.withColumns(
        {
            name: F.col(column) + F.lit(0).cast("long")
            for name, column in sum_columns.items()
        }
    )
    local_sums = materialize(partitioned.mapInArrow(add_local_sums, schema_df.schema))
    totals = local_sums.groupBy("_range").agg(
        *(F.sum(column).alias(f"_{name}") for name, column in sum_columns.items())
    )
    offsets, cumulative = [], dict.fromkeys(totals.columns[1:], 0)
    for total in sorted(totals.collect()):
        offsets.append({"_range": total["_range"], **cumulative})
        cumulative = {name: value + total[name] for name, value in cumulative.items()}
    joined = local_sums.join(
        F.broadcast(create_local_dataframe(rows.sparkSession, offsets, totals.schema)),
        "_range",
    )
    return joined.withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in sum_columns}
    ).drop(*totals.columns)


def count_hashes(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], num_counters: int
) -> np.ndarray:
    """Count the hashes of all texts in a fixed number of counters. Each task emits at most one row per counter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                np.add.at(
                    counts,
                    get_counter_indices(
                        hash_fn(batch["text"][row_slice]), num_counters
                    ),
                    1,
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "counter long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_counters, np.int64)
    totals[merged_counts["counter"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def get_counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map each hash to a counter index by scaling its upper 32 bits to ``[0, num_counters)``."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_counters) >> np.uint64(32)).view(
        np.int64
    )
