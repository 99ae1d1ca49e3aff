"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import all_of, all_not_null, column


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup that is unique by ``on``, allowing adaptive query execution (AQE) to split hot keys.

    Spark splits a skewed partition only if it shuffled both sides for the join itself and nothing downstream
    relies on its partitioning. A plain join before or after an aggregation reuses the partitioning by ``on``,
    leaving a hot key in a single task. A null-safe comparison is partitioned differently, which avoids both
    cases. Null keys still never match, because they are filtered out of the lookup.
    """
    key_aliases = {name: f"_lookup_key_{index}" for index, name in enumerate(on)}
    renamed_df = lookup_df.filter(all_not_null(on)).withColumnsRenamed(key_aliases)
    join_condition = all_of(
        column(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(renamed_df, join_condition, how).drop(*key_aliases.values())


def prepare_lookup_for_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a freshly aggregated lookup so AQE can handle skew in a downstream join. See ``join_lookup``."""
    return lookup_df.hint("rebalance")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, joining on all columns of ``keys_df``."""
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_anti")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for the rows ``semi_join`` would return."""
    flagged_df = join_lookup(
        df, keys_df.distinct().withColumn(flag_column, F.lit(True)), keys_df.columns
    )
    return flagged_df.withColumn(flag_column, F.col(flag_column).isNotNull())
