"""Reconcile gold tables against their silver sources, by row count or by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import column, quoted
from tierforge.operators.lookups import join_lookup

PENDING = "PENDING"
PASS = "PASS"
FAIL = "FAIL"
UNKNOWN = "UNKNOWN"
GOLD_FAILED = "GOLD_FAILED"
DEFAULT_TOLERANCE_PCT = 0.0


def verdict(
    silver_count: Column, gold_count: Column, tolerance_pct: Column
) -> dict[str, Column]:
    """Build the ``count_diff_pct`` (as a percentage of silver) and ``reconciliation_status`` columns."""
    abs_diff = F.abs(silver_count - gold_count)
    diff_pct = F.when(abs_diff == 0, 0.0).when(
        abs_diff > 0,
        F.coalesce(F.try_divide(100.0 * abs_diff, silver_count), F.lit(100.0)),
    )
    status = (
        F.when(diff_pct <= tolerance_pct, PASS)
        .when(diff_pct > tolerance_pct, FAIL)
        .otherwise(UNKNOWN)
    )
    return {"count_diff_pct": diff_pct, "reconciliation_status": status}


def build_pending_checks(lineage: DataFrame, write_counts: DataFrame) -> DataFrame:
    """Build a pending check per gold table in ``lineage``, with its bronze rows written and silver rows touched."""
    for tier, count_column in (("bronze", "rows_written"), ("silver", "rows_touched")):
        tier_counts = write_counts.selectExpr(
            f"table_name AS {tier}_table", f"{count_column} AS {tier}_count"
        )
        lineage = join_lookup(lineage, tier_counts, [f"{tier}_table"])
    return lineage.withColumn("reconciliation_status", F.lit(PENDING))


def compare_counts(
    silver: DataFrame,
    gold: DataFrame,
    by: Sequence[str] = (),
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
) -> DataFrame:
    """Reconcile silver and gold row counts per group. A single aggregation avoids the need for a null-safe join."""
    group_columns = list(map(quoted, by))
    combined = silver.select(*group_columns, F.lit(True).alias("_is_silver")).union(
        gold.select(*group_columns, F.lit(False))
    )
    counts = combined.groupBy(*group_columns).agg(
        F.count_if("_is_silver").alias("silver_agg_count"),
        F.count_if(~F.col("_is_silver")).alias("gold_count"),
    )
    return counts.withColumns(
        verdict(F.col("silver_agg_count"), F.col("gold_count"), F.lit(tolerance_pct))
    )


def compare_keys(
    silver: DataFrame, gold: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the keys that are ``missing``, ``surplus`` or ``stale`` (by the ``version`` column) in gold."""

    def select_key_versions(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*map(quoted, keys), F.struct(column(version)).alias(alias))

    silver_struct = F.col("_silver")
    gold_struct = F.col("_gold")
    difference = (
        F.when(gold_struct.isNull(), "missing")
        .when(silver_struct.isNull(), "surplus")
        .otherwise("stale")
    )
    joined = select_key_versions(silver, "_silver").join(
        select_key_versions(gold, "_gold"), list(keys), "full"
    )
    return joined.filter(~silver_struct.eqNullSafe(gold_struct)).select(
        *map(quoted, keys),
        difference.alias("difference"),
        silver_struct[version].alias(f"silver_{version}"),
        gold_struct[version].alias(f"gold_{version}"),
    )
