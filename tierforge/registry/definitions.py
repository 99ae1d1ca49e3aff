"""Registered layer definitions and their rules: assembly, validation and lineage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import blank_to_null, is_true, null_to_empty, split_list
from tierforge.operators.columns import add_missing_columns, list_violations
from tierforge.operators.graph import transitive_closure
from tierforge.operators.lookups import join_lookup, flag_matches, anti_join
from tierforge.operators.ordering import get_latest_per_key
from tierforge.plans.layers import (
    KEYED_LOAD_TYPES,
    MATERIALIZATIONS,
    MATERIALIZED_VIEW,
    SILVER_MODE_OF_LOAD_TYPE,
    VIEW,
    WATERMARKED_LOAD_TYPES,
)

SCOPE = ("pipeline_id", "environment")
LAYER_KEY = (*SCOPE, "layer_name")
# A layer's rules are shared across all environments.
RULE_KEY = ("pipeline_id", "layer_name")


def get_latest_definitions(
    definitions_df: DataFrame, keys: Sequence[str] = LAYER_KEY
) -> DataFrame:
    """Return the latest definition per key. The table also retains superseded registrations."""
    return get_latest_per_key(definitions_df, keys, ["created_at", "definition_id"])


def get_layers_by_table(definitions_df: DataFrame, table_column: str) -> DataFrame:
    """Return the environment, load mode and source of each target table, with its name in ``table_column``."""
    layers_df = get_latest_definitions(definitions_df, ["target_table"])
    return layers_df.select(
        F.col("target_table").alias(table_column),
        "environment",
        "dlt_mode",
        "source_table",
    )


def assemble(definitions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each layer's latest definition, with delimited lists split into arrays and rules collected in order.

    A layer's only SQL rule becomes ``sql_transform`` if it has no output view; otherwise SQL rules go in ``sql_steps``.
    """

    def collect_sorted_rules(transform_type: str, *fields: str) -> Column:
        sortable_rule = F.struct(
            "rule_order", "rule_id", F.struct(*fields).alias("rule")
        )
        return F.sort_array(
            F.collect_list(
                F.when(F.col("transform_type") == transform_type, sortable_rule)
            )
        )["rule"]

    aggregations = {
        "sql_steps": collect_sorted_rules(
            "sql", "step_name", "sql_query", "output_view_name"
        ),
        "mappings": collect_sorted_rules("column", "target_column", "transform_rule"),
        "custom_transforms": collect_sorted_rules(
            "custom", "step_name", "custom_module", "custom_fn"
        ),
    }
    grouped_rules = add_missing_columns(rules_df, "custom_module string").groupBy(
        *RULE_KEY
    )
    layer_rules_df = grouped_rules.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    layers_df = join_lookup(
        get_latest_definitions(definitions_df), layer_rules_df, RULE_KEY
    )
    layers_df = layers_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in aggregations}
    )
    first_step = F.get("sql_steps", 0)
    is_single_query = (F.size("sql_steps") == 1) & (
        null_to_empty(first_step["output_view_name"]) == ""
    )
    return layers_df.withColumns(
        {
            "key_columns": split_list("merge_keys"),
            "depends_on": split_list("depends_on"),
            "sql_transform": F.when(is_single_query, first_step["sql_query"]),
            "sql_steps": F.when(is_single_query, F.array()).otherwise(
                F.col("sql_steps")
            ),
        }
    )


def find_definition_errors(definitions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row for each invalid setting or unresolved reference in each layer."""
    sql_rule_keys_df = rules_df.filter(
        (F.col("transform_type") == "sql") & ~_is_blank("sql_query")
    ).select(*RULE_KEY)
    flagged_df = flag_matches(
        with_source_flag(get_latest_definitions(definitions_df)),
        sql_rule_keys_df,
        "has_sql",
    )
    is_missing_sql = (F.col("layer_type") == "spark") & ~F.col("has_sql")
    return list_violations(
        flagged_df,
        LAYER_KEY,
        build_setting_error_conditions() | {"no_sql": is_missing_sql},
    )


def with_source_flag(layers_df: DataFrame) -> DataFrame:
    """Add ``has_source``: whether a bronze or silver layer of the same pipeline writes the layer's source table."""
    sources_df = layers_df.filter(_is_bronze_or_silver()).select(
        *SCOPE, F.col("target_table").alias("source_table")
    )
    return flag_matches(layers_df, sources_df, "has_source")


def build_setting_error_conditions() -> dict[str, Column]:
    """Map error codes to conditions that detect invalid settings in the output of ``with_source_flag``."""
    is_bronze = _is_in("dlt_mode", "bronze")
    is_gold = F.col("layer_type") == "spark"
    return {
        "no_path": is_bronze & _is_blank("source_path"),
        "bad_load_type": is_bronze & ~_is_in("load_type", *SILVER_MODE_OF_LOAD_TYPE),
        "unknown_source": ~is_bronze & ~F.col("has_source"),
        "no_keys": _is_blank("merge_keys") & _is_in("load_type", *KEYED_LOAD_TYPES),
        "no_watermark": _is_blank("watermark_col")
        & (_is_bronze_or_silver() | _is_in("load_type", *WATERMARKED_LOAD_TYPES)),
        "bad_materialization": is_gold & ~_is_in("materialization", *MATERIALIZATIONS),
        "view_not_full": is_gold
        & _is_in("materialization", VIEW, MATERIALIZED_VIEW)
        & ~_is_in("load_type", "full"),
    }


def missing_tables(definitions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the bronze and silver layers whose target table has no commit history."""
    required_df = (
        get_latest_definitions(definitions_df)
        .filter(_is_bronze_or_silver())
        .select(*LAYER_KEY, "target_table", "dlt_mode")
    )
    return anti_join(
        required_df, history_df.select(F.col("table_name").alias("target_table"))
    )


def trace_gold_tables(definitions_df: DataFrame) -> DataFrame:
    """Return the lineage of each gold table: its upstream silver table, bronze table and landing path."""
    layers_df = get_latest_definitions(definitions_df, [*SCOPE, "target_table"])

    def build_parent_lookup(alias: str) -> DataFrame:
        parent_struct = F.struct(
            "target_table", "dlt_mode", "source_table", "source_path"
        ).alias(alias)
        return layers_df.filter(_is_bronze_or_silver()).select(
            *SCOPE, F.col("target_table").alias("source_table"), parent_struct
        )

    join_keys = [*SCOPE, "source_table"]
    with_parent_df = join_lookup(
        layers_df.filter(F.col("layer_type") == "spark"),
        build_parent_lookup("parent"),
        join_keys,
    )
    with_parent_source_df = with_parent_df.withColumn(
        "source_table", F.col("parent.source_table")
    )
    lineage_df = join_lookup(
        with_parent_source_df, build_parent_lookup("grandparent"), join_keys
    )
    has_bronze_parent = _is_in("parent.dlt_mode", "bronze")
    bronze_layer = F.when(has_bronze_parent, F.col("parent")).otherwise(
        F.col("grandparent")
    )
    return lineage_df.select(
        *SCOPE,
        F.col("target_table").alias("gold_table"),
        F.when(has_bronze_parent, "bronze_to_gold")
        .when(F.col("parent").isNotNull(), "silver_to_gold")
        .alias("stage"),
        F.when(~has_bronze_parent, F.col("parent.target_table")).alias("silver_table"),
        bronze_layer["target_table"].alias("bronze_table"),
        bronze_layer["source_path"].alias("source_path"),
    )


def find_upstream_layers(definitions_df: DataFrame) -> DataFrame:
    """Return each layer's direct and transitive dependencies across all pipelines in its environment."""
    layers_df = get_latest_definitions(definitions_df)
    edges_df = layers_df.select(
        "environment",
        "layer_name",
        F.explode(split_list("depends_on")).alias("upstream_name"),
    )
    upstream_df = transitive_closure(
        edges_df, "layer_name", "upstream_name", scope=["environment"]
    )
    registered_df = definitions_df.select(
        "environment", F.col("layer_name").alias("upstream_name")
    )
    return flag_matches(upstream_df, registered_df, "is_registered")


def _is_bronze_or_silver() -> Column:
    """Return a condition that matches bronze and silver layers."""
    return F.col("layer_type") == "dlt"


def _is_blank(column_name: str) -> Column:
    return blank_to_null(column_name).isNull()


def _is_in(column_name: str, *values: str) -> Column:
    return is_true(F.col(column_name).isin(*values))
