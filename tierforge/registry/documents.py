"""Build JSON config documents from layer definitions and parse them back into rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import (
    blank_to_null,
    is_true,
    named_struct,
    null_to_empty,
    split_list,
)
from tierforge.functions.json_values import parse_object
from tierforge.functions.paths import CONFIG_TIMESTAMP_FORMAT
from tierforge.operators.columns import add_missing_columns
from tierforge.operators.lookups import join_lookup
from tierforge.operators.ordering import OrderedGroups, previous_value
from tierforge.plans.layers import HISTORY, MATERIALIZED_VIEW, TABLE, UPSERT
from tierforge.registry.definitions import LAYER_KEY, SCOPE, assemble
from tierforge.registry.dictionaries import STANDARD_HINT_TYPES, standard_hints
from tierforge.registry.onboarding import entity_name
from tierforge.tables.scratch import materialize

_EXPECTATIONS_SCHEMA = "array<struct<name: string, constraint: string, action: string>>"
# Optional columns of the definitions table. With a ``source_type`` of ``table`` or ``jdbc``,
# a bronze layer's ``source_path`` holds its database table name.
OPTIONAL_SETTINGS_SCHEMA = f"""
    file_format string, infer_schema boolean, archive_after_days int,
    hints array<struct<position: int, column_name: string, hint_type: string, is_nullable: boolean>>,
    source_type string, connection map<string,string>, lookback_days double, expect_rules {_EXPECTATIONS_SCHEMA},
    sequence_col string, tie_breakers string, delete_condition string,
    entity_join struct<tables: array<string>, join_on: array<string>, join_type: string, columns: array<string>>,
    partition_cols string, sql_file string, join_sources array<struct<alias: string, table_name: string>>
"""
METRIC_FIELDS = (
    "metric_name",
    "source_gold",
    "expression",
    "dimensions",
    "metric_filter",
    "description",
)
_PREVIOUS_LAYER_SCHEMA = f"""
    name string, source struct<format: string, infer_schema: boolean>, archive_after_days int,
    schema struct<fields: array<struct<name: string, type: string, nullable: boolean>>>, expect_rules {_EXPECTATIONS_SCHEMA},
    sequence_col string, tie_breakers array<string>, delete_condition string, partition_cols array<string>,
    join_sources array<struct<alias: string, table_name: string>>
"""
_LAYER_SCHEMA = """
    name string, layer_type string, dlt_mode string, load_type string, materialization string,
    source struct<path: string, table_name: string>, target struct<table_name: string>, keys array<string>,
    partition_cols array<string>, expect_rules array<string>, sql_transform struct<query: string>
"""
_WHITE_SPACE = " \t\n\r\f\v"


def build_documents(
    definitions: DataFrame,
    rules: DataFrame,
    versions: DataFrame,
    now: datetime,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Build one JSON config document per pipeline and environment in ``versions``."""

    def collect_sorted_json(entry: Column, *order: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.struct(*order, F.to_json(entry).alias("json")))
            )["json"],
            ",",
        )

    grouped_layers = add_missing_columns(
        assemble(definitions, rules), OPTIONAL_SETTINGS_SCHEMA
    ).groupBy(*SCOPE)
    layers_json = collect_sorted_json(_layer_entry(), "layer_order", "layer_name")
    sections_df = grouped_layers.agg(
        layers_json.alias("layers"), F.count("*").alias("count")
    )
    if metrics is not None:
        metrics_df = metrics.groupBy(*SCOPE).agg(
            collect_sorted_json(F.struct(*METRIC_FIELDS), "metric_name").alias(
                "metrics"
            )
        )
        sections_df = sections_df.join(metrics_df, list(SCOPE), "left")
    timestamp = F.lit(now.strftime(CONFIG_TIMESTAMP_FORMAT)).alias("generated_at")
    header = F.struct(
        "pipeline_id",
        F.col("pipeline_id").alias("pipeline_name"),
        "environment",
        "version_number",
        timestamp,
    )
    json_fragments = (
        F.regexp_replace(F.to_json(header), r"\}\z", ""),
        "layers",
        null_to_empty("metrics"),
    )
    return join_lookup(
        add_missing_columns(sections_df, "metrics string"), versions, SCOPE, "inner"
    ).select(
        *SCOPE,
        "version_number",
        "config_path",
        F.col("count").cast("int").alias("layer_count"),
        F.format_string('%s,"layers":[%s],"metrics":[%s]}', *json_fragments).alias(
            "config_json"
        ),
    )


def with_inherited_settings(
    definitions: DataFrame, previous_configs: DataFrame, dictionaries: DataFrame | None
) -> DataFrame:
    """Add the setting columns missing from ``definitions``, so that a new config version preserves them.

    Values come from the layer with the same name, pipeline and environment in ``previous_configs``. A bronze layer
    named after a table in the landed ``dictionaries`` takes its schema and format from that dictionary.
    A change feed with no known schema falls back to the standard hints.
    """

    def to_hint(field: Column, index: Column) -> Column:
        hint_fields = {
            "column_name": field["name"],
            "hint_type": field["type"],
            "is_nullable": field["nullable"],
        }
        return named_struct(position=index + 1, **hint_fields)

    layers = parse_object(
        F.col("config_json"), f"layers array<struct<{_PREVIOUS_LAYER_SCHEMA}>>"
    )["layers"]
    exploded_df = previous_configs.select(
        *SCOPE, F.posexplode(layers).alias("place", "_old")
    )
    by_name = exploded_df.groupBy(*SCOPE, F.col("_old.name").alias("layer_name"))
    previous_layers_df = by_name.agg(F.max_by("_old", "place").alias("_old"))
    is_change_feed = F.lower(F.trim("watermark_col")).isin(*STANDARD_HINT_TYPES)
    passthrough_fields = (
        "archive_after_days",
        "expect_rules",
        "sequence_col",
        "delete_condition",
        "join_sources",
    )
    settings = {name: F.col("_old")[name] for name in passthrough_fields} | {
        "file_format": F.col("_old.source.format"),
        "infer_schema": F.col("_old.source.infer_schema"),
        "hints": F.coalesce(
            F.transform("_old.schema.fields", to_hint),
            F.when(is_change_feed, standard_hints()),
        ),
        "tie_breakers": F.array_join("_old.tie_breakers", ","),
        "partition_cols": F.array_join("_old.partition_cols", ","),
    }
    joined_df = join_lookup(definitions, previous_layers_df, LAYER_KEY)
    if dictionaries is not None:
        dictionary_fields = ("file_format", "hints", "sequence_col")
        by_suffix = dictionaries.groupBy(
            F.format_string("_%s_bronze", entity_name()).alias("_suffix")
        )
        landed_df = by_suffix.agg(
            F.max_by(F.struct(*dictionary_fields), "table_name").alias("_landed")
        )
        suffix = F.substr("layer_name", F.length("pipeline_id") + 1)
        joined_df = join_lookup(
            joined_df.withColumn("_suffix", suffix), landed_df, ["_suffix"]
        )
        settings |= {
            name: F.coalesce(F.col("_landed")[name], settings[name])
            for name in dictionary_fields
        }
    missing_columns = (
        value.alias(name)
        for name, value in settings.items()
        if name not in definitions.columns
    )
    return joined_df.select(*definitions.columns, *missing_columns)


def flatten_layers(config_files: DataFrame) -> DataFrame:
    """Return one row per layer of each readable config file, with gold layer defaults applied."""
    is_gold = F.col("layer_type") == "spark"
    return _explode_layers(config_files).select(
        "config_path",
        "position",
        F.col("name").alias("layer_name"),
        "layer_type",
        "dlt_mode",
        F.coalesce("load_type", F.when(is_gold, "full")).alias("load_type"),
        F.coalesce("materialization", F.when(is_gold, TABLE)).alias("materialization"),
        F.col("source.path").alias("source_path"),
        F.col("source.table_name").alias("source_table"),
        F.col("target.table_name").alias("target_table"),
        F.coalesce("keys", F.array()).alias("key_columns"),
        F.zeroifnull(F.array_size("expect_rules")).alias("expectation_count"),
    )


def get_refresh_actions(config_files: DataFrame) -> DataFrame:
    """Return the refresh action for each materialized view in each registered config version.

    The action depends on the previous layer that wrote the same target: ``create``, ``refresh`` or ``replace`` the
    view, or ``refuse`` if the existing target is not a materialized view.
    """
    whitespace = F.lit(_WHITE_SPACE)
    query = F.trim(
        F.rtrim(F.trim(null_to_empty("sql_transform.query"), whitespace), F.lit(";")),
        whitespace,
    )
    definition = F.to_json(
        named_struct(
            query=query, partition_cols=F.coalesce("partition_cols", F.array())
        )
    )
    digest = F.when(
        F.col("materialization") == MATERIALIZED_VIEW, F.sha2(definition, 256)
    )
    keys = [*SCOPE, "target_table"]
    order = ["version_number", "config_path", "position"]
    gold_df = (
        _explode_layers(config_files.filter(F.col("version_number").isNotNull()))
        .withColumn("target_table", F.col("target.table_name"))
        .filter((F.col("layer_type") == "spark") & F.col("target_table").isNotNull())
        .select(*keys, *order, digest.alias("digest"))
    )
    lagged_df = (
        OrderedGroups.of(materialize(gold_df), keys, order)
        .scan(before=previous_value(F.struct("digest")))
        .rows
    )
    decision = (
        F.when(F.col("before").isNull(), "create")
        .when(F.col("before.digest").isNull(), "refuse")
        .when(F.col("before.digest") == F.col("digest"), "refresh")
        .otherwise("replace")
    )
    return lagged_df.filter(F.col("digest").isNotNull()).select(
        "config_path",
        "position",
        "target_table",
        decision.alias("decision"),
        F.substring("digest", 1, 16).alias("definition_hash"),
    )


def _explode_layers(config_files: DataFrame) -> DataFrame:
    layers = parse_object(
        F.col("config_json"), f"layers array<struct<{_LAYER_SCHEMA}>>"
    )["layers"]
    exploded_df = config_files.select(
        "config_path",
        *SCOPE,
        "version_number",
        F.posexplode(layers).alias("index", "layer"),
    )
    return exploded_df.select("*", (F.col("index") + 1).alias("position"), "layer.*")


def _layer_entry() -> Column:
    """Convert an assembled definition to the struct ``plans.config`` reads. Null fields are omitted from the JSON."""

    def to_schema_field(hint: Column) -> Column:
        return named_struct(
            name=hint["column_name"],
            type=hint["hint_type"],
            nullable=hint["is_nullable"],
        )

    def to_sql_step(rule: Column, index: Column) -> Column:
        view = rule["output_view_name"]
        return named_struct(
            step_name=rule["step_name"],
            sql=rule["sql_query"],
            output_view=view,
            rule_order=index + 1,
        )

    def to_custom_transform(rule: Column, index: Column) -> Column:
        module = rule["custom_module"]
        return named_struct(
            step_name=rule["step_name"],
            module=module,
            fn=rule["custom_fn"],
            order=index + 1,
        )

    is_gold = F.col("layer_type") == "spark"
    is_bronze = F.col("dlt_mode").eqNullSafe("bronze")
    reads_database = is_bronze & is_true(F.col("source_type").isin("table", "jdbc"))
    reads_files = is_bronze & ~reads_database
    join = F.col("entity_join")
    strategy = named_struct(
        watermark_column=blank_to_null("watermark_col"),
        lookback_window=F.col("lookback_days"),
    )
    source_type = (
        F.when(reads_database, F.col("source_type"))
        .when(reads_files, "files")
        .when(join.isNotNull(), "bronze_join")
    )
    has_mappings = F.size("mappings") > 0
    has_query = F.coalesce("sql_transform", "sql_file").isNotNull()
    return named_struct(
        name=F.col("layer_name"),
        layer_type=F.col("layer_type"),
        dlt_mode=F.when(~is_gold, F.col("dlt_mode")),
        load_type=F.coalesce(blank_to_null("load_type"), F.when(is_gold, "full")),
        materialization=F.when(
            is_gold, F.coalesce(blank_to_null("materialization"), F.lit(TABLE))
        ),
        source=named_struct(
            type=source_type.otherwise("table"),
            format=F.when(reads_files, F.coalesce("file_format", F.lit("parquet"))),
            path=F.when(reads_files, F.col("source_path")),
            infer_schema=F.when(reads_files, F.col("infer_schema")),
            table_name=F.when(reads_database, F.col("source_path")).when(
                ~is_bronze & join.isNull(), F.col("source_table")
            ),
            connection=F.when(reads_database, F.col("connection")),
            incremental_strategy=F.when(reads_database, strategy),
            **{
                name: join[name]
                for name in ("tables", "join_on", "join_type", "columns")
            },
        ),
        target=named_struct(table_name=F.col("target_table")),
        depends_on=_null_if_empty(F.col("depends_on")),
        keys=_null_if_empty(F.col("key_columns")),
        sequence_by=blank_to_null("watermark_col"),
        sequence_col=F.when(~is_gold, F.col("sequence_col")),
        tie_breakers=F.when(~is_gold, _null_if_empty(split_list("tie_breakers"))),
        delete_condition=F.when(
            F.col("dlt_mode").isin(UPSERT, HISTORY), F.col("delete_condition")
        ),
        schema=F.when(
            reads_files & F.col("hints").isNotNull(),
            named_struct(fields=F.transform("hints", to_schema_field)),
        ),
        archive_after_days=F.when(reads_files, F.col("archive_after_days")),
        clean_rules=F.when(is_bronze & has_mappings, F.col("mappings")),
        expect_rules=F.when(is_bronze, F.col("expect_rules")),
        transformations=F.when(
            ~is_bronze & has_mappings, named_struct(mappings=F.col("mappings"))
        ),
        sql_transform=F.when(
            has_query,
            named_struct(query=F.col("sql_transform"), file=F.col("sql_file")),
        ),
        sql_steps=_null_if_empty(F.transform("sql_steps", to_sql_step)),
        join_sources=F.when(is_gold, _null_if_empty(F.col("join_sources"))),
        custom_transforms=_null_if_empty(
            F.transform("custom_transforms", to_custom_transform)
        ),
        partition_cols=F.when(is_gold, _null_if_empty(split_list("partition_cols"))),
    )


def _null_if_empty(items: Column) -> Column:
    return F.when(F.array_size(items) > 0, items)
