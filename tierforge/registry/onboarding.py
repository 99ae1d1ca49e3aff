"""Process onboarding requests, which set up a source table or update some of its settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import (
    blank_to_null,
    empty_to_null,
    matches,
    parse_flag,
    split_list,
)
from tierforge.functions.paths import archive_folder, parent_folder
from tierforge.operators.columns import align_text_columns, list_violations
from tierforge.operators.lookups import join_lookup
from tierforge.plans.layers import PIPELINE_ID_PATTERN, SILVER_MODE_OF_LOAD_TYPE
from tierforge.sources.files import FORMATS
from tierforge.tables.table import Table
from tierforge.tables.writes import upsert_into

TABLE_KEY = ("pipeline_name", "table_name")
REQUEST_ORDER = ("submitted_at", "request_id")
SETTINGS = (
    "source_path",
    "bronze_schema",
    "silver_schema",
    "gold_schema",
    "silver_table",
    "load_type",
    "merge_keys",
    "watermark",
    "soft_delete_condition",
    "format",
    "gold_sql_file",
    "gold_view",
    "join_silvers",
    "depends_on_silvers",
)
REQUIRED_COLUMNS = (*TABLE_KEY, "source_path", "load_type")
DEFAULT_LOAD_TYPE = "full"
DEFAULT_LANDING_ROOT = "/landing"
TIERS = ("bronze", "silver", "gold")


def filter_active_requests(requests: DataFrame) -> DataFrame:
    """Return the active requests, with a string column for every setting."""
    return (
        _align_request_columns(requests, keep=["request_id"])
        .filter(_is_active())
        .drop("is_active")
    )


def merge_requests(table: Table, requests: DataFrame) -> None:
    """Upsert requests into the settings table. Settings left empty in a request keep their current value."""
    updates = {name: empty_to_null(name) for name in SETTINGS} | {
        "is_active": parse_flag("is_active")
    }

    def merge_settings(old: Column, new: Column) -> dict[str, Column]:
        return {
            **{name: F.coalesce(new[name], old[name]) for name in updates},
            **{name: F.coalesce(old[name], new[name]) for name in REQUEST_ORDER},
            "load_type": F.coalesce(
                new["load_type"], old["load_type"], F.lit(DEFAULT_LOAD_TYPE)
            ),
        }

    upsert_into(
        table,
        _get_latest_non_null_values(requests, updates),
        TABLE_KEY,
        combine=merge_settings,
    )


def get_table_settings(requests: DataFrame) -> DataFrame:
    """Return the trimmed settings of each active table, from raw requests or the merged settings table.

    Unset settings are null. ``submitted_at`` and ``request_id`` come from the table's first request.
    """
    latest_df = _get_latest_non_null_values(
        requests, {name: empty_to_null(name) for name in (*SETTINGS, "is_active")}
    )
    trimmed_df = latest_df.filter(_is_active()).withColumns(
        {name: blank_to_null(name) for name in SETTINGS}
    )
    load_type = F.coalesce(F.lower("load_type"), F.lit(DEFAULT_LOAD_TYPE))
    return trimmed_df.withColumn("load_type", load_type).drop("is_active")


def with_dictionaries(settings: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Join each table's parsed dictionary as the struct column ``dictionary``, which is null if there is none."""
    lookup_df = dictionaries.select(
        "table_name", F.struct(*dictionaries.columns).alias("dictionary")
    )
    return join_lookup(settings, lookup_df, ["table_name"])


def entity_name() -> Column:
    """Normalize the source table name for use in layer names."""
    return F.translate(F.lower("table_name"), ".", "_")


def file_format() -> Column:
    return F.coalesce(F.lower("format"), "dictionary.file_format")


def find_onboarding_errors(tables: DataFrame) -> DataFrame:
    """Validate the output of ``with_dictionaries``, returning one row per table and settings or dictionary error."""
    silver_key = ["pipeline_name", "silver_table"]
    duplicates_df = (
        tables.dropna(subset=silver_key)
        .groupBy(*silver_key)
        .agg(F.count("*").alias("writers"))
        .filter("writers > 1")
    )
    load_type = F.col("load_type")
    lacks_merge_keys = F.col("merge_keys").isNull()
    rules = {
        "bad_name": ~matches(F.col("pipeline_name"), PIPELINE_ID_PATTERN),
        "no_source_path": F.col("source_path").isNull(),
        "bad_load_type": ~load_type.isin(*SILVER_MODE_OF_LOAD_TYPE),
        "no_merge_keys": (load_type == "delta_merge") & lacks_merge_keys,
        "no_dictionary": F.col("dictionary").isNull(),
        "no_keys": load_type.isin("scd1", "scd2")
        & lacks_merge_keys
        & (F.array_size("dictionary.primary_keys") == 0),
        "bad_format": ~file_format().isin(*FORMATS),
        "duplicate_silver": F.col("writers").isNotNull(),
    }
    return list_violations(
        join_lookup(tables, duplicates_df, silver_key), TABLE_KEY, rules
    )


def resolve_pipeline_schemas(settings: DataFrame) -> DataFrame:
    """Resolve each pipeline's bronze, silver and gold schemas from its first table, falling back to defaults."""

    def resolve_schema(tier: str) -> Column:
        first_table_schema = F.min_by(f"{tier}_schema", F.struct(*REQUEST_ORDER))
        return F.coalesce(first_table_schema, F.lit(f"demo_{tier}")).alias(
            f"{tier}_schema"
        )

    return settings.groupBy("pipeline_name").agg(*map(resolve_schema, TIERS))


def schema_conflicts(settings: DataFrame) -> DataFrame:
    """Return the pipeline tiers where a table's requested schema differs from the resolved schema."""

    def unpivot_tiers(df: DataFrame, value_col: str) -> DataFrame:
        return df.unpivot(
            "pipeline_name",
            [F.col(f"{tier}_schema").alias(tier) for tier in TIERS],
            "tier",
            value_col,
        )

    requested_df = unpivot_tiers(settings, "wish").distinct()
    return (
        join_lookup(
            requested_df,
            unpivot_tiers(resolve_pipeline_schemas(settings), "chosen_schema"),
            ["pipeline_name", "tier"],
            "inner",
        )
        .filter(F.col("wish") != F.col("chosen_schema"))
        .groupBy("pipeline_name", "tier", "chosen_schema")
        .agg(F.sort_array(F.collect_list("wish")).alias("ignored_schemas"))
    )


def landing_paths(landing_root: str = DEFAULT_LANDING_ROOT) -> Column:
    """Resolve each folder in the ``source_path`` list against the landing root."""
    root = F.lit(landing_root.rstrip("/") + "/")
    return F.transform(
        split_list("source_path"),
        lambda path: F.concat(root, F.ltrim(path, F.lit("/"))),
    )


def plan_landing_flows(
    requests: DataFrame, landing_root: str = DEFAULT_LANDING_ROOT
) -> DataFrame:
    """Plan each request's streams: one recursive stream if its paths share a parent, otherwise one per path."""
    paths = F.col("paths")
    parents = F.array_distinct(
        F.transform(paths, lambda path: F.concat(parent_folder(path), F.lit("/")))
    )
    paths_df = requests.select("request_id", landing_paths(landing_root).alias("paths"))
    paths_df = paths_df.withColumn(
        "is_recursive", (F.size(paths) > 1) & (F.size(parents) == 1)
    )
    read_paths = F.posexplode(
        F.when(F.col("is_recursive"), parents).otherwise(paths)
    ).alias("flow_no", "read_path")
    flows_df = paths_df.select("request_id", read_paths, "is_recursive")
    return flows_df.withColumn("archive_dir", archive_folder(F.col("read_path")))


def _align_request_columns(requests: DataFrame, keep: list[str]) -> DataFrame:
    return align_text_columns(
        requests, [*TABLE_KEY, *SETTINGS, "is_active"], REQUIRED_COLUMNS, keep
    )


def _is_active() -> Column:
    return F.coalesce(parse_flag("is_active"), F.lit(True))


def _get_latest_non_null_values(
    requests: DataFrame, column_exprs: dict[str, Column]
) -> DataFrame:
    """Return each table's latest non-null value per expression, plus the timestamp and ID of its first request."""
    sort_key = F.struct(*REQUEST_ORDER)
    normalized_df = _align_request_columns(requests, list(REQUEST_ORDER)).withColumns(
        column_exprs
    )
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in column_exprs
    )
    first_request_values = (F.min(sort_key)[name].alias(name) for name in REQUEST_ORDER)
    return normalized_df.groupBy(*TABLE_KEY).agg(*latest_values, *first_request_values)
