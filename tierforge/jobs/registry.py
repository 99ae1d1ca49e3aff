"""Registry jobs for onboarding, source dictionaries, layer definitions and config versions across all pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.basic import instant
from tierforge.jobs.estate import (
    FIRST_QUARTER_END,
    RUNS,
    SECOND_QUARTER_END,
    is_new_in_run,
    read_table,
)
from tierforge.operators.columns import conform
from tierforge.operators.lookups import join_lookup
from tierforge.registry import (
    checks,
    definitions,
    dictionaries,
    documents,
    generator,
    onboarding,
    versions,
)
from tierforge.registry.store import Registry
from tierforge.tables.warehouse import Warehouse
from tierforge.tables.writes import replace_scopes


def merge_onboarding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each quarter's requests into the settings table. Empty values do not overwrite existing ones."""
    registry = Registry(Warehouse.temporary(spark))
    requests = _read_requests(spark, data_dir)
    for run in RUNS:
        registry.onboard(requests.filter(is_new_in_run(run, "submitted_at")))
    settings = registry.settings.read().drop(*onboarding.REQUEST_ORDER)
    return settings.select(
        *(name for name in requests.columns if name in settings.columns)
    )


def align_onboarding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active requests in the canonical schema, filling missing values with empty strings."""
    return onboarding.filter_active_requests(_read_requests(spark, data_dir))


def validate_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all onboarded tables and return the errors to fix before registration."""
    parsed_dictionaries = dictionaries.parse_exports(
        dictionaries.get_latest_exports(_read_dictionary_exports(spark, data_dir))
    )
    settings = onboarding.get_table_settings(_read_requests(spark, data_dir))
    return onboarding.find_onboarding_errors(
        onboarding.with_dictionaries(settings, parsed_dictionaries)
    )


def resolve_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the input and archive directories for each request."""
    return onboarding.plan_landing_flows(_read_requests(spark, data_dir))


def find_schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pipelines whose tables specify conflicting schemas for a tier, along with the selected schema."""
    return onboarding.schema_conflicts(
        onboarding.get_table_settings(_read_requests(spark, data_dir))
    )


def land_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each quarter's dictionary exports and return each table's keys and change-tracking columns."""
    registry = Registry(Warehouse.temporary(spark))
    exports = _read_dictionary_exports(spark, data_dir)
    for run in RUNS:
        registry.land_dictionaries(exports.filter(is_new_in_run(run, "exported_at")))
    return registry.dictionaries.read().drop(
        "export_id", "hints", "is_processed", "processed_at", "registration_error"
    )


def mark_dictionaries_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the status of all exports, marking those of already onboarded tables as processed at each quarter end."""
    table = Warehouse.temporary(spark).table("control.export_status")
    exports = (
        _read_dictionary_exports(spark, data_dir)
        .withColumn("is_readable", dictionaries.is_readable())
        .drop("dictionary_json")
    )
    table.append(
        dictionaries.with_unprocessed_status(
            exports.withColumnRenamed("exported_at", "updated_at")
        )
    )
    requests = _read_requests(spark, data_dir)
    for quarter_end in (FIRST_QUARTER_END, SECOND_QUARTER_END):
        onboarded_tables = (
            requests.filter(F.col("submitted_at") < instant(quarter_end))
            .select("table_name")
            .distinct()
        )
        dictionaries.mark_processed(
            table,
            onboarded_tables,
            quarter_end,
            F.when(~F.col("is_readable"), "unreadable dictionary"),
        )
    return table.read().drop("updated_at", "is_readable")


def derive_schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each table's schema hints from its latest readable dictionary."""
    return dictionaries.extract_column_hints(
        dictionaries.get_latest_readable_exports(
            _read_dictionary_exports(spark, data_dir)
        )
    )


def list_unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns whose source type has no schema hint, for manual review."""
    return dictionaries.find_unmapped_columns(
        dictionaries.get_latest_readable_exports(
            _read_dictionary_exports(spark, data_dir)
        )
    )


def detect_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column additions, removals and type changes in each export."""
    return dictionaries.schema_changes(_read_dictionary_exports(spark, data_dir))


def generate_layers(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Register every pipeline whose layers can be generated, and return the stored layers.

    Other errors are recorded and trigger alerts but do not block registration; see ``register_valid_pipelines`` for
    the strict variant.
    """
    registry = Registry(Warehouse.temporary(spark))
    registry.register(
        _read_requests(spark, data_dir),
        _read_dictionary_exports(spark, data_dir),
        environment,
        SECOND_QUARTER_END,
        gates=(),
    )
    layer_columns = ("table_name", "tier", "layer_name", "depends_on", "load_type")
    return registry.definitions.read().selectExpr(
        "pipeline_id AS pipeline_name", *layer_columns, "merge_keys AS key_columns"
    )


def register_valid_pipelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register onboarded pipelines with no invalid tables in production, and return every pipeline's status.

    Rejected pipelines have their errors recorded and trigger an alert. Pipelines that are rejected or have no active
    tables keep their existing version.
    """
    registry = Registry(Warehouse.temporary(spark))
    requests = _read_requests(spark, data_dir)
    registry.restore(_read_config_files(spark, data_dir))
    registry.register(
        requests,
        _read_dictionary_exports(spark, data_dir),
        "prod",
        SECOND_QUARTER_END,
        gates=[checks.ONBOARDING],
    )

    pipeline_name = F.col("pipeline_id").alias("pipeline_name")
    active_counts = (
        onboarding.get_table_settings(requests)
        .groupBy("pipeline_name")
        .agg(F.count("*").alias("active_count"))
    )
    errors = registry.errors.read().filter(F.col("step") == checks.ONBOARDING)
    invalid_counts = errors.groupBy(pipeline_name).agg(
        F.count_distinct("subject").alias("faulty_count")
    )
    current_versions = registry.versions.read().filter(
        f"environment = 'prod' AND version_status = '{versions.CURRENT}'"
    )
    version_numbers = current_versions.groupBy(pipeline_name).agg(
        F.max("version_number").alias("current_version")
    )
    report = requests.select("pipeline_name").distinct()
    count_columns = ["active_count", "faulty_count"]
    for summary_df in (active_counts, invalid_counts, version_numbers):
        report = report.join(summary_df, "pipeline_name", "left")
    is_inactive = F.col("active_count") == 0
    has_errors = F.col("faulty_count") > 0
    status = (
        F.when(is_inactive, "skipped")
        .when(has_errors, "refused")
        .otherwise("registered")
    )
    return report.fillna(0, count_columns).select(
        "pipeline_name", *count_columns, status.alias("status"), "current_version"
    )


def repair_delete_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved delete condition and its origin for each SCD2 feed table, including inactive ones."""
    settings = onboarding.get_table_settings(
        read_table(spark, data_dir, "feed_requests").drop("is_active")
    )
    scd2_settings = settings.filter("load_type = 'scd2'")
    Registry(Warehouse.temporary(spark)).report_ignored_conditions(scd2_settings)
    exports = read_table(spark, data_dir, "feed_dictionaries")
    parsed_dictionaries = dictionaries.parse_exports(
        dictionaries.get_latest_exports(exports)
    )
    requested_condition = F.col("soft_delete_condition")
    return onboarding.with_dictionaries(scd2_settings, parsed_dictionaries).select(
        *onboarding.TABLE_KEY,
        F.when(generator.is_condition(requested_condition), "request")
        .otherwise("dictionary")
        .alias("origin"),
        generator.delete_condition(
            requested_condition, F.col("dictionary.soft_delete_condition")
        ).alias("delete_condition"),
    )


def replace_registered_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first quarter's definitions, then overwrite all definitions of each re-registered pipeline."""
    table = Registry(Warehouse.temporary(spark)).definitions
    columns = (
        "definition_id",
        *definitions.LAYER_KEY,
        "layer_order",
        "target_table",
        "created_at",
    )
    definitions_df = _read_definitions(spark, data_dir).select(*columns)
    for run in RUNS:
        incoming_df = definitions_df.filter(is_new_in_run(run, "created_at"))
        replaced_counts = replace_scopes(
            table, incoming_df, definitions.SCOPE, overwrite=True
        )
    joined_df = join_lookup(table.read(), replaced_counts, definitions.SCOPE)
    return joined_df.select(
        *columns, F.zeroifnull("replaced_count").alias("replaced_count")
    )


def assemble_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's latest definition with its ordered keys, dependencies, SQL, mappings and custom transforms."""
    return definitions.assemble(
        _read_definitions(spark, data_dir), _read_transform_rules(spark, data_dir)
    ).select(
        *definitions.LAYER_KEY,
        "layer_order",
        "target_table",
        "key_columns",
        "depends_on",
        "sql_transform",
        F.col("sql_steps.step_name").alias("sql_steps"),
        "mappings",
        F.col("custom_transforms.custom_fn").alias("custom_transforms"),
    )


def validate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid settings and broken references in the registered layers."""
    return definitions.find_definition_errors(
        _read_definitions(spark, data_dir), _read_transform_rules(spark, data_dir)
    )


def find_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered bronze and silver tables that have never been written."""
    return definitions.missing_tables(
        _read_definitions(spark, data_dir),
        read_table(spark, data_dir, "commit_history"),
    )


def trace_gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold table's lineage through silver and bronze to its landing path."""
    return definitions.trace_gold_tables(_read_definitions(spark, data_dir))


def list_upstream_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each layer's direct and transitive dependencies. A self-dependency indicates a cycle."""
    return definitions.find_upstream_layers(_read_definitions(spark, data_dir))


def write_config_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new config for every registered pipeline to the shared config directory and return the new files.

    Expectations and partition columns are inherited from the superseded versions, which are demoted and archived.
    These layers have no dictionaries, so their schemas contain the change-tracking columns. Some definitions are
    invalid: their errors are recorded and trigger alerts, and ``error_count`` identifies the configs that cannot run.
    """
    registry = Registry(Warehouse.temporary(spark))
    registry.restore(_read_config_files(spark, data_dir))
    published_files = registry.publish(
        _read_definitions(spark, data_dir),
        _read_transform_rules(spark, data_dir),
        SECOND_QUARTER_END,
        gates=(),
    )
    error_counts = (
        registry.errors.read()
        .groupBy(*definitions.SCOPE)
        .agg(F.count("*").alias("error_count"))
    )
    return published_files.join(error_counts, list(definitions.SCOPE), "left").fillna(
        0, ["error_count"]
    )


def rotate_config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new current production version for each onboarded pipeline and demote its earlier versions."""
    existing_versions = conform(
        _read_config_files(spark, data_dir).filter("version_number IS NOT NULL"),
        versions.VERSION_SCHEMA,
    )
    scopes = _read_requests(spark, data_dir).selectExpr(
        "pipeline_name AS pipeline_id", "'prod' AS environment"
    )
    table = Registry(Warehouse.temporary(spark)).versions
    table.overwrite(versions.rotate(existing_versions, scopes, SECOND_QUARTER_END))
    return table.read()


def resolve_current_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current config file for each pipeline and environment, and flag whether it is usable."""
    return versions.resolve_configs(_read_config_files(spark, data_dir))


def archive_old_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select non-current config files older than a week from the listing and record them in the archive log.

    The listing is not backed by a directory; ``Registry.purge`` applies the same logic to a real one and moves the files.
    """
    registry = Registry(Warehouse.temporary(spark))
    outcomes = registry.plan_purge(
        _read_config_files(spark, data_dir), SECOND_QUARTER_END
    )
    registry.log_archived(
        outcomes.filter(F.col("outcome") == versions.MOVED), SECOND_QUARTER_END
    )
    return outcomes


def flatten_config_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each readable config file into one row per layer."""
    return documents.flatten_layers(_read_config_files(spark, data_dir))


def decide_view_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action (create, refresh, replace or refuse) for each materialized view in each config version."""
    return documents.get_refresh_actions(_read_config_files(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "onboarding_requests")


def _read_dictionary_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_dictionaries")


def _read_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_definitions")


def _read_transform_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transform_rules")


def _read_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "config_files")
