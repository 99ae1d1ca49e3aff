"""DuckDB SQL reference queries that define the exact expected results of the registry jobs."""

from tierforge.jobs.estate_sql import (
    json_object,
    latest_definitions,
    split_list,
    strict_timestamp,
)

_TEXT_SETTINGS = (
    "source_path",
    "bronze_schema",
    "silver_schema",
    "gold_schema",
    "silver_table",
    "gold_view",
    "load_type",
    "merge_keys",
    "soft_delete_condition",
    "gold_sql_file",
    "depends_on_silvers",
)
_LATEST_NON_EMPTY_SETTINGS = ", ".join(
    f"arg_max({name}, number) FILTER ({name} <> '') AS {name}"
    for name in _TEXT_SETTINGS
)
_TRIMMED_SETTINGS = ", ".join(
    f"nullif(trim({name}, ' '), '') AS {name}" for name in _TEXT_SETTINGS
)
_NORMALIZED_ACTIVE_FLAG = "lower(trim(is_active, ' '))"
_FALSE_STRINGS = "('n', 'no', 'false', '0')"
_TRUE_STRINGS = "('y', 'yes', 'true', '1')"
_LOAD_TYPES = "('full', 'delta', 'scd1', 'scd2', 'delta_merge')"
_NUMBERED_REQUESTS = """(
    SELECT *, row_number() OVER (ORDER BY submitted_at, request_id) AS number FROM onboarding_requests
)"""
_TABLE_SETTINGS = f"""(
    SELECT * REPLACE (coalesce(lower(load_type), 'full') AS load_type) FROM (
        SELECT pipeline_name, table_name, first_number, {_TRIMMED_SETTINGS} FROM (
            SELECT pipeline_name, table_name, min(number) AS first_number, {_LATEST_NON_EMPTY_SETTINGS},
                   arg_max({_NORMALIZED_ACTIVE_FLAG}, number) FILTER (is_active <> '') AS flag
            FROM {_NUMBERED_REQUESTS} GROUP BY pipeline_name, table_name
        ) WHERE coalesce(flag, '') NOT IN {_FALSE_STRINGS}
    )
)"""

_EXPORTS = f"""(
    SELECT export_id, table_name, exported_at, document IS NOT NULL AS is_readable,
           coalesce(lower(document ->> 'format'), 'parquet') AS file_format,
           coalesce(from_json(document -> 'columns', '[{{"name": "VARCHAR", "dataType": "VARCHAR", "length": "JSON",
               "primaryKey": "JSON", "properties": [{{"namespace": "VARCHAR", "name": "VARCHAR", "value": "VARCHAR"}}]
           }}]'), []) AS entries,
           [entry.name FOR entry IN entries IF CAST(entry.primaryKey AS VARCHAR) = 'true'] AS primary_keys
    FROM (SELECT *, {json_object("dictionary_json")} AS document FROM source_dictionaries)
)"""
_IS_LATEST_EXPORT = "row_number() OVER (PARTITION BY table_name ORDER BY exported_at DESC, export_id DESC) = 1"
_CURRENT_DICTIONARIES = (
    f"(SELECT * FROM {_EXPORTS} QUALIFY {_IS_LATEST_EXPORT} AND is_readable)"
)
_LATEST_READABLE_EXPORTS = (
    f"(SELECT * FROM {_EXPORTS} WHERE is_readable QUALIFY {_IS_LATEST_EXPORT})"
)
_DICTIONARY_COLUMNS = f"""(
    SELECT table_name, CAST(position AS INTEGER) AS position, coalesce(entry.name, '') AS column_name,
           coalesce(entry.dataType, '') AS data_type,
           coalesce(CAST(entry.primaryKey AS VARCHAR) = 'true', false) AS is_key,
           CASE WHEN upper(data_type) IN ('NVARCHAR', 'VARCHAR', 'CHAR', 'NCHAR', 'TEXT', 'ALPHANUM', 'CLOB', 'BLOB',
                                          'SSTRING', 'STRING') THEN 'string'
                WHEN upper(data_type) IN ('FLOAT', 'DOUBLE', 'REAL') THEN 'double'
                WHEN upper(data_type) IN ('INTEGER', 'INT', 'INT4', 'INT2', 'INT1', 'TINYINT', 'SMALLINT')
                    THEN 'integer'
                WHEN upper(data_type) IN ('BIGINT', 'INT8') THEN 'bigint'
                WHEN upper(data_type) IN ('BOOLEAN', 'ABAP_BOOL') THEN 'boolean'
                WHEN upper(data_type) IN ('DATE', 'DATS') THEN 'date'
                WHEN upper(data_type) IN ('TIMESTAMP', 'TIMESTAMPL') THEN 'timestamp_ntz' END AS hint_type
    FROM (
        SELECT table_name, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry
        FROM {_LATEST_READABLE_EXPORTS}
    )
)"""

_LAYERS = latest_definitions("pipeline_id, environment, layer_name")
_TIMESTAMPED_FILES = rf"""(
    SELECT *, {strict_timestamp("stamp_text")} AS stamped_at FROM (
        SELECT *, regexp_extract(config_path, '_([0-9]{{8}}_[0-9]{{6}})_config\.json$', 1) AS stamp,
               regexp_replace(stamp, '(....)(..)(..)_(..)(..)(..)', '\1-\2-\3 \4:\5:\6') AS stamp_text
        FROM config_files
    )
)"""
_CONFIG_LAYERS = f"""(
    SELECT config_path, pipeline_id, environment, version_number,
           CAST(generate_subscripts(layers, 1) AS INTEGER) AS position, unnest(layers) AS layer
    FROM (SELECT *, json_extract({json_object("config_json")}, '$.layers[*]') AS layers FROM config_files)
)"""

MERGED_SETTINGS = f"""
    SELECT * REPLACE (coalesce(load_type, 'full') AS load_type) FROM (
        SELECT pipeline_name, table_name, {_LATEST_NON_EMPTY_SETTINGS},
               arg_max({_NORMALIZED_ACTIVE_FLAG} IN {_TRUE_STRINGS}, number) FILTER ({_NORMALIZED_ACTIVE_FLAG} IN {_TRUE_STRINGS} OR {_NORMALIZED_ACTIVE_FLAG} IN {_FALSE_STRINGS}) AS is_active
        FROM {_NUMBERED_REQUESTS} GROUP BY pipeline_name, table_name
    )
"""

ALIGNED_REQUESTS = f"""
    SELECT request_id, coalesce(COLUMNS(* EXCLUDE (request_id)), '') FROM (
        SELECT request_id, pipeline_name, table_name, source_path, bronze_schema, silver_schema, gold_schema,
               silver_table, load_type, merge_keys, '' AS watermark, soft_delete_condition, '' AS format,
               gold_sql_file, gold_view, '' AS join_silvers, depends_on_silvers
        FROM onboarding_requests WHERE coalesce({_NORMALIZED_ACTIVE_FLAG}, '') NOT IN {_FALSE_STRINGS}
    )
"""

ONBOARDING_ERRORS = f"""
    SELECT * FROM (
        SELECT pipeline_name, table_name, unnest([
            CASE WHEN NOT regexp_full_match(pipeline_name, '[A-Za-z0-9_]+') THEN 'bad_name' END,
            CASE WHEN source_path IS NULL THEN 'no_source_path' END,
            CASE WHEN load_type NOT IN {_LOAD_TYPES} THEN 'bad_load_type' END,
            CASE WHEN load_type = 'delta_merge' AND merge_keys IS NULL THEN 'no_merge_keys' END,
            CASE WHEN export_id IS NULL THEN 'no_dictionary' END,
            CASE WHEN load_type IN ('scd1', 'scd2') AND merge_keys IS NULL AND len(primary_keys) = 0 THEN 'no_keys' END,
            CASE WHEN file_format NOT IN ('parquet', 'csv', 'json', 'delta') THEN 'bad_format' END,
            CASE WHEN writers > 1 THEN 'duplicate_silver' END
        ]) AS error_code
        FROM (SELECT *, count(silver_table) OVER (PARTITION BY pipeline_name, silver_table) AS writers
              FROM {_TABLE_SETTINGS})
        LEFT JOIN {_CURRENT_DICTIONARIES} USING (table_name)
    ) WHERE error_code IS NOT NULL
"""

LANDING_FLOWS = rf"""
    WITH listed AS (
        SELECT request_id, ['/landing/' || ltrim(path, '/') FOR path IN {split_list("source_path")}] AS paths,
               list_distinct([regexp_replace(rtrim(path, '/'), '[^/]*$', '') FOR path IN paths]) AS parents,
               len(paths) > 1 AND len(parents) = 1 AS is_recursive,
               CASE WHEN is_recursive THEN parents ELSE paths END AS folders
        FROM onboarding_requests
    )
    SELECT *, regexp_replace(regexp_replace(rtrim(read_path, '/'), '/(initial|delta)$', ''), '([^/]*)$', '_archive/\1/')
        AS archive_dir
    FROM (
        SELECT request_id, CAST(generate_subscripts(folders, 1) - 1 AS INTEGER) AS flow_no,
               unnest(folders) AS read_path, is_recursive
        FROM listed
    )
"""

SCHEMA_CONFLICTS = f"""
    WITH wishes AS (
        SELECT pipeline_name, first_number, unnest(['bronze', 'silver', 'gold']) AS tier,
               unnest([bronze_schema, silver_schema, gold_schema]) AS wish
        FROM {_TABLE_SETTINGS}
    ), decided AS (
        SELECT *, coalesce(first_value(wish) OVER (PARTITION BY pipeline_name, tier ORDER BY first_number),
                           'demo_' || tier) AS chosen_schema
        FROM wishes
    )
    SELECT pipeline_name, tier, chosen_schema, list(DISTINCT wish ORDER BY wish) AS ignored_schemas
    FROM decided WHERE wish <> chosen_schema GROUP BY ALL
"""

LANDED_DICTIONARIES = f"""
    WITH newest AS (
        SELECT *, first_value(export_id) OVER history AS landing_id, min(exported_at) OVER history AS created_at,
               [entry FOR entry IN entries IF list_contains(
                   entry.properties, {{'namespace': 'com.erp.rms', 'name': 'semanticType', 'value': '_change_mode'}}
               )] AS tracking
        FROM {_EXPORTS} WHERE is_readable
        WINDOW history AS (PARTITION BY table_name ORDER BY exported_at, export_id)
        QUALIFY {_IS_LATEST_EXPORT}
    )
    SELECT table_name, landing_id, created_at, exported_at AS updated_at, file_format, primary_keys,
           coalesce(list_last([c.name FOR c IN tracking IF upper(c.dataType) = 'TIMESTAMP']), '__timestamp')
               AS watermark_col,
           list_last([c.name FOR c IN tracking
                      IF upper(c.dataType) IN ('NVARCHAR', 'VARCHAR') AND CAST(c.length AS VARCHAR) = '1'])
               AS operation_col,
           list_last([c.name FOR c IN tracking IF upper(c.dataType) = 'DECIMAL']) AS sequence_col,
           operation_col || ' = ''D''' AS soft_delete_condition
    FROM newest
"""

EXPORT_STATUS = f"""
    SELECT export_id, table_name, processed_at IS NOT NULL AS is_processed, processed_at,
           CASE WHEN is_processed AND NOT is_readable THEN 'unreadable dictionary' END AS registration_error
    FROM (
        SELECT *, (
            SELECT min(pass) FROM (VALUES (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-07-01')) passes (pass)
            JOIN onboarding_requests requests ON submitted_at < pass
            WHERE requests.table_name = exports.table_name AND exported_at < pass
        ) AS processed_at
        FROM {_EXPORTS} exports
    )
"""

SCHEMA_HINTS = f"""
    WITH listed AS (
        SELECT table_name, position, column_name, hint_type, NOT is_key AS is_nullable
        FROM {_DICTIONARY_COLUMNS} WHERE hint_type IS NOT NULL
    ), standard AS (
        SELECT table_name, 0 AS position, unnest(['__timestamp', '__operation_type']) AS column_name,
               unnest(['timestamp_ntz', 'string']) AS hint_type, true AS is_nullable
        FROM {_LATEST_READABLE_EXPORTS}
    )
    SELECT * FROM listed UNION ALL SELECT * FROM standard ANTI JOIN listed USING (table_name, column_name)
"""

UNMAPPED_COLUMNS = f"""
    SELECT * EXCLUDE (hint_type) FROM {_DICTIONARY_COLUMNS}
    WHERE hint_type IS NULL AND column_name NOT IN ('__timestamp', '__operation_type')
"""

SCHEMA_CHANGES = f"""
    WITH exports AS (
        SELECT *, lag(export_id) OVER (PARTITION BY table_name ORDER BY exported_at, export_id) AS previous_id
        FROM {_EXPORTS} WHERE is_readable
    ), typed AS (
        SELECT export_id, entry.name AS column_name, arg_max(upper(coalesce(entry.dataType, '')), position) AS kind
        FROM (SELECT export_id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM exports)
        WHERE entry.name IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT export_id, column_name, earlier.kind AS old_type, later.kind AS new_type
        FROM (SELECT exports.export_id, column_name, kind FROM exports JOIN typed ON typed.export_id = previous_id)
            earlier
        FULL JOIN typed later USING (export_id, column_name)
    )
    SELECT export_id, column_name, table_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
                ELSE 'retyped' END AS change_kind,
           old_type, new_type
    FROM pairs JOIN exports USING (export_id) WHERE previous_id IS NOT NULL AND old_type IS DISTINCT FROM new_type
"""

GENERATED_LAYERS = f"""
    WITH accepted AS (
        SELECT pipeline_name, table_name, load_type, gold_sql_file,
               replace(lower(table_name), '.', '_') AS entity,
               coalesce(merge_keys, array_to_string(primary_keys, ','), '') AS key_columns,
               pipeline_name || '_' || entity || '_bronze' AS bronze,
               pipeline_name || '_' || silver_table || '_silver' AS silver,
               pipeline_name || '_' || coalesce(gold_view, entity) || '_gold' AS gold
        FROM {_TABLE_SETTINGS} LEFT JOIN {_CURRENT_DICTIONARIES} USING (table_name)
        QUALIFY bool_and(load_type IN {_LOAD_TYPES} AND export_id IS NOT NULL) OVER (PARTITION BY pipeline_name)
    )
    SELECT pipeline_name, table_name, 'bronze' AS tier, bronze AS layer_name, NULL AS depends_on, load_type, key_columns
    FROM accepted
    UNION ALL SELECT pipeline_name, table_name, 'silver', silver, bronze, replace(load_type, 'delta_merge', 'scd1'),
                     key_columns FROM accepted WHERE silver IS NOT NULL
    UNION ALL SELECT pipeline_name, table_name, 'gold', gold, coalesce(silver, bronze), 'full', NULL
              FROM accepted WHERE coalesce(silver, gold_sql_file) IS NOT NULL
"""

REPLACED_DEFINITIONS = """
    WITH dated AS (SELECT *, created_at >= TIMESTAMP '2024-04-01' AS is_incoming FROM layer_definitions)
    SELECT definition_id, pipeline_id, environment, layer_name, layer_order, target_table, created_at,
           if(is_incoming, count(*) FILTER (NOT is_incoming) OVER own_scope, 0) AS replaced_count
    FROM dated
    WINDOW own_scope AS (PARTITION BY pipeline_id, environment)
    QUALIFY is_incoming = bool_or(is_incoming) OVER own_scope
"""

ASSEMBLED_LAYERS = f"""
    WITH rules AS (
        SELECT pipeline_id, layer_name, list(rule ORDER BY rule_order NULLS FIRST, rule_id) AS rules
        FROM transform_rules rule GROUP BY ALL
    ), layers AS (
        SELECT * REPLACE (coalesce(rules, []) AS rules),
               [r FOR r IN coalesce(rules, []) IF r.transform_type = 'sql'] AS steps,
               len(steps) = 1 AND coalesce(steps[1].output_view_name, '') = '' AS is_single
        FROM {_LAYERS} LEFT JOIN rules USING (pipeline_id, layer_name)
    )
    SELECT pipeline_id, environment, layer_name, layer_order, target_table,
           {split_list("merge_keys")} AS key_columns, {split_list("depends_on")} AS depends_on,
           CASE WHEN is_single THEN steps[1].sql_query END AS sql_transform,
           [r.step_name FOR r IN steps IF NOT is_single] AS sql_steps,
           [{{'target_column': r.target_column, 'transform_rule': r.transform_rule}}
            FOR r IN rules IF r.transform_type = 'column'] AS mappings,
           [r.custom_fn FOR r IN rules IF r.transform_type = 'custom'] AS custom_transforms
    FROM layers
"""

DEFINITION_ERRORS = f"""
    WITH layers AS (
        SELECT * REPLACE (coalesce(dlt_mode, '') AS dlt_mode, coalesce(load_type, '') AS load_type,
                          coalesce(materialization, '') AS materialization)
        FROM {_LAYERS}
    ), linked AS (
        SELECT *, EXISTS (
            SELECT 1 FROM layers other WHERE other.layer_type = 'dlt' AND other.target_table = own.source_table
            AND other.pipeline_id = own.pipeline_id AND other.environment = own.environment
        ) AS has_source, EXISTS (
            SELECT 1 FROM transform_rules rules WHERE transform_type = 'sql' AND trim(sql_query, ' ') <> ''
            AND rules.pipeline_id = own.pipeline_id AND rules.layer_name = own.layer_name
        ) AS has_sql
        FROM layers own
    )
    SELECT * FROM (
        SELECT pipeline_id, environment, layer_name, unnest([
            CASE WHEN dlt_mode = 'bronze' AND coalesce(trim(source_path, ' '), '') = '' THEN 'no_path' END,
            CASE WHEN dlt_mode = 'bronze' AND load_type NOT IN {_LOAD_TYPES} THEN 'bad_load_type' END,
            CASE WHEN dlt_mode <> 'bronze' AND NOT has_source THEN 'unknown_source' END,
            CASE WHEN coalesce(trim(merge_keys, ' '), '') = '' AND load_type IN ('scd1', 'scd2', 'delta_merge')
                 THEN 'no_keys' END,
            CASE WHEN coalesce(trim(watermark_col, ' '), '') = ''
                  AND (layer_type = 'dlt' OR load_type IN ('delta', 'delta_merge')) THEN 'no_watermark' END,
            CASE WHEN layer_type = 'spark' AND materialization NOT IN ('table', 'view', 'materialized_view')
                 THEN 'bad_materialization' END,
            CASE WHEN layer_type = 'spark' AND materialization IN ('view', 'materialized_view') AND load_type <> 'full'
                 THEN 'view_not_full' END,
            CASE WHEN layer_type = 'spark' AND NOT has_sql THEN 'no_sql' END
        ]) AS error_code
        FROM linked
    ) WHERE error_code IS NOT NULL
"""

MISSING_TABLES = f"""
    SELECT pipeline_id, environment, layer_name, target_table, dlt_mode FROM {_LAYERS}
    WHERE layer_type = 'dlt' AND target_table NOT IN (SELECT table_name FROM commit_history)
"""

GOLD_LINEAGE = f"""
    WITH layers AS {latest_definitions("pipeline_id, environment, target_table")}
    SELECT gold.pipeline_id, gold.environment, gold.target_table AS gold_table,
           CASE WHEN near.dlt_mode = 'bronze' THEN 'bronze_to_gold'
                WHEN near.target_table IS NOT NULL THEN 'silver_to_gold' END AS stage,
           CASE WHEN stage = 'silver_to_gold' THEN near.target_table END AS silver_table,
           if(stage = 'bronze_to_gold', near.target_table, far.target_table) AS bronze_table,
           if(stage = 'bronze_to_gold', near.source_path, far.source_path) AS source_path
    FROM layers gold
    LEFT JOIN layers near ON near.layer_type = 'dlt' AND near.target_table = gold.source_table
                         AND near.pipeline_id = gold.pipeline_id AND near.environment = gold.environment
    LEFT JOIN layers far ON far.layer_type = 'dlt' AND far.target_table = near.source_table
                        AND far.pipeline_id = gold.pipeline_id AND far.environment = gold.environment
    WHERE gold.layer_type = 'spark'
"""

UPSTREAM_LAYERS = f"""
    WITH RECURSIVE edges AS (
        SELECT DISTINCT environment, layer_name, unnest({split_list("depends_on")}) AS upstream_name FROM {_LAYERS}
    ), reached (environment, layer_name, upstream_name, distance)
    USING KEY (environment, layer_name, upstream_name) AS (
        SELECT *, 1 FROM edges
        UNION ALL
        SELECT DISTINCT * FROM (
            SELECT known.environment, known.layer_name, edges.upstream_name, known.distance + 1
            FROM reached known
            JOIN edges ON edges.environment = known.environment AND edges.layer_name = known.upstream_name
        ) ANTI JOIN recurring.reached USING (environment, layer_name, upstream_name)
    )
    SELECT *, EXISTS (
        SELECT 1 FROM layer_definitions known
        WHERE known.environment = reached.environment AND known.layer_name = reached.upstream_name
    ) AS is_registered
    FROM reached
"""

ROTATED_VERSIONS = """
    WITH versions AS (SELECT * FROM config_files WHERE version_number IS NOT NULL),
    registered AS (SELECT DISTINCT pipeline_name AS name FROM onboarding_requests)
    SELECT pipeline_id, environment, version_number, config_path,
           CASE WHEN environment <> 'prod' OR pipeline_id NOT IN (SELECT name FROM registered) THEN version_status
                WHEN row_number() OVER (PARTITION BY pipeline_id, environment, version_status
                                        ORDER BY version_number DESC, config_path DESC) > 1 THEN version_status
                WHEN version_status = 'current' THEN 'previous'
                WHEN version_status = 'previous' THEN 'archived' ELSE version_status END AS version_status,
           false AS is_new
    FROM versions
    UNION ALL
    SELECT name, 'prod', coalesce(max(version_number), 0) + 1,
           'configs/' || name || '/' || name || '_prod_20240701_000000_config.json', 'current', true
    FROM registered LEFT JOIN versions ON pipeline_id = name AND environment = 'prod' GROUP BY name
"""

CURRENT_CONFIGS = f"""
    WITH files AS {_TIMESTAMPED_FILES}, chosen AS (
        SELECT pipeline_id, environment,
               first(config_path ORDER BY version_number DESC NULLS LAST, config_path DESC)
                   FILTER (version_status = 'current') AS registered_path,
               arg_max(config_path, stamped_at) FILTER (
                   config_path = concat('configs/', pipeline_id, '/', pipeline_id, '_', environment, '_', stamp,
                                        '_config.json')
               ) AS newest_path
        FROM files GROUP BY ALL
    )
    SELECT chosen.pipeline_id, chosen.environment, config_path,
           CASE WHEN registered_path IS NOT NULL THEN 'registry'
                WHEN newest_path IS NOT NULL THEN 'newest_file' END AS resolved_by,
           newest_path,
           coalesce((document ->> 'pipeline_id') = chosen.pipeline_id
                    AND (document ->> 'environment') = chosen.environment, false) AS is_usable
    FROM chosen
    LEFT JOIN (SELECT config_path, {json_object("config_json")} AS document FROM files)
        ON config_path = coalesce(registered_path, newest_path)
"""

RETENTION_OUTCOMES = f"""
    SELECT config_path, stamped_at AS file_generated_at,
           CASE WHEN stamped_at >= TIMESTAMP '2024-06-24' THEN 'skipped_recent'
                WHEN version_status = 'current' THEN 'skipped_active' ELSE 'moved' END AS outcome,
           CASE WHEN outcome = 'moved'
                THEN concat_ws('/', 'configs', pieces[2], 'archive', stamp[1:4], stamp[5:6], pieces[3])
           END AS archive_path
    FROM (SELECT *, string_split(config_path, '/') AS pieces FROM {_TIMESTAMPED_FILES})
    WHERE len(pieces) = 3 AND pieces[1] = 'configs' AND pieces[2] NOT IN ('archive', '') AND stamped_at IS NOT NULL
"""

CONFIG_LAYERS = f"""
    SELECT config_path, position, layer ->> 'name' AS layer_name, layer ->> 'layer_type' AS layer_type,
           layer ->> 'dlt_mode' AS dlt_mode,
           coalesce(layer ->> 'load_type', CASE WHEN layer_type = 'spark' THEN 'full' END) AS load_type,
           coalesce(layer ->> 'materialization', CASE WHEN layer_type = 'spark' THEN 'table' END) AS materialization,
           layer ->> '$.source.path' AS source_path, layer ->> '$.source.table_name' AS source_table,
           layer ->> '$.target.table_name' AS target_table, layer ->> '$.keys[*]' AS key_columns,
           CAST(coalesce(json_array_length(layer, '$.expect_rules'), 0) AS INTEGER) AS expectation_count
    FROM {_CONFIG_LAYERS}
"""

VIEW_REFRESH_DECISIONS = rf"""
    WITH gold AS (
        SELECT *, layer ->> '$.target.table_name' AS target_table,
               CASE WHEN (layer ->> 'materialization') = 'materialized_view' THEN CAST(to_json({{
                   'query': regexp_replace(coalesce(layer ->> '$.sql_transform.query', ''), '^\s+|\s*;*\s*$', '', 'g'),
                   'partition_cols': layer ->> '$.partition_cols[*]'
               }}) AS VARCHAR) ELSE 'other' END AS definition
        FROM {_CONFIG_LAYERS}
        WHERE version_number IS NOT NULL AND (layer ->> 'layer_type') = 'spark' AND target_table IS NOT NULL
    ), compared AS (
        SELECT *, lag(definition) OVER (
            PARTITION BY pipeline_id, environment, target_table ORDER BY version_number, config_path, position
        ) AS earlier
        FROM gold
    )
    SELECT config_path, position, target_table,
           CASE WHEN earlier IS NULL THEN 'create' WHEN earlier = 'other' THEN 'refuse'
                WHEN earlier = definition THEN 'refresh' ELSE 'replace' END AS decision,
           left(sha256(definition), 16) AS definition_hash
    FROM compared WHERE definition <> 'other'
"""

REGISTRATION_OUTCOMES = f"""
    SELECT pipeline_name, coalesce(active, 0) AS active_count, coalesce(faulty, 0) AS faulty_count,
           CASE WHEN active IS NULL THEN 'skipped' WHEN faulty > 0 THEN 'refused' ELSE 'registered' END AS status,
           CASE WHEN status = 'registered' THEN coalesce(highest, 0) + 1 ELSE marked END AS current_version
    FROM (SELECT DISTINCT pipeline_name FROM onboarding_requests)
    LEFT JOIN (SELECT pipeline_name, count(*) AS active FROM {_TABLE_SETTINGS} GROUP BY ALL) USING (pipeline_name)
    LEFT JOIN (SELECT pipeline_name, count(DISTINCT table_name) AS faulty FROM ({ONBOARDING_ERRORS}) GROUP BY ALL)
        USING (pipeline_name)
    LEFT JOIN (
        SELECT pipeline_id AS pipeline_name, max(version_number) AS highest,
               max(version_number) FILTER (version_status = 'current') AS marked
        FROM config_files WHERE environment = 'prod' GROUP BY ALL
    ) USING (pipeline_name)
"""

FEED_SETTINGS = _TABLE_SETTINGS.replace("onboarding_requests", "feed_requests")
_IS_CHANGE_TRACKING_COLUMN = (
    "list_contains([property.value FOR property IN entry.properties], '_change_mode')"
)
FEED_DICTIONARIES = f"""(
    SELECT table_name, primary_keys,
           [entry.name FOR entry IN entries IF {_IS_CHANGE_TRACKING_COLUMN}
            AND upper(entry.dataType) = 'DECIMAL'][-1] AS sequence_col,
           [entry.name FOR entry IN entries IF {_IS_CHANGE_TRACKING_COLUMN} AND upper(entry.dataType) IN ('NVARCHAR', 'VARCHAR')
            AND CAST(entry.length AS VARCHAR) = '1'][-1] AS operation_col
    FROM {_CURRENT_DICTIONARIES.replace("source_dictionaries", "feed_dictionaries")}
)"""

REPAIRED_DELETE_CONDITIONS = rf"""
    SELECT pipeline_name, table_name, CASE WHEN is_requested THEN 'request' ELSE 'dictionary' END AS origin,
           CASE WHEN is_requested IS NOT TRUE THEN operation_col || ' = ''D'''
                WHEN len(sides) <> 2 OR name = '' OR value = ''
                  OR regexp_matches(written, '(?i)!=|<>|<=|>=|\b(AND|OR|IN|LIKE|NOT|IS|BETWEEN)\b') THEN written
                ELSE CASE WHEN name LIKE '/%' THEN '`' || name || '`' ELSE name END
                  || ' = ' || chr(39) || replace(value, chr(39), repeat(chr(39), 2)) || chr(39) END AS delete_condition
    FROM (
        SELECT *, soft_delete_condition AS written, regexp_matches(written, '(?i)=|<>|\b(LIKE|IS)\b') AS is_requested,
               string_split(written, '=') AS sides, trim(sides[1], ' ') AS name,
               trim(trim(trim(trim(sides[2], ' '), chr(39)), chr(34)), ' ') AS value
        FROM {FEED_SETTINGS.replace("coalesce(flag, '')", "'on'")} WHERE load_type = 'scd2'
    ) LEFT JOIN {FEED_DICTIONARIES} USING (table_name)
"""
