"""DuckDB reference queries for the expected results of the monitoring jobs."""

from tierforge.jobs.estate_sql import (
    CURRENT_ITEMS,
    FIRST_QUARTER_ITEMS,
    count_or_zero,
    json_object,
    latest_definitions,
)
from tierforge.jobs.registry_sql import GOLD_LINEAGE

_LAYERS = f"(SELECT target_table, dlt_mode, source_table FROM {latest_definitions('target_table')})"

_PROGRESS_EVENTS = f"""(
    SELECT event_id, event_ts, origin.pipeline_id, origin.update_id, origin.flow_name,
           CASE WHEN json_type(document, '$.flow_progress.status') = 'VARCHAR'
                THEN document ->> '$.flow_progress.status' END AS reported,
           {count_or_zero("(document ->> '$.flow_progress.data_quality.dropped_records')")} AS dropped
    FROM (SELECT *, {json_object("details")} AS document FROM flow_events WHERE event_type = 'flow_progress')
)"""

_FLOW_OUTCOME = """
    CASE WHEN bool_or(reported = 'FAILED') THEN 'failed' ELSE 'success' END AS status,
    min(event_ts) AS started_at, max(event_ts) AS completed_at
"""

_COMMITS = f"""(
    SELECT table_name, commit_ts,
           if(operation = 'MERGE', {count_or_zero("operation_metrics['numTargetRowsInserted']")}, 0) AS inserted,
           if(operation = 'MERGE', {count_or_zero("operation_metrics['numTargetRowsUpdated']")}, 0) AS updated,
           if(operation = 'MERGE', {count_or_zero("operation_metrics['numTargetRowsDeleted']")}, 0) AS deleted,
           if(operation IN ('WRITE', 'STREAMING UPDATE', 'APPEND'),
              {count_or_zero("operation_metrics['numOutputRows']")}, 0) AS appended
    FROM commit_history
)"""

_SILVER_AND_MERGED_GOLD = f"""
    silver AS {CURRENT_ITEMS}, stored AS {FIRST_QUARTER_ITEMS},
    newer AS (SELECT * FROM silver WHERE coalesce(__timestamp > (SELECT max(__timestamp) FROM stored), true)),
    gold AS (SELECT * FROM stored ANTI JOIN newer USING (order_id, item_no) UNION ALL SELECT * FROM newer)
"""

COLLECTED_RUN_LOG = f"""
    WITH latest AS (
        SELECT origin.pipeline_id, origin.update_id FROM flow_events
        WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin.pipeline_id ORDER BY event_ts DESC, event_id DESC) = 1
    ), flows AS (
        SELECT pipeline_id, update_id, flow_name, {_FLOW_OUTCOME}, CAST(sum(dropped) AS BIGINT) AS rows_rejected
        FROM {_PROGRESS_EVENTS} JOIN latest USING (pipeline_id, update_id) WHERE flow_name IS NOT NULL
        GROUP BY ALL HAVING bool_or(reported IN ('COMPLETED', 'FAILED'))
    ), based AS (
        SELECT *, (
            SELECT max(runs.completed_at) FROM layer_runs runs
            WHERE layer_name = flow_name AND runs.status = 'success' AND run_group_id <> update_id
        ) AS since_at
        FROM flows LEFT JOIN {_LAYERS} ON target_table = flow_name
    ), counted AS (
        SELECT *, CASE WHEN status = 'success' THEN (
            SELECT CAST(sum(CASE WHEN commit_ts <= since_at THEN 0
                                 WHEN dlt_mode IN ('upsert', 'history') THEN inserted + updated
                                 ELSE appended END) AS BIGINT)
            FROM {_COMMITS} WHERE table_name = target_table
        ) END AS rows_written
        FROM based
    )
    SELECT own.* EXCLUDE (target_table, dlt_mode, source_table, since_at),
           if(own.dlt_mode = 'bronze', own.rows_written + own.rows_rejected, upstream.rows_written) AS rows_read
    FROM counted own
    LEFT JOIN counted upstream ON upstream.pipeline_id = own.pipeline_id AND upstream.flow_name = own.source_table
"""

FLOW_OUTCOMES = f"""
    SELECT update_id, flow_name, {_FLOW_OUTCOME},
           (epoch_us(completed_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
           count(*) FILTER (reported IN ('COMPLETED', 'FAILED')) AS terminal_count,
           CAST(sum(dropped) AS BIGINT) AS rows_rejected
    FROM {_PROGRESS_EVENTS} WHERE update_id IS NOT NULL AND flow_name IS NOT NULL
    GROUP BY update_id, flow_name HAVING terminal_count > 0
"""

LATEST_FLOW_STATUS = f"""
    SELECT pipeline_id, flow_name, reported AS status, update_id, event_ts AS status_at,
           count(*) OVER flow AS event_count, count(*) FILTER (reported = 'FAILED') OVER flow AS failure_count
    FROM (SELECT DISTINCT * FROM {_PROGRESS_EVENTS})
    WHERE pipeline_id IS NOT NULL AND flow_name IS NOT NULL AND reported IS NOT NULL
    WINDOW flow AS (PARTITION BY pipeline_id, flow_name)
    QUALIFY row_number() OVER (PARTITION BY pipeline_id, flow_name ORDER BY event_ts DESC, event_id DESC) = 1
"""

WRITES_SINCE_LAST_SUCCESS = f"""
    WITH baselines AS (
        SELECT layer_name AS table_name, max(completed_at) AS since_at FROM layer_runs
        WHERE status = 'success' GROUP BY ALL
    ), totals AS (
        SELECT table_name, since_at, CAST(sum(if(counts, inserted, 0)) AS BIGINT) AS rows_inserted,
               CAST(sum(if(counts, updated, 0)) AS BIGINT) AS rows_updated,
               CAST(sum(if(counts, deleted, 0)) AS BIGINT) AS rows_deleted,
               CAST(sum(if(counts, appended, 0)) AS BIGINT) AS rows_output
        FROM (
            SELECT *, since_at IS NULL OR commit_ts > since_at AS counts
            FROM {_COMMITS} LEFT JOIN baselines USING (table_name)
        )
        GROUP BY ALL
    )
    SELECT totals.*, if(dlt_mode IN ('upsert', 'history'), rows_inserted + rows_updated, rows_output) AS rows_written,
           rows_written + if(dlt_mode IN ('upsert', 'history'), rows_deleted, 0) AS rows_touched
    FROM totals LEFT JOIN {_LAYERS} ON target_table = table_name
"""

LAST_SUCCESSES = """
    SELECT layer_name, run_group_id AS current_group_id, status AS current_status, (
        SELECT max(other.completed_at) FROM layer_runs other
        WHERE other.layer_name = runs.layer_name AND other.status = 'success'
          AND other.run_group_id <> runs.run_group_id
    ) AS last_success_at
    FROM (
        SELECT * FROM layer_runs WHERE run_group_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY layer_name ORDER BY started_at DESC, run_id DESC) = 1
    ) runs
"""

ENRICHED_RUN_LOG = f"""
    WITH upstream AS (
        SELECT run_group_id, layer_name AS source_table, rows_written AS passed FROM layer_runs
        QUALIFY row_number() OVER (PARTITION BY run_group_id, layer_name ORDER BY started_at DESC, run_id DESC) = 1
    )
    SELECT run_id, run_group_id, layer_name,
           if(dlt_mode = 'bronze', rows_written + coalesce(rows_rejected, 0), passed) AS rows_read, rows_written,
           (epoch_us(completed_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
    FROM layer_runs LEFT JOIN {_LAYERS} ON target_table = layer_name
    LEFT JOIN upstream USING (run_group_id, source_table)
"""

FAILED_LAYER_ALERTS = """
    SELECT run_id, pipeline_id, environment,
           left('[' || upper(environment) || '] ' || if(layer_type = 'spark', 'Gold', 'Bronze/silver')
                || ' layer failed — ' || layer_name, 500) AS subject,
           left(concat_ws(chr(10), 'Pipeline: ' || pipeline_id, 'Layer: ' || layer_name,
                          'Environment: ' || environment, '', concat('Error: ', error_message)), 2000) AS body,
           'critical' AS severity, false AS is_resolved, coalesce(completed_at, started_at) AS alert_at
    FROM layer_runs WHERE status = 'failed'
"""

PENDING_RECONCILIATIONS = f"""
    WITH writes AS ({WRITES_SINCE_LAST_SUCCESS})
    SELECT lineage.* EXCLUDE (stage), bronze.rows_written AS bronze_count, silver.rows_touched AS silver_count,
           'PENDING' AS reconciliation_status
    FROM ({GOLD_LINEAGE}) lineage
    LEFT JOIN writes bronze ON bronze.table_name = bronze_table
    LEFT JOIN writes silver ON silver.table_name = silver_table
"""

PLANT_COUNT_DIFFERENCES = f"""
    WITH {_SILVER_AND_MERGED_GOLD}
    SELECT plant, count(*) FILTER (side = 'silver') AS silver_agg_count, count(*) FILTER (side = 'gold') AS gold_count,
           coalesce(100 * abs(silver_agg_count - gold_count) / nullif(silver_agg_count, 0), 100) AS count_diff_pct,
           if(silver_agg_count = gold_count, 'PASS', 'FAIL') AS reconciliation_status
    FROM (SELECT plant, 'silver' AS side FROM silver UNION ALL SELECT plant, 'gold' FROM gold) GROUP BY plant
"""

ITEM_KEY_DIFFERENCES = f"""
    WITH {_SILVER_AND_MERGED_GOLD}
    SELECT order_id, item_no,
           CASE WHEN gold.row_id IS NULL THEN 'missing' WHEN silver.row_id IS NULL THEN 'surplus'
                ELSE 'stale' END AS difference,
           silver.row_id AS silver_row_id, gold.row_id AS gold_row_id
    FROM silver FULL JOIN gold USING (order_id, item_no) WHERE silver.row_id IS DISTINCT FROM gold.row_id
"""
