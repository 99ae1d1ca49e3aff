"""DuckDB reference queries for the exact expected results of the registry-driven pipelines."""

from tierforge.jobs.estate_sql import CURRENT_ORDERS, IN_FIRST_QUARTER, last_changes
from tierforge.jobs.registry_sql import FEED_DICTIONARIES, FEED_SETTINGS

GENERATED_GOLD = f"""
    WITH tables AS (
        SELECT *, coalesce([trim(key) FOR key IN string_split(merge_keys, ',')], primary_keys) AS keys,
               string_split(CASE WHEN soft_delete_condition LIKE '%=%' THEN soft_delete_condition
                                 ELSE '__operation_type=D' END, '=') AS deletes
        FROM {FEED_SETTINGS} LEFT JOIN {FEED_DICTIONARIES} USING (table_name)
        QUALIFY bool_and(load_type IN ('full', 'delta', 'scd1', 'scd2', 'delta_merge') AND source_path IS NOT NULL
                         AND primary_keys IS NOT NULL) OVER (PARTITION BY pipeline_name)
    ), feeds AS (
        SELECT 'order_item_changes' AS table_name, * FROM order_item_changes
        UNION ALL BY NAME SELECT 'order_changes' AS table_name, * FROM order_changes
        UNION ALL BY NAME SELECT 'material_changes' AS table_name, * FROM material_changes
    ), landed AS (
        SELECT *, [json_extract_string(fields, key) FOR key IN keys] AS row_key,
               CASE WHEN sequence_col IS NOT NULL THEN __sequence_number END AS sequence
        FROM (SELECT *, to_json(feeds) AS fields FROM feeds) JOIN tables USING (table_name)
        WHERE silver_table IS NOT NULL
          AND list_bool_or([starts_with(file_path, trim(path)) FOR path IN string_split(source_path, ',')])
    ), standing AS (
        SELECT *, lead(__timestamp) OVER (
            PARTITION BY pipeline_name, table_name, row_key ORDER BY __timestamp, sequence NULLS FIRST) AS end_at
        FROM (
            SELECT * FROM landed WHERE __timestamp IS NOT NULL AND list_count(row_key) = len(row_key)
            QUALIFY row_number() OVER (
                PARTITION BY pipeline_name, table_name, row_key, __timestamp, sequence ORDER BY row_id DESC) = 1
        )
    )
    SELECT pipeline_name, table_name, row_id, order_id, item_no, material_id, net_value, customer_id, order_date,
           order_status, standard_price, __timestamp, __operation_type, end_at
    FROM (
        SELECT * FROM landed WHERE load_type = 'full' OR load_type = 'delta' AND __timestamp IS NOT NULL
        UNION ALL BY NAME
        SELECT * FROM standing WHERE load_type IN ('scd1', 'delta_merge') AND end_at IS NULL
            OR load_type = 'scd2' AND json_extract_string(fields, trim(deletes[1]))
                                      IS DISTINCT FROM trim(deletes[2], ' "' || chr(39))
    )
"""

BOOKING_METRICS = f"""
    WITH pulled AS (
        SELECT * FROM order_changes, (SELECT max(__timestamp) AS mark FROM order_changes WHERE {IN_FIRST_QUARTER})
        WHERE {IN_FIRST_QUARTER} OR mark IS NULL OR __timestamp > mark - INTERVAL 1 DAY
    )
    SELECT sales_org, upper(trim(currency, ' ')) AS currency, count(*) AS item_count, sum(net_value) AS booked_value
    FROM {last_changes("order_item_changes", "order_id, item_no")} items
    JOIN {last_changes("pulled", "order_id")} USING (order_id)
    WHERE upper(items.__operation_type) IS DISTINCT FROM 'D' AND order_status <> 'CANCELLED'
    GROUP BY ALL
"""

CATALOG_ROW_COUNTS = f"""
    SELECT 'sales_orders_bronze' AS object_name, sales_org, count(*) AS row_count FROM order_changes GROUP BY sales_org
    UNION ALL
    SELECT object_name, sales_org, count(*)
    FROM {CURRENT_ORDERS},
         unnest(['sales_orders_silver', 'sales_orders_gold', 'sales_open_gold', 'metric_order_count']) t(object_name)
    WHERE object_name <> 'sales_open_gold' OR order_status = 'OPEN' GROUP BY ALL
"""
