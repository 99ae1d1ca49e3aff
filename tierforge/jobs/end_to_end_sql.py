"""Expected results of the end-to-end jobs, as DuckDB SQL queries."""

from tierforge.jobs.estate_sql import (
    CURRENT_ITEMS,
    CURRENT_MATERIALS,
    CURRENT_ORDERS,
    IN_FIRST_QUARTER,
    JSON_LINES,
    NOT_DELETED,
    POSTINGS,
    last_changes,
    deduplicated_changes,
)

ENRICHED_ITEMS = f"""
    SELECT order_id, item_no, material_id, plant, quantity, net_value, currency, item_status, customer_id,
           sales_org, order_date, order_status, material_group, items.__timestamp AS changed_at
    FROM {CURRENT_ITEMS} items
    LEFT JOIN {CURRENT_ORDERS} USING (order_id)
    LEFT JOIN {CURRENT_MATERIALS} USING (material_id)
"""

LAYER_CONTENTS = f"""
    WITH held (layer_name, key, changed_at) AS (
        SELECT 'items_bronze', order_id || '/' || item_no, __timestamp FROM order_item_changes
        UNION ALL SELECT 'orders_bronze', order_id || '', __timestamp FROM order_changes
        UNION ALL SELECT 'materials_bronze', material_id || '', __timestamp FROM material_changes
        UNION ALL SELECT 'orders_full', order_id || '', __timestamp FROM order_changes
        UNION ALL SELECT 'items_delta', order_id || '/' || item_no, __timestamp FROM order_item_changes
                  WHERE __timestamp IS NOT NULL
        UNION ALL SELECT 'items_scd1', order_id || '/' || item_no, __timestamp FROM {CURRENT_ITEMS}
        UNION ALL SELECT 'materials_scd2', material_id || '', __timestamp
                  FROM {deduplicated_changes("material_changes", "material_id")} WHERE {NOT_DELETED}
    ), layers AS (
        SELECT unnest(['items_bronze', 'orders_bronze', 'materials_bronze', 'orders_full', 'items_delta',
                       'items_scd1', 'materials_scd2']) AS layer_name
    )
    SELECT layers.layer_name, count(held.layer_name) AS row_count, count(DISTINCT key) AS key_count,
           max(changed_at) AS last_change
    FROM layers LEFT JOIN held USING (layer_name) GROUP BY ALL
"""

DRILL_RECONCILIATIONS = f"""
    WITH items AS {CURRENT_ITEMS}, counts (gold_table, silver_agg_count, gold_count) AS (
        SELECT 'items_copy', count(*), count(*) FROM items
        UNION ALL SELECT 'broken', count(*), NULL FROM items
        UNION ALL SELECT 'open_items', count(*), count(*) FILTER (item_status = 'A') FROM items
        UNION ALL SELECT 'plant_totals', count(*), count(DISTINCT [plant]) FROM items
        UNION ALL SELECT 'raw_items', NULL, count(*) FROM order_item_changes
    )
    SELECT *, 100 * abs(silver_agg_count - gold_count) / greatest(silver_agg_count, 1) AS count_diff_pct,
           CASE WHEN gold_count IS NULL THEN 'GOLD_FAILED' WHEN silver_agg_count IS NULL THEN 'UNKNOWN'
                WHEN silver_agg_count = gold_count THEN 'PASS' ELSE 'FAIL' END AS reconciliation_status
    FROM counts
"""

ORDER_TO_CASH_RUN_LOG = f"""
    WITH items AS (
        SELECT * FROM order_item_changes WHERE regexp_matches(file_path, '^ORDER_ITEMS/(initial|delta|resend)/')
    ), orders AS (SELECT * FROM order_changes WHERE regexp_matches(file_path, '^(BRANCH/)?ORDERS/')),
    materials AS (SELECT * FROM material_changes WHERE file_path LIKE 'MATERIALS/%'),
    postings AS (
        SELECT *, account IS NOT NULL AND amount IS NOT NULL AS kept FROM {POSTINGS} WHERE file_path LIKE 'POSTINGS/%'
    ), partners AS (SELECT * FROM {JSON_LINES} WHERE file_path LIKE 'PARTNERS/%'),
    feeds (entity, landed, bronze, silver, gold_name, ignored) AS (
        SELECT 'items', count(*), count(order_id + item_no), (
            SELECT count(*) FROM {last_changes("items", "order_id, item_no")}
            WHERE upper(__operation_type) IS DISTINCT FROM 'D'
        ), 'sales', count(order_id + item_no) FILTER (__timestamp IS NULL) FROM items
        UNION ALL SELECT 'orders', count(*), count(*), count(DISTINCT order_id) FILTER (__timestamp IS NOT NULL),
                         'order_status', count(*) FILTER (order_id IS NULL OR __timestamp IS NULL) FROM orders
        UNION ALL SELECT 'materials', count(*), count(*), (
            SELECT count(*) FROM {deduplicated_changes("materials", "material_id")} WHERE {NOT_DELETED}
        ), NULL, count(*) FILTER (material_id IS NULL OR __timestamp IS NULL) FROM materials
        UNION ALL SELECT 'postings', count(*), count(*) FILTER (kept), count(__timestamp) FILTER (kept), 'ledger',
                         count(*) FILTER (kept AND __timestamp IS NULL) FROM postings
        UNION ALL SELECT 'partners', count(*), count(*), count(*), NULL, 0 FROM partners
    )
    SELECT 'lake.bronze.' || entity AS layer_name, 'source_to_bronze' AS stage, 'success' AS status,
           landed AS rows_read, bronze AS rows_written, landed - bronze AS rows_rejected FROM feeds
    UNION ALL SELECT 'lake.silver.' || entity, 'bronze_to_silver', 'success', bronze, silver, ignored FROM feeds
    UNION ALL SELECT 'lake.gold.' || gold_name, 'silver_to_gold', 'success', silver,
                     CASE WHEN gold_name <> 'ledger' THEN silver END, NULL FROM feeds WHERE gold_name IS NOT NULL
"""

ALL_ORDER_CHANGES = "SELECT * EXCLUDE (file_path, landed_at) FROM order_changes"

TIMESTAMPED_ITEM_CHANGES = "SELECT * EXCLUDE (file_path, landed_at) FROM order_item_changes WHERE __timestamp IS NOT NULL"

LIVE_ITEMS = f"SELECT * EXCLUDE (file_path, landed_at) FROM {CURRENT_ITEMS}"

MATERIAL_VERSIONS = f"""
    SELECT row_id, material_id, parent_id, material_group, description, standard_price, last_counted,
           start_at, start_sequence, end_at, end_sequence, end_at IS NULL AS is_current
    FROM {deduplicated_changes("material_changes", "material_id")} WHERE {NOT_DELETED}
"""

MERGED_ORDERS = f"""
    WITH stored AS {last_changes("order_changes", "order_id", IN_FIRST_QUARTER)}, newer AS (
        SELECT * FROM {last_changes("order_changes", "order_id")}
        WHERE coalesce(__timestamp > (SELECT max(__timestamp) FROM stored), true)
    )
    SELECT * EXCLUDE (file_path, landed_at), 1 AS written_in FROM stored ANTI JOIN newer USING (order_id)
    UNION ALL SELECT * EXCLUDE (file_path, landed_at), 2 FROM newer
"""
