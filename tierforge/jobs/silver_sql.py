"""DuckDB SQL reference queries for the expected results of the CDC jobs."""

from tierforge.jobs.estate_sql import (
    CURRENT_ITEMS,
    NOT_DELETED,
    PARTNERS,
    current_rows,
    last_changes,
    deduplicated_changes,
)

_EFFECTIVE_ITEM_CHANGES = deduplicated_changes(
    "order_item_changes", "order_id, item_no"
)
_LATEST_LINE_FIRST = "__timestamp DESC, __sequence_number DESC NULLS LAST, line_id DESC"

ORDER_STATES = f"""
    SELECT order_id, row_id, customer_id, sales_org, order_status, __timestamp, __sequence_number,
           NOT ({NOT_DELETED}) AS is_deleted
    FROM {last_changes("order_changes", "order_id")}
"""

ITEM_VERSIONS = f"""
    SELECT row_id, order_id, item_no, quantity, net_value, item_status, start_at, start_sequence, end_at, end_sequence
    FROM {_EFFECTIVE_ITEM_CHANGES} WHERE {NOT_DELETED}
"""

TRACKED_ITEM_VERSIONS = f"""
    WITH compared AS (
        SELECT *, {NOT_DELETED} AS lives, row_number() OVER timeline AS number,
               to_json([material_id || '', plant, item_status, ({NOT_DELETED}) || '']) AS tracked
        FROM {_EFFECTIVE_ITEM_CHANGES}
        WINDOW timeline AS (PARTITION BY order_id, item_no ORDER BY __timestamp, __sequence_number NULLS FIRST)
    ), islands AS (
        SELECT *, number - row_number() OVER (PARTITION BY order_id, item_no, tracked ORDER BY number) AS island
        FROM compared
    )
    SELECT arg_min(row_id, number) AS first_row_id, order_id, item_no, material_id, plant, item_status,
           arg_max_null(quantity, number) AS quantity, arg_max_null(net_value, number) AS net_value,
           min(start_at) AS start_at, arg_max_null(end_at, number) AS end_at, count(*) AS change_count
    FROM islands WHERE lives GROUP BY order_id, item_no, material_id, plant, item_status, island
"""

UNFLAGGED_ITEMS = f"""
    SELECT order_id, item_no, row_id, quantity, net_value, item_status, deletion_flag, __timestamp
    FROM {last_changes("order_item_changes", "order_id, item_no", order="__timestamp DESC, row_id DESC")}
    WHERE (__operation_type = 'D' OR (deletion_flag = 'X' AND item_status <> 'C')) IS NOT TRUE
"""

MAPPED_ITEMS = f"""
    WITH mapped AS (
        SELECT * REPLACE (upper(__operation_type) AS __operation_type, coalesce(__timestamp, landed_at) AS __timestamp,
                          nullif(upper(trim(plant, ' ')), '') AS plant)
        FROM order_item_changes
    )
    SELECT order_id, item_no, row_id, plant, quantity, net_value, __timestamp, __operation_type
    FROM {current_rows("mapped", "order_id, item_no")}
"""

LIVE_PARTNERS = f"""
    SELECT partner_id, name, country, credit_limit, __timestamp, __sequence_number
    FROM {current_rows(PARTNERS, "partner_id", order=_LATEST_LINE_FIRST)}
"""

ITEM_AND_ORDER_CHANGE_PAIRS = """
    SELECT items.row_id AS item_row_id, orders.row_id AS order_row_id, order_id, item_no, net_value, customer_id,
           order_status, items.__timestamp AS item_changed_at, orders.__timestamp AS order_changed_at
    FROM order_item_changes items JOIN order_changes orders USING (order_id)
"""

ITEMS_WITH_LATEST_JOINED_CHANGES = f"""
    SELECT order_id, item_no, items.row_id AS item_row_id, material_id, net_value, orders.row_id AS order_row_id,
           sales_org, orders.__operation_type AS order_operation, materials.row_id AS material_row_id, material_group
    FROM {CURRENT_ITEMS} items
    LEFT JOIN {last_changes("order_changes", "order_id")} orders USING (order_id)
    LEFT JOIN {last_changes("material_changes", "material_id")} materials USING (material_id)
"""

ORDER_CHANGES_OUTSIDE_SCOPE = """
    SELECT * EXCLUDE (file_path, landed_at) FROM order_changes
    WHERE (sales_org = 'S100' AND order_type = 'STD') IS NOT TRUE
"""

MONTHLY_UPSERT_COUNTS = f"""
    WITH runs AS (
        SELECT run_month, row_number() OVER (ORDER BY run_month) AS run
        FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS run_month FROM order_item_changes)
    ), seen AS (SELECT * FROM order_item_changes JOIN runs ON landed_at < run_month + INTERVAL 1 MONTH),
    silver AS (SELECT run, order_id, item_no, row_id FROM {current_rows("seen", "run, order_id, item_no")}),
    steps AS (
        SELECT run, earlier.row_id AS old, later.row_id AS new
        FROM (SELECT * REPLACE (run + 1 AS run) FROM silver) earlier
        FULL JOIN silver later USING (run, order_id, item_no)
    )
    SELECT run_month, count(new) FILTER (old IS NULL) AS rows_inserted, count(*) FILTER (old <> new) AS rows_updated,
           count(old) FILTER (new IS NULL) AS rows_deleted, rows_inserted + rows_updated AS rows_written,
           rows_written + rows_deleted AS rows_touched, count(new) AS silver_count
    FROM runs LEFT JOIN steps USING (run) GROUP BY run_month
"""

MONTH_START_BACKLOG = f"""
    WITH seen AS (
        SELECT * FROM order_item_changes
        JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) instants (as_of)
            ON __timestamp <= as_of
    )
    SELECT as_of, item_status, currency, count(*) AS item_count, CAST(sum(net_value) AS DECIMAL(25,2)) AS net_value
    FROM {current_rows("seen", "as_of, order_id, item_no")} GROUP BY ALL
"""

DAILY_ARRIVAL_COUNTS = """
    WITH placed AS (
        SELECT *, CASE WHEN order_id IS NOT NULL AND item_no IS NOT NULL AND __timestamp IS NOT NULL
                       THEN dense_rank() OVER (ORDER BY __timestamp, __sequence_number NULLS FIRST) END AS place
        FROM (SELECT DISTINCT * FROM order_item_changes)
    ), compared AS (
        SELECT landed_at, place, coalesce(max(place) OVER (
            PARTITION BY order_id, item_no ORDER BY epoch_us(landed_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS known
        FROM placed
    )
    SELECT CAST(landed_at AS DATE) AS landing_date, count(*) FILTER (place IS NULL) AS rejected_count,
           count(*) FILTER (place < known) AS late_count, count(*) FILTER (place = known) AS resent_count,
           count(*) FILTER (place > known) AS fresh_count
    FROM compared GROUP BY ALL
"""
