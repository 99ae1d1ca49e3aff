"""DuckDB reference queries for the expected results of the gold jobs."""

from tierforge.jobs.estate_sql import (
    CURRENT_ITEMS,
    CURRENT_MATERIALS,
    CURRENT_ORDERS,
    FIRST_QUARTER_ITEMS,
    IN_FIRST_QUARTER,
    NOT_DELETED,
    POSTINGS,
    current_rows,
    deduplicated_changes,
)

ORDERS_PER_CUSTOMER = f"""
    SELECT customer_id, count(*) AS order_count, count(*) FILTER (order_status = 'OPEN') AS open_count,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM {CURRENT_ORDERS} GROUP BY customer_id
"""

OPEN_ORDER_SNAPSHOTS = f"""
    SELECT order_id, written_in, customer_id, sales_org, order_status, __timestamp
    FROM (
        SELECT *, 1 AS written_in FROM {current_rows("order_changes", "order_id", IN_FIRST_QUARTER)}
        UNION ALL SELECT *, 2 FROM {CURRENT_ORDERS}
    )
    WHERE order_status IN ('OPEN', 'BLOCKED')
"""

ITEM_MOVEMENTS = f"""
    WITH stored AS (SELECT * FROM order_item_changes WHERE {IN_FIRST_QUARTER})
    SELECT row_id, order_id, item_no, quantity, net_value, __timestamp, __operation_type, written_in
    FROM (
        SELECT *, 1 AS written_in FROM stored
        UNION ALL SELECT *, 2 FROM order_item_changes
        WHERE __timestamp > (SELECT max(__timestamp) FROM stored) OR (SELECT max(__timestamp) IS NULL FROM stored)
    )
"""

PLANT_DEMAND = f"""
    WITH summaries AS (
        SELECT material_id, plant, written_in, count(*) AS item_count,
               CAST(sum(quantity) AS DECIMAL(23,3)) AS quantity, max(__timestamp) AS last_change
        FROM (SELECT *, 1 AS written_in FROM {FIRST_QUARTER_ITEMS} UNION ALL SELECT *, 2 FROM {CURRENT_ITEMS})
        GROUP BY ALL
    ), stored AS (SELECT * FROM summaries WHERE written_in = 1), newer AS (
        SELECT * FROM summaries
        WHERE written_in = 2 AND coalesce(last_change > (SELECT max(last_change) FROM stored), true)
    )
    SELECT * FROM stored ANTI JOIN newer USING (material_id, plant) UNION ALL SELECT * FROM newer
"""

UNFINISHED_ITEMS = f"""
    SELECT order_id, item_no, material_id, quantity, item_status, description, material_group
    FROM {CURRENT_ITEMS} LEFT JOIN {CURRENT_MATERIALS} USING (material_id)
    WHERE item_status IN ('A', 'B') AND deletion_flag IS DISTINCT FROM 'X'
"""

SALES_LINES = f"""
    SELECT CAST(order_id AS VARCHAR) AS sales_document, item_no AS line_number,
           CAST(coalesce(net_value, 0) AS DECIMAL(15,2)) AS amount, CAST(__timestamp AS DATE) AS changed_on,
           coalesce(item_status = 'C', false) AS is_complete
    FROM {CURRENT_ITEMS}
"""

ITEM_JOURNAL = """
    SELECT row_id AS entry_id, order_id || '' AS sales_document, item_no AS line_number,
           coalesce(net_value, 0) AS amount, CAST(__timestamp AS DATE) AS changed_on
    FROM order_item_changes WHERE __timestamp IS NOT NULL
"""

ITEMS_BY_ORDER_MONTH = f"""
    SELECT order_id, item_no, sales_org, net_value, currency, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month
    FROM {CURRENT_ITEMS} JOIN {CURRENT_ORDERS} USING (order_id)
"""

MONTHLY_REVENUE = f"""
    SELECT sales_org, CAST(date_trunc('month', order_date) AS DATE) AS order_month, material_group, currency,
           count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           CAST(sum(net_value) AS DECIMAL(25,2)) AS revenue
    FROM {CURRENT_ITEMS} JOIN {CURRENT_ORDERS} USING (order_id) LEFT JOIN {CURRENT_MATERIALS} USING (material_id)
    WHERE order_status IS DISTINCT FROM 'CANCELLED' GROUP BY ALL
"""

CUSTOMER_RANKS = f"""
    WITH customers AS (
        SELECT sales_org, currency, customer_id, count(DISTINCT order_id) AS order_count,
               CAST(sum(coalesce(net_value, 0)) AS DECIMAL(35,2)) AS revenue
        FROM {CURRENT_ITEMS} JOIN {CURRENT_ORDERS} USING (order_id) WHERE customer_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, CAST(rank() OVER (PARTITION BY sales_org, currency ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
           CAST(revenue AS DOUBLE) / CAST(nullif(sum(revenue) OVER (PARTITION BY sales_org, currency), 0) AS DOUBLE)
               AS revenue_share
    FROM customers
"""

NUMBERED_ORDER_LINES = f"""
    SELECT order_id, item_no, CAST(coalesce(net_value, 0) AS DECIMAL(15,2)) AS net_value,
           CAST(row_number() OVER lines AS INTEGER) AS line_rank,
           CAST(sum(coalesce(net_value, 0)) OVER lines AS DECIMAL(25,2)) AS running_value
    FROM {CURRENT_ITEMS} WHERE deletion_flag IS DISTINCT FROM 'X'
    WINDOW lines AS (PARTITION BY order_id ORDER BY item_no)
"""

ACCOUNT_BALANCES = f"""
    SELECT *, CAST(sum(amount) OVER (PARTITION BY account ORDER BY posting_month) AS DECIMAL(35,2)) AS balance
    FROM (
        SELECT account, CAST(date_trunc('month', posting_date) AS DATE) AS posting_month, count(*) AS posting_count,
               CAST(sum(amount) AS DECIMAL(25,2)) AS amount
        FROM {POSTINGS}
        WHERE account IS NOT NULL AND posting_date IS NOT NULL AND amount IS NOT NULL AND __timestamp IS NOT NULL
        GROUP BY ALL
    )
"""

ITEM_COSTS = f"""
    SELECT order_id, item_no, items.material_id, items.__timestamp AS changed_at, versions.row_id AS material_row_id,
           material_group, standard_price,
           CAST(CAST(quantity AS DECIMAL(24,3)) * standard_price AS DECIMAL(24,2)) AS standard_cost
    FROM {CURRENT_ITEMS} items
    LEFT JOIN (SELECT * FROM {deduplicated_changes("material_changes", "material_id")} WHERE {NOT_DELETED}) versions
        ON items.material_id = versions.material_id AND items.__timestamp >= start_at
       AND items.__timestamp < coalesce(end_at, TIMESTAMP 'infinity')
"""

MATERIAL_HIERARCHY = f"""
    WITH RECURSIVE materials AS {CURRENT_MATERIALS}, placed (material_id, root_id, above) AS (
        SELECT material_id, material_id, CAST([] AS BIGINT[]) FROM materials
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT material_id FROM materials)
        UNION ALL
        SELECT materials.material_id, root_id, list_append(above, parent_id)
        FROM materials JOIN placed ON parent_id = placed.material_id
    ), beneath AS (
        SELECT material_id, count(*) AS total FROM (SELECT unnest(above) AS material_id FROM placed) GROUP BY ALL
    )
    SELECT material_id, root_id, CAST(len(above) AS INTEGER) AS depth,
           CASE WHEN root_id IS NOT NULL THEN coalesce(total, 0) END AS descendant_count
    FROM materials LEFT JOIN placed USING (material_id) LEFT JOIN beneath USING (material_id)
"""
