"""DuckDB reference queries for the expected results of the exact (non-approximate) metric jobs."""

from tierforge.jobs.estate_sql import CURRENT_ITEMS

OPEN_VALUE = f"""
    SELECT plant, currency, CAST(sum(net_value) AS DECIMAL(25,2)) AS open_value
    FROM {CURRENT_ITEMS} WHERE item_status IN ('A', 'B') AND quantity > 0 GROUP BY ALL
"""

AVERAGE_ORDER_VALUE = f"""
    SELECT CAST(sum(net_value) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
    FROM {CURRENT_ITEMS} WHERE currency = 'EUR'
"""
