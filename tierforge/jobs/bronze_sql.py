"""Expected results of the ingestion jobs, as DuckDB SQL queries."""

from tierforge.jobs.estate_sql import IN_FIRST_QUARTER, JSON_MEMBERS, PARTNERS, POSTINGS

_SYSTEM_NAMES = "('__timestamp', '__operation_type', '__sequence_number')"

ITEM_CHANGES_BY_RUN = f"""
    SELECT * EXCLUDE (file_path, landed_at), CASE WHEN {IN_FIRST_QUARTER} THEN 1 ELSE 2 END AS written_in
    FROM order_item_changes
"""

ITEM_CHANGES_IN_LISTED_FOLDERS = """
    SELECT row_id, split_part(file_path, '/', 2) AS folder, order_id, item_no, material_id, quantity, net_value,
           __timestamp, __operation_type, __sequence_number
    FROM order_item_changes WHERE regexp_matches(file_path, '^ORDER_ITEMS/(initial|delta)/')
"""

ORDER_CHANGES_BY_FLOW = """
    SELECT * EXCLUDE (file_path, landed_at, folder)
    FROM order_changes
    JOIN (VALUES ('ORDERS/initial/', 0), ('ORDERS/delta/', 1), ('BRANCH/ORDERS/', 2)) flows (folder, flow_no)
        ON starts_with(file_path, folder)
"""

ARCHIVED_FILES = """
    SELECT file_path, max(landed_at) AS processed_at, processed_at < TIMESTAMP '2024-06-24' AS is_archived,
           CASE WHEN is_archived THEN '_archive/ORDERS/'
                ELSE 'ORDERS/' || split_part(file_path, '/', 2) || '/' END AS location,
           count(*) AS row_count
    FROM order_changes WHERE regexp_matches(file_path, '^ORDERS/(initial|delta)/') GROUP BY file_path
"""

TYPED_POSTINGS = f"""
    SELECT * EXCLUDE (fields), list_filter(list_concat([
        CASE WHEN doc_no IS NULL THEN 'doc_no=' || fields[1] END,
        CASE WHEN posting_date IS NULL THEN 'posting_date=' || fields[3] END,
        CASE WHEN amount IS NULL THEN 'amount=' || fields[4] END,
        CASE WHEN __timestamp IS NULL THEN '__timestamp=' || fields[6] END
    ], list_transform(fields[8:], lambda text, n: '_c' || (n + 6) || '=' || text)), lambda note: note IS NOT NULL)
        AS rescued
    FROM {POSTINGS}
"""

TYPED_PARTNERS = f"""
    SELECT file_path, partner_id, name, country, credit_limit, blocked, ext_rating,
           [hint FOR hint IN ['partner_id', 'name', 'country', 'credit_limit', 'blocked', '/EXT/RATING']
                 IF list_contains(misfits, hint)] AS rescued_keys,
           is_malformed
    FROM {PARTNERS}
"""

HINTED_ITEMS = """
    SELECT row_id, if(is_whole, try_cast(quantity AS INTEGER), NULL) AS quantity,
           if(is_code, currency, NULL) AS currency, if(is_whole, NULL, items.quantity) AS rescued_quantity,
           if(is_code, NULL, items.currency) AS rescued_currency
    FROM (
        SELECT *, quantity = try_cast(quantity AS INTEGER) AS is_whole,
               regexp_full_match(currency, '[A-Z]{3}') AS is_code
        FROM order_item_changes
    ) items
"""

INFERRED_PARTNER_SCHEMA = f"""
    WITH inferred AS (
        SELECT CASE WHEN lower(key) IN {_SYSTEM_NAMES} THEN lower(key) ELSE key END AS column_name,
               CASE WHEN bool_and(kind = 'integer' AND try_cast(text AS BIGINT) IS NOT NULL) FILTER (kind IS NOT NULL)
                        THEN 'bigint'
                    WHEN bool_and(kind IN ('integer', 'fraction')) THEN 'double'
                    WHEN min(kind) = max(kind) THEN min(kind) ELSE 'string' END AS inferred_type,
               count(kind) AS value_count
        FROM {JSON_MEMBERS} GROUP BY ALL
    ), hints (column_name, hint) AS (
        VALUES ('partner_id', 'bigint'), ('/EXT/RATING', 'int'), ('__timestamp', 'timestamp_ntz'),
               ('__operation_type', 'string'), ('__sequence_number', 'decimal(20,0)')
    )
    SELECT column_name, inferred_type, coalesce(hint, inferred_type) AS final_type,
           final_type NOT IN ('struct', 'array') AS is_storable, value_count
    FROM inferred LEFT JOIN hints USING (column_name)
"""

DRIFTING_PARTNER_FIELDS = f"""
    SELECT key AS field_name, count(DISTINCT line_id) AS line_count, count(DISTINCT file_path) AS file_count,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM {JSON_MEMBERS}
    WHERE key NOT IN ('partner_id', 'name', 'country', 'credit_limit', 'blocked', '/EXT/RATING')
      AND lower(key) NOT IN {_SYSTEM_NAMES}
    GROUP BY key
"""

PARTNER_SYSTEM_COLUMNS = f"""
    SELECT line_id, __timestamp, __operation_type, __sequence_number FROM {PARTNERS} WHERE NOT is_malformed
"""

FLAT_MATERIAL_CHANGES = "SELECT * EXCLUDE (sizes, barcodes) FROM material_changes"

# DuckDB divides decimals as doubles, so compute the unit price with integer arithmetic in units of 0.0001.
CLEANED_ITEMS = """
    WITH cleaned AS (
        SELECT row_id, order_id, item_no, __timestamp,
               nullif(upper(trim(plant, ' ')), '') AS plant, nullif(upper(trim(currency, ' ')), '') AS currency,
               CASE WHEN regexp_full_match(delivery_date, '[0-9]{8}') AND delivery_date NOT LIKE '0000%'
                    THEN CAST(try_strptime(delivery_date, '%Y%m%d') AS DATE) END AS delivery_date,
               CAST(CAST(net_value AS DECIMAL(30,2)) * 10000000 AS HUGEINT) AS dividend,
               nullif(CAST(quantity * 1000 AS HUGEINT), 0) AS divisor
        FROM order_item_changes
    )
    SELECT row_id, order_id, item_no, plant, currency, delivery_date,
           CAST(CAST(sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor)))
                     AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(20,4)) AS unit_price,
           delivery_date < CAST(__timestamp AS DATE) AS is_overdue, plant || '/' || currency AS price_zone
    FROM cleaned
"""

ITEM_RULE_COUNTS = """
    WITH passed AS (
        SELECT count(*) AS rows_written, count(order_id + item_no) AS key_set,
               count(*) FILTER (quantity > 0) AS positive_quantity, count(__timestamp) AS has_watermark,
               count(*) FILTER (currency IN ('EUR', 'USD', 'GBP', 'CHF', 'JPY')) AS known_currency
        FROM order_item_changes
    )
    SELECT rule_name, passed_count, rows_written - passed_count AS failed_count, rows_written
    FROM passed UNPIVOT (passed_count FOR rule_name IN (key_set, positive_quantity, has_watermark, known_currency))
"""

VALID_ITEM_CHANGES = """
    SELECT * EXCLUDE (file_path, landed_at) FROM order_item_changes
    WHERE order_id IS NOT NULL AND item_no IS NOT NULL AND __timestamp IS NOT NULL
      AND (__operation_type = 'D' OR quantity > 0)
"""

FAIL_ON_VIOLATION_RESULTS = """
    WITH checked (feed, violation_count, row_count) AS (
        SELECT 'order_item_changes', count(*) FILTER (order_id IS NULL), count(*) FROM order_item_changes
        UNION ALL SELECT 'order_changes', count(*) FILTER (order_date > CAST(landed_at AS DATE)), count(*)
                  FROM order_changes
        UNION ALL SELECT 'material_changes', count(*) FILTER (standard_price < 0), count(*) FROM material_changes
    )
    SELECT feed, CASE WHEN violation_count > 0 THEN 'failed' ELSE 'success' END AS status, violation_count,
           CASE WHEN violation_count > 0 THEN 0 ELSE row_count END AS rows_written
    FROM checked
"""

ROWS_PER_FILE = """
    SELECT file_path, count(*) AS rows_read, count(*) FILTER (kept) AS rows_written,
           count(*) FILTER (NOT kept) AS rows_rejected, count(*) FILTER (kept AND clean IS NOT TRUE) AS rows_warned
    FROM (
        SELECT file_path, order_id IS NOT NULL AND item_no IS NOT NULL AND __timestamp IS NOT NULL AS kept,
               quantity > 0 AND regexp_full_match(plant, '[A-Z]{2}[0-9]{2}') AS clean
        FROM order_item_changes
    )
    GROUP BY file_path
"""

LOOKBACK_ORDER_CHANGES = f"""
    SELECT DISTINCT * EXCLUDE (file_path, landed_at), CASE WHEN {IN_FIRST_QUARTER} THEN 1 ELSE 2 END AS written_in
    FROM order_changes
    WHERE {IN_FIRST_QUARTER}
       OR __timestamp > (SELECT max(__timestamp) - INTERVAL 1 DAY FROM order_changes WHERE {IN_FIRST_QUARTER})
       OR (SELECT max(__timestamp) IS NULL FROM order_changes WHERE {IN_FIRST_QUARTER})
"""
