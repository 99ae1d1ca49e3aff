"""DuckDB subqueries and expressions shared by the expected-result queries."""

IN_FIRST_QUARTER = "landed_at < TIMESTAMP '2024-04-01'"
NEWEST_FIRST = "__timestamp DESC, __sequence_number DESC NULLS LAST, row_id DESC"
NOT_DELETED = "__operation_type IS DISTINCT FROM 'D'"


def last_changes(
    table: str, keys: str, predicate: str = "true", order: str = NEWEST_FIRST
) -> str:
    """Build a subquery for each key's latest change matching ``predicate``, ignoring null keys and timestamps."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*keys.split(", "), "__timestamp"]
    )
    return f"""(
        SELECT * FROM {table} WHERE {not_null_filter} AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1
    )"""


def current_rows(
    table: str, keys: str, predicate: str = "true", order: str = NEWEST_FIRST
) -> str:
    return f"(SELECT * FROM {last_changes(table, keys, predicate, order)} WHERE {NOT_DELETED})"


def deduplicated_changes(table: str, keys: str) -> str:
    """Build a subquery that deduplicates changes by key, timestamp and sequence number, adding validity intervals."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*keys.split(", "), "__timestamp"]
    )
    return f"""(
        SELECT *, __timestamp AS start_at, __sequence_number AS start_sequence,
               lead(__timestamp) OVER timeline AS end_at, lead(__sequence_number) OVER timeline AS end_sequence
        FROM (
            SELECT * FROM {table} WHERE {not_null_filter}
            QUALIFY row_number() OVER (PARTITION BY {keys}, __timestamp, __sequence_number ORDER BY row_id DESC) = 1
        )
        WINDOW timeline AS (PARTITION BY {keys} ORDER BY __timestamp, __sequence_number NULLS FIRST)
    )"""


def json_object(expr: str) -> str:
    """Build an expression that casts ``expr`` to JSON, or yields null if it is not a valid JSON object."""
    return rf"CASE WHEN regexp_matches({expr}, '^\s*\{{') THEN try_cast({expr} AS JSON) END"


def strict_timestamp(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    format_check = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS TIMESTAMP) END"


def count_or_zero(expr: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END, 0)"


def split_list(expr: str) -> str:
    return f"[trim(piece, ' ') FOR piece IN string_split(coalesce({expr}, ''), ',') IF trim(piece, ' ') <> '']"


def latest_definitions(keys: str) -> str:
    return f"""(
        SELECT * FROM layer_definitions
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY created_at DESC, definition_id DESC) = 1
    )"""


CURRENT_ITEMS = current_rows("order_item_changes", "order_id, item_no")
FIRST_QUARTER_ITEMS = current_rows(
    "order_item_changes", "order_id, item_no", IN_FIRST_QUARTER
)
CURRENT_ORDERS = current_rows("order_changes", "order_id")
CURRENT_MATERIALS = current_rows("material_changes", "material_id")

POSTINGS = f"""(
    WITH split AS (
        SELECT file_path,
               CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*') THEN [
                   nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
                   FOR raw IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
               ] END AS fields
        FROM landing_lines WHERE file_path LIKE '%.csv' AND line_no <> 1 AND line_text <> ''
    )
    SELECT file_path,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN try_cast(fields[1] AS BIGINT) END AS doc_no,
           fields[2] AS account,
           CAST({strict_timestamp("(fields[3] || ' 00:00:00')")} AS DATE) AS posting_date,
           CASE WHEN regexp_full_match(fields[4], '-?[0-9]{{1,13}}([.][0-9]{{1,2}})?')
                THEN try_cast(fields[4] AS DECIMAL(15,2)) END AS amount,
           fields[5] AS memo, {strict_timestamp("fields[6]")} AS __timestamp, fields[7] AS __operation_type, fields
    FROM split
)"""

JSON_LINES = f"""(
    SELECT *, {json_object("line_text")} AS document FROM landing_lines
    WHERE file_path LIKE '%.json' AND line_text <> ''
)"""

JSON_MEMBERS = f"""(
    SELECT line_id, file_path, landed_at, key, raw ->> '$' AS text,
           CASE WHEN raw IS NULL OR raw = 'null' THEN NULL
                WHEN raw LIKE '"%' THEN 'string'
                WHEN raw LIKE '{{%' THEN 'struct'
                WHEN raw LIKE '[%' THEN 'array'
                WHEN raw IN ('true', 'false') THEN 'boolean'
                WHEN regexp_full_match(raw, '-?[0-9]+') THEN 'integer'
                ELSE 'fraction' END AS kind
    FROM (
        SELECT line_id, file_path, landed_at, member.key, CAST(member.value AS VARCHAR) AS raw
        FROM (SELECT *, unnest(map_entries(CAST(document AS MAP(VARCHAR, JSON)))) AS member FROM {JSON_LINES})
    )
)"""

PARTNERS = f"""(
    WITH fitted AS (
        SELECT line_id, key, kind,
               CASE WHEN key = 'partner_id' THEN kind = 'integer' AND try_cast(text AS BIGINT) IS NOT NULL
                    WHEN key = '/EXT/RATING' THEN kind = 'integer' AND try_cast(text AS INTEGER) IS NOT NULL
                    WHEN key = 'credit_limit' THEN kind IN ('integer', 'fraction')
                    WHEN key = 'blocked' THEN kind = 'boolean'
                    WHEN lower(key) = '__timestamp' THEN kind = 'string' AND {strict_timestamp("text")} IS NOT NULL
                    WHEN lower(key) = '__sequence_number' THEN kind = 'integer' AND length(ltrim(text, '-')) <= 20
                    ELSE kind = 'string' END AS fits,
               CASE WHEN fits THEN text END AS value
        FROM {JSON_MEMBERS}
    )
    SELECT line_id, file_path, document IS NULL AS is_malformed,
           CAST(max(value) FILTER (key = 'partner_id') AS BIGINT) AS partner_id,
           max(value) FILTER (key = 'name') AS name,
           max(value) FILTER (key = 'country') AS country,
           CAST(max(value) FILTER (key = 'credit_limit') AS DOUBLE) AS credit_limit,
           CAST(max(value) FILTER (key = 'blocked') AS BOOLEAN) AS blocked,
           CAST(max(value) FILTER (key = '/EXT/RATING') AS INTEGER) AS ext_rating,
           CAST(arg_max(value, key) FILTER (fits AND lower(key) = '__timestamp') AS TIMESTAMP) AS __timestamp,
           arg_max(value, key) FILTER (fits AND lower(key) = '__operation_type') AS __operation_type,
           CAST(arg_max(value, key) FILTER (fits AND lower(key) = '__sequence_number') AS DECIMAL(20,0))
               AS __sequence_number,
           coalesce(list(key) FILTER (kind IS NOT NULL AND NOT fits), []) AS misfits
    FROM {JSON_LINES} LEFT JOIN fitted USING (line_id)
    GROUP BY line_id, file_path, is_malformed
)"""
