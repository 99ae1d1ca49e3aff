"""Generate a small edge-case dataset with frequent ties, nulls, duplicates, skewed keys and malformed text.

All data is synthetic, including the corrupted lines and documents. Columns are sampled from small value
pools to maximize collisions between rows.
"""

import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
DATE = pa.date32()
ROW_NUMBER = object()

TIMES = [
    datetime(2024, 1, 5, 8),
    datetime(2024, 3, 1),
    datetime(2024, 3, 30, 23, 59, 59, 999_999),
    datetime(2024, 3, 31, 23, 59, 59, 999_999),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 1, 500_000),
    datetime(2024, 6, 24),
]
SEQUENCES = [None, Decimal(1), Decimal(10**19), Decimal(10**20 - 1)]
TEXTS = [None, "", " ", "Zürich 🚚", "two\nlines", 'it\'s "quoted"', "🚚" * 2100]
PIPELINES = ["sales", "sales", "Sales", "fin_1", "bad name/../x", "p" * 300]
TABLES = [*(f"lake.s.t{i}" for i in range(6)), "lake.s.t0", "LAKE.S.T0"]
SOURCE_TABLES = ["ERP.VBAK", "ERP.VBAK", *(f"Z{i}" for i in range(8))]
LAYERS = [f"layer_{letter}" for letter in "abcdefg"]
LOAD_TYPES = ["full", "delta", "scd1", "scd2", "delta_merge"]
UPDATES = [None, "u1", "u2", "u3"]
COUNTS = ["0", "7", "5000000000", "-2", "", "1.5", "n/a", "9" * 20, None]

ValuePool = Sequence | Callable[[random.Random], object]


def write_dataset(output_dir: Path, empty: bool = False) -> str:
    """Write each randomly generated table as a directory of two Parquet part files, mimicking cluster output."""
    for name, (num_rows, add_duplicates, columns) in _tables().items():
        rng, num_rows = random.Random(name), 0 if empty else num_rows
        rows = [
            {
                column: _sample_value(rng, pool, i)
                for column, (_, pool) in columns.items()
            }
            for i in range(num_rows)
        ]
        if name == "config_files":
            rows = list(
                {
                    row["config_path"]: row
                    for row in (_with_config_path(rng, row) for row in rows)
                }.values()
            )
        rows += rows[::5] if add_duplicates else []
        rng.shuffle(rows)
        schema = pa.schema(
            {column: data_type for column, (data_type, _) in columns.items()}
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                output_dir / f"{name}.parquet/part-{part}.parquet",
            )
    for name, rows in {
        "feed_requests": _build_onboarding_requests(),
        "feed_dictionaries": _build_dictionary_exports(),
    }.items():
        pq.write_table(
            pa.Table.from_pylist(rows)[: 0 if empty else None],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _build_onboarding_requests() -> list[dict]:
    """Build requests for two pipelines with shared source folders (one listed twice) and two invalid pipelines."""
    columns = (
        "pipeline_name",
        "table_name",
        "source_path",
        "load_type",
        "merge_keys",
        "soft_delete_condition",
    )
    requests = [
        (
            "one",
            "order_changes",
            "ORDERS/,ORDERS/delta/,BRANCH/ORDERS/",
            "SCD2",
            "",
            'order_status = "OPEN',
        ),
        ("one", "material_changes", "MATERIALS/delta/deeper/", "scd2", "", "D"),
        (
            "two",
            "order_changes",
            "ORDERS/",
            "weekly",
            "customer_id, sales_org",
            "/BIC/FLAG=it's",
        ),
        ("two", "order_changes", "", "scd1", "", ""),
        ("pathless", "order_changes", "", "scd2", "", "a = 1 or b = 2"),
        ("unknown", "no_such_feed", "X/", "scd2", "", "X"),
    ]
    blank_columns = "bronze_schema silver_schema gold_schema gold_view gold_sql_file depends_on_silvers is_active".split()
    defaults = dict.fromkeys(blank_columns, "") | {"submitted_at": TIMES[0]}
    return [
        {
            "request_id": request_id,
            "silver_table": values[1],
            **defaults,
            **dict(zip(columns, values, strict=True)),
        }
        for request_id, values in enumerate(requests)
    ]


def _build_dictionary_exports() -> list[dict]:
    cdc_props = [
        {"namespace": "com.erp.rms", "name": "semanticType", "value": "_change_mode"}
    ]
    exports = []
    for table, key, sequence_props in (
        ("order_changes", "order_id", cdc_props),
        ("material_changes", "material_id", []),
    ):
        columns = [
            {"name": key, "dataType": "BIGINT", "primaryKey": True},
            {"name": "__timestamp", "dataType": "TIMESTAMP", "properties": cdc_props},
            {
                "name": "__operation_type",
                "dataType": "NVARCHAR",
                "length": 1,
                "properties": cdc_props,
            },
            {
                "name": "__sequence_number",
                "dataType": "DECIMAL",
                "precision": 20,
                "scale": 0,
                "properties": sequence_props,
            },
        ]
        dictionary_json = json.dumps({"format": "PARQUET", "columns": columns})
        export = {
            "export_id": len(exports),
            "table_name": table,
            "exported_at": TIMES[0],
        }
        exports.append(export | {"dictionary_json": dictionary_json})
    return exports


def _sample_value(rng: random.Random, pool: ValuePool, row_number: int = 0):
    if pool is ROW_NUMBER:
        return row_number
    value = pool if callable(pool) else rng.choice(pool)
    return value(rng) if callable(value) else value


def _list_generator(pool: ValuePool, max_length: int) -> Callable:
    return lambda rng: [
        _sample_value(rng, pool) for _ in range(rng.randint(0, max_length))
    ]


def _dict_generator(pools: Mapping[str, ValuePool], presence: float = 0.85) -> Callable:
    return lambda rng: {
        key: _sample_value(rng, pool)
        for key, pool in pools.items()
        if rng.random() < presence
    }


def _json_generator(generate_document: Callable) -> Callable:
    """Return a function that generates JSON strings, occasionally malformed or not an object."""

    def generate_json(rng: random.Random) -> str:
        text = json.dumps(generate_document(rng), ensure_ascii=False)
        invalid_texts = [
            text[: rng.randrange(len(text))],
            f"{text} x",
            text + text,
            f"[{text}]",
            "null",
            "",
            "{'a': 1}",
        ]
        return (
            rng.choice(invalid_texts)
            if rng.random() < 0.12
            else rng.choice([text, f" {text} "])
        )

    return generate_json


def _change_feed_spec(folders: Sequence[str], **columns) -> dict:
    file_names = ["a.parquet", "deeper/b c+d%20=é.parquet"]
    return {
        "row_id": (LONG, ROW_NUMBER),
        **columns,
        "__timestamp": (TIME, [None, *TIMES]),
        "__operation_type": (TEXT, ["I", "U", "U", "D", "d", None]),
        "__sequence_number": (pa.decimal128(20, 0), SEQUENCES),
        "file_path": (
            TEXT,
            [
                *(f"{folder}/{name}" for folder in folders for name in file_names),
                "stray",
                "_x/../y",
            ],
        ),
        "landed_at": (TIME, TIMES),
    }


def _decimal_column_spec(precision: int, scale: int, *values: str) -> tuple:
    return pa.decimal128(precision, scale), [None, *map(Decimal, values)]


def _random_posting_line(rng: random.Random) -> str:
    pools = [
        ["1", "007", "-1", "9" * 19, " 1", "", "١"],
        ["0100", "0100", "100", '"0100"', "", '""', " "],
        [
            "2024-01-31",
            "2024-02-29",
            "0001-01-01",
            "2024-03-01",
            "2023-02-29",
            "0000-01-01",
            "2024-1-1",
        ],
        ["1", "-0.5", "12.34", "9999999999999.99", "2", "1.005", "12-", '"1,5"', "1e2"],
        ["", '"a, ""b"""', "é", "x", "y", "z", 'mis"placed', '"open', "tab\there"],
        ["2024-01-01 00:00:00"] * 3
        + ["2024-03-10 02:30:00", "2024-01-01 24:00:00", "2024-01-01T00:00:00"],
        ["I", "D", ""],
        ["", "extra"],
        ["more=1"],
    ]
    return ",".join(
        rng.choice(pool) for pool in pools[: rng.choice([0, 3, 7, 7, 7, 7, 9])]
    )


def _with_config_path(rng: random.Random, row: dict) -> dict:
    pipeline = row["pipeline_id"]
    timestamp = rng.choice(
        [
            "20240101_000000",
            "20240623_235959",
            "20240624_000000",
            "20240230_000000",
            "2024_1",
        ]
    )
    folder = rng.choice([pipeline] * 4 + [f"{pipeline}/archive", "archive"])
    return row | {
        "config_path": f"configs/{folder}/{pipeline}_{row['environment']}_{timestamp}_config.json"
    }


_JSON_TIMESTAMPS = [
    "2024-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "2024-02-30 00:00:00",
    "2024-01-01",
    5,
    None,
]
_PARTNER = _dict_generator(
    {
        "partner_id": [1, 1, 2, 3, 4, 5, 2**63 - 1, 2**63, "1", 1.0, None],
        "name": [*TEXTS[:6], 7, {"first": "A"}],
        "Name": ["other key"],
        "country": ["DE", True],
        "credit_limit": [5, 0.1, 1e30, 10**25, "5", None],
        "blocked": [True, False, "true", 0],
        "/EXT/RATING": [1, 2**31, 1.5, [1]],
        "__timestamp": _JSON_TIMESTAMPS,
        "__TIMESTAMP": _JSON_TIMESTAMPS,
        "__Timestamp": _JSON_TIMESTAMPS,
        "__Operation_Type": ["D", "U", "U", 1],
        "__operation_type": ["D", "I", "", None],
        "__sequence_number": [1, -1, 10**19, 10**20, "1", 2.0, None],
        "a.b`c": [{"x": 1}, None],
        "tags": [[], [1]],
        "": [None],
        "mixed": [1, 1.5],
    },
    presence=0.6,
)
_CHANGE_MODE_ATTRIBUTE = {
    "namespace": "com.erp.rms",
    "name": "semanticType",
    "value": "_change_mode",
}
_DICTIONARY_COLUMN = _dict_generator(
    {
        "name": [
            "ID",
            "id",
            "/X/Y",
            "CHANGED",
            "FLAG",
            "__timestamp",
            "__operation_type",
        ],
        "dataType": [
            "NVARCHAR",
            "varchar",
            "TIMESTAMP",
            "Decimal",
            "INT8",
            "TIME",
            "DATS",
            "GEO",
            None,
        ],
        "length": [1, 1, 10],
        "primaryKey": [True, False, False, None],
        "properties": _list_generator(
            [
                _CHANGE_MODE_ATTRIBUTE,
                _CHANGE_MODE_ATTRIBUTE | {"namespace": "other"},
                {"name": "semanticType"},
            ],
            2,
        ),
    }
)
_CONFIG_LAYER = _dict_generator(
    {
        "name": LAYERS,
        "layer_type": ["spark", "spark", "dlt"],
        "dlt_mode": ["bronze", "upsert"],
        "load_type": ["", "delta", None],
        "materialization": ["materialized_view", "materialized_view", "view"],
        "source": _dict_generator({"path": ["a/"], "table_name": TABLES}),
        "target": _dict_generator({"table_name": TABLES[:2]}),
        "keys": _list_generator(["a", "b"], 2),
        "partition_cols": [[], [], [], ["a,b"], ["a", "b"]],
        "expect_rules": _list_generator([{"name": "rule"}], 2),
        "sql_transform": _dict_generator(
            {"query": ["SELECT 1", "\n SELECT 1 ;;\t", "SELECT 1; ;", ""]}
        ),
    }
)


def _tables() -> dict[str, tuple[int, bool, dict]]:
    """Return each table's row count, whether to add duplicate rows, and the type and value pool of each column."""
    order_ids = [None, *[1] * 12, *range(2, 26)]
    material_ids = [None, *[1] * 8, *range(2, 30)]
    environments = ["prod", "prod", "dev"]
    schemas = [None, "", " ", "raw", "Raw", " lake "]
    progress = _dict_generator(
        {
            "status": ["RUNNING"] * 3
            + ["COMPLETED"] * 6
            + ["FAILED", "failed", 3, None],
            "data_quality": _dict_generator(
                {"dropped_records": [1, "20", -3, 2**40, 2**63, 1.0, "x", None, [1]]}
            ),
        }
    )
    metrics = [
        "numOutputRows",
        "numTargetRowsInserted",
        "numTargetRowsUpdated",
        "numTargetRowsDeleted",
    ]
    delivery_dates = [
        None,
        "20240229",
        "20230229",
        "00000000",
        "00010101",
        "15821010",
        "2024011",
        "20240101\n",
    ]
    text_files = [
        "POSTINGS/a.csv",
        "POSTINGS/x/b c+%2F=é.csv",
        "PARTNERS/a.json",
        "PARTNERS/[b].json",
        "notes.txt",
    ]
    items = _change_feed_spec(
        [
            "ORDER_ITEMS/initial",
            "ORDER_ITEMS/delta",
            "ORDER_ITEMS/resend",
            "ORDER_ITEMS/deltas",
            "order_items/delta",
        ],
        order_id=(LONG, order_ids),
        item_no=(INT, [None, 10, 10, 10, *range(20, 90, 10)]),
        material_id=(LONG, material_ids),
        plant=(TEXT, [None, "", "DE01", " de01 ", "DE01\n", "US02"]),
        quantity=_decimal_column_spec(
            13, 3, "0", "-3", "0.001", "3", "16000", "9999999.999"
        ),
        net_value=_decimal_column_spec(
            15, 2, "0", "-0.8", "0.8", "10", "-10", "9999999999999.99"
        ),
        currency=(TEXT, [None, "EUR", "EUR", "eur ", "USD"]),
        delivery_date=(TEXT, delivery_dates),
        item_status=(TEXT, [None, "A", "A", "B", "C"]),
        deletion_flag=(TEXT, [None, "", "", "X", "x"]),
        item_text=(TEXT, TEXTS),
    )
    orders = _change_feed_spec(
        [
            "ORDERS/initial",
            "ORDERS/delta",
            "ORDERS/resend",
            "BRANCH/ORDERS",
            "BRANCH/OTHER",
        ],
        order_id=(LONG, order_ids),
        customer_id=(LONG, [None, *range(8)]),
        sales_org=(TEXT, [None, "S100", "S100", "S200"]),
        order_type=(TEXT, [None, "STD", "std"]),
        order_date=(DATE, [None, date(2023, 11, 30), date(2024, 2, 29), date(1, 1, 1)]),
        order_status=(TEXT, [None, "OPEN", "BLOCKED", "CANCELLED", "open"]),
    )
    materials = _change_feed_spec(
        ["MATERIALS/initial", "MATERIALS/delta"],
        material_id=(LONG, material_ids),
        parent_id=(LONG, [*material_ids[8:], None, 99]),
        material_group=(TEXT, [None, "", "G1", "G2"]),
        description=(TEXT, TEXTS),
        standard_price=_decimal_column_spec(13, 2, "0", "5", "0.15", "99999999999.99"),
        last_counted=(DATE, [None, date(2024, 1, 1)]),
        sizes=(pa.struct({"length_mm": INT}), [None, {"length_mm": 1}]),
        barcodes=(pa.list_(TEXT), [None, [], ["1", None]]),
    )
    lines = {
        "line_id": (LONG, ROW_NUMBER),
        "file_path": (TEXT, text_files),
        "line_no": (INT, range(1, 30)),
        "line_text": (TEXT, [_random_posting_line, _json_generator(_PARTNER)]),
        "landed_at": (TIME, TIMES),
    }
    dictionary = _dict_generator(
        {
            "format": ["CSV", "parquet", "avro"],
            "columns": _list_generator(_DICTIONARY_COLUMN, 8),
        }
    )
    exports = {
        "export_id": (LONG, ROW_NUMBER),
        "table_name": (TEXT, [*SOURCE_TABLES, "NEVER_ONBOARDED"]),
        "exported_at": (TIME, TIMES),
        "dictionary_json": (TEXT, [None, *[_json_generator(dictionary)] * 20]),
    }
    requests = {
        "request_id": (LONG, ROW_NUMBER),
        "submitted_at": (TIME, TIMES),
        "pipeline_name": (TEXT, [*PIPELINES * 2, *(f"small_{i}" for i in range(40))]),
        "table_name": (TEXT, [*SOURCE_TABLES * 3, "NO_DICTIONARY"]),
        "source_path": (
            TEXT,
            [
                None,
                "",
                " , ",
                "A/initial/, /A/delta",
                "A/,B/x,A/",
                "/",
                "delta",
                "A//initial//",
            ],
        ),
        **{f"{tier}_schema": (TEXT, schemas) for tier in ("bronze", "silver", "gold")},
        "silver_table": (TEXT, [None, " ", "orders", "items"]),
        "gold_view": (TEXT, [None, "", "report"]),
        "load_type": (TEXT, [None, "", " ", " SCD1 ", *LOAD_TYPES * 3, "weekly"]),
        "merge_keys": (TEXT, [None, "", " ", "a, b"]),
        "soft_delete_condition": (
            TEXT,
            [None, "", "D", "op=D", "op != 'D'", "gone = true"],
        ),
        "gold_sql_file": (TEXT, [None, "", "report.sql"]),
        "depends_on_silvers": (TEXT, [None, "orders"]),
        "is_active": (TEXT, [None, "", " ", "Y", " No ", "0", "maybe", "TRUE"]),
    }
    config = _dict_generator(
        {
            "pipeline_id": PIPELINES[:3],
            "environment": environments,
            "layers": _list_generator(_CONFIG_LAYER, 6),
        }
    )
    config_files = {
        "config_path": (TEXT, [None]),
        "pipeline_id": (TEXT, PIPELINES),
        "environment": (TEXT, environments),
        "version_number": (INT, [None, 1, 2, 2, 3]),
        "version_status": (
            TEXT,
            [None, "current", "previous", "previous", "archived", "CURRENT"],
        ),
        "config_json": (TEXT, [None, *[_json_generator(config)] * 20]),
    }
    definitions = {
        "definition_id": (LONG, ROW_NUMBER),
        "pipeline_id": (TEXT, PIPELINES),
        "environment": (TEXT, environments),
        "layer_name": (TEXT, LAYERS),
        "layer_order": (INT, [1, 2, 3]),
        "layer_type": (TEXT, ["dlt", "dlt", "dlt", "spark", "spark", "other"]),
        "dlt_mode": (TEXT, [None, "bronze", "bronze", "upsert", "history", "delta"]),
        "load_type": (TEXT, [None, " ", "append", *LOAD_TYPES]),
        "materialization": (TEXT, [None, "table", "view", "materialized_view", "cube"]),
        "source_path": (TEXT, [None, " ", "A/"]),
        "source_table": (TEXT, [None, *TABLES]),
        "target_table": (TEXT, [*TABLES, "lake.s.unwritten"]),
        "watermark_col": (TEXT, [None, " ", "ts"]),
        "merge_keys": (TEXT, [None, " ", "a, b,,\tc"]),
        "depends_on": (TEXT, [None] * 20 + ["", " layer_a ,layer_a,unknown", *LAYERS]),
        "created_at": (TIME, [*TIMES[:4] * 8, *TIMES]),
    }
    rules = {
        "rule_id": (LONG, ROW_NUMBER),
        "pipeline_id": (TEXT, PIPELINES),
        "layer_name": (TEXT, [*LAYERS, "unknown"]),
        "rule_order": (INT, [None, 1, 1, 2]),
        "transform_type": (TEXT, [None, "sql", "sql", "SQL", "column", "custom"]),
        **{
            name: (TEXT, TEXTS[:6])
            for name in ("step_name", "sql_query", "target_column", "transform_rule")
        },
        "output_view_name": (TEXT, [None, "", " ", "step"]),
        "custom_fn": (TEXT, [None, "tidy"]),
    }
    origin = _dict_generator(
        {
            "pipeline_id": PIPELINES,
            "update_id": UPDATES,
            "flow_name": [*TABLES, "unknown"],
        },
        0.95,
    )
    events = {
        "event_id": (LONG, ROW_NUMBER),
        "event_ts": (TIME, TIMES),
        "event_type": (TEXT, [*["flow_progress"] * 8, "other", None]),
        "origin": (
            pa.struct({"pipeline_id": TEXT, "update_id": TEXT, "flow_name": TEXT}),
            [None, *[origin] * 15],
        ),
        "details": (
            TEXT,
            [
                None,
                *[
                    _json_generator(
                        _dict_generator({"flow_progress": [*[progress] * 9, "text"]})
                    )
                ]
                * 20,
            ],
        ),
    }
    commits = {
        "table_name": (TEXT, [*TABLES[1:], "unregistered"]),
        "commit_version": (LONG, ROW_NUMBER),
        "commit_ts": (TIME, TIMES),
        "operation": (
            TEXT,
            [
                "MERGE",
                "MERGE",
                "WRITE",
                "STREAMING UPDATE",
                "APPEND",
                "OPTIMIZE",
                "merge",
            ],
        ),
        "operation_metrics": (
            pa.map_(TEXT, TEXT),
            [None, *[_dict_generator(dict.fromkeys(metrics, COUNTS))] * 6],
        ),
    }
    runs = {
        "run_id": (TEXT, lambda rng: f"{rng.choice('aZé🚚')}{rng.getrandbits(48)}"),
        "run_group_id": (TEXT, UPDATES),
        "pipeline_id": (TEXT, PIPELINES),
        "environment": (TEXT, environments),
        "layer_name": (TEXT, [*TABLES, "%s" * 300]),
        "layer_type": (TEXT, ["dlt", "spark"]),
        "status": (TEXT, ["success", "failed", "failed", "SUCCESS"]),
        "rows_written": (LONG, [None, 0, 5, 2**40]),
        "rows_rejected": (LONG, [None, 1]),
        "started_at": (TIME, TIMES),
        "completed_at": (TIME, [None, *TIMES[:6]]),
        "error_type": (TEXT, [None, "Error"]),
        "error_message": (TEXT, TEXTS),
    }
    return {
        "order_item_changes": (500, True, items),
        "order_changes": (120, True, orders),
        "material_changes": (150, True, materials),
        "landing_lines": (1200, False, lines),
        "source_dictionaries": (60, False, exports),
        "onboarding_requests": (220, False, requests),
        "config_files": (90, False, config_files),
        "layer_definitions": (160, False, definitions),
        "transform_rules": (120, False, rules),
        "flow_events": (700, True, events),
        "commit_history": (250, False, commits),
        "layer_runs": (90, False, runs),
    }
