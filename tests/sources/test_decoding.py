"""Tests for record decoding and schema inference. All malformed input is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tests.support import assert_rows, create_df
from tierforge import schema_hints
from tierforge.sources.decoding import decode_csv, decode_json, decode_typed
from tierforge.sources.inference import profile_json, schema_from_profile


def lines(spark, *raw_lines):
    return create_df(spark, "line string", [(line,) for line in raw_lines])


def test_csv_invalid_values_and_extra_fields_are_rescued(spark):
    hints = schema_hints(
        {"id": "int", "/X/a.b": "string", "amount": "decimal(5,2)"},
        patterns={"id": "[0-9]+"},
    )
    raw_lines = ['1,"a, ""b""",2.5', "2", "", "-3,,1.005,,more", '4,mis"placed,1']
    assert_rows(
        decode_csv(lines(spark, *raw_lines), "line", hints),
        [
            (1, 'a, "b"', Decimal("2.5"), None, None),
            (2, None, None, None, None),
            (None, None, None, '{"id":"-3","amount":"1.005","_c4":"more"}', None),
            (None, None, None, None, '4,mis"placed,1'),
        ],
    )


def test_json_type_mismatches_and_unknown_keys_are_rescued(spark):
    hints = schema_hints({"id": "int", "name": "string"})
    raw_lines = [
        '{"id":1,"name":null}',
        '{"id":"2","Name":"b","new":{"x":[1]},"gone":null}',
        '{"id":3',
        "",
    ]
    assert_rows(
        decode_json(lines(spark, *raw_lines), "line", hints),
        [
            (1, None, None, None),
            (None, None, raw_lines[1], None),
            (None, None, None, raw_lines[2]),
        ],
    )


def test_tracking_column_uses_first_case_variant_with_valid_value(spark):
    hints = schema_hints({"__TimeStamp": "timestamp_ntz"})
    january_str = "2024-01-01 00:00:00"
    february_str = "2024-02-02 00:00:00"
    records = [
        {"__TIMESTAMP": january_str},
        {"__TIMESTAMP": january_str, "__timestamp": february_str},
        {
            "__TIMESTAMP": january_str,
            "__Timestamp": february_str,
            "__timestamp": "soon",
        },
    ]
    df = decode_json(lines(spark, *map(json.dumps, records)), "line", hints).select(
        "__timestamp", "_rescued_data"
    )
    january, february = map(datetime.fromisoformat, (january_str, february_str))
    assert_rows(
        df, [(january, None), (february, None), (february, '{"__timestamp":"soon"}')]
    )


def test_duplicate_json_key_does_not_mark_record_corrupt(spark):
    df = decode_json(
        lines(spark, '{"id":1,"x":1,"x":2}'), "line", schema_hints({"id": "int"})
    )
    assert_rows(df.select("id", "_corrupt_record"), [(1, None)])


def test_typed_values_are_cast_losslessly_or_rescued(spark):
    df = create_df(
        spark,
        "ID double, day string, price double, extra int, nested array<int>",
        [(2.0, "2024-01-01", 1.25, None, [1]), (2.5, "soon", 1.005, 7, [])],
    )
    hints = schema_hints(
        {"id": "int", "day": "date", "price": "decimal(5,2)", "absent": "int"}
    )
    assert_rows(
        decode_typed(df, hints),
        [
            (2, datetime(2024, 1, 1).date(), Decimal("1.25"), None, None),
            (None, None, None, None, '{"ID":2.5,"day":"soon","price":1.005,"extra":7}'),
        ],
    )


def test_hint_with_unknown_type_is_skipped_with_warning(caplog):
    hints = schema_hints({"a": "LONG", "b": "geometry", "c": "Decimal( 9, 2 )"})
    assert hints.simpleString() == "struct<a:bigint,c:decimal(9,2)>"
    assert "geometry" in caplog.text


def test_schema_inference_scans_all_values_and_hints_take_precedence(spark):
    raw_lines = [
        '{"a":1,"b":1,"c":1,"d":{},"e":null,"f":1,"__TIMESTAMP":"x"}',
        '{"a":2,"b":0.5,"c":true}',
        '{"z":',
    ]
    hints = schema_hints({"f": "int", "only_hinted": "date"})
    schema = schema_from_profile(
        profile_json(lines(spark, *raw_lines), "line", hints), hints
    )
    assert schema.simpleString() == (
        "struct<a:bigint,b:double,c:string,__timestamp:timestamp_ntz,f:int,e:string,only_hinted:date>"
    )


def test_schema_inference_preserves_all_keys_including_case_variants(spark):
    wide_df = lines(spark, json.dumps({f"k{i}": i for i in range(2_100)}))
    assert (
        len(
            schema_from_profile(
                profile_json(wide_df, "line", schema_hints({})), schema_hints({})
            )
        )
        == 2_100
    )

    mixed_case_df = lines(spark, '{"name":"a","Name":1,"name_2":true}')
    hints = schema_hints({"name": "string"})
    df = decode_json(
        mixed_case_df,
        "line",
        schema_from_profile(profile_json(mixed_case_df, "line", hints), hints),
    )
    assert_rows(
        df.select("name", "Name_3", "name_2", "_rescued_data"), [("a", 1, True, None)]
    )


def test_json_edge_cases_decode_correctly_with_default_session_config(spark):
    raw_lines = [
        '{"n":1,"extra":{"k":1,"k":2}}',
        '{"n":10000000000000000001.0}',
        '{"n": 10000000000000000001 }',
    ]
    raw_lines.append('{"n":1},{"_end_of_text":true}] junk')
    df = decode_json(
        lines(spark.newSession(), *raw_lines),
        "line",
        schema_hints({"n": "decimal(20,0)"}),
    )
    assert_rows(
        df.select("n", "_corrupt_record"),
        [(1, None), (None, None), (10**19 + 1, None), (None, raw_lines[3])],
    )
