import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.support import assert_rows, create_df
from tierforge.functions.json_values import (
    is_json_object,
    json_kind,
    json_value,
    object_members,
    parse_object,
)

DOCUMENT = '{"a":{"b":"x\\n\\"y","c":[1,true]},"list":[{"n":1},{"n":2}],"z":-1.5e2}'
VALUES = [
    "5",
    "5.0",
    "1.255",
    '"5"',
    "true",
    "null",
    "3000000000",
    "10000000000000000000",
    "[5]",
    "{}",
]


def malformed_documents() -> set[str]:
    """Generate synthetic corruptions of DOCUMENT by truncating, deleting or replacing at every position."""
    texts = {
        DOCUMENT + suffix
        for suffix in ("", " ", "x", "}", "]", ",", ",{}", ",{}]", DOCUMENT)
    }
    for position in range(len(DOCUMENT)):
        prefix, suffix = DOCUMENT[:position], DOCUMENT[position + 1 :]
        texts |= {
            prefix,
            suffix,
            *(
                prefix + char + suffix
                for char in ("", '"', "}", "]", ",", "\\", "\t", "'")
            ),
        }
    return texts | {"null", "5", '"text"', "[]", f"[{DOCUMENT}]"}


def is_valid_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def members(spark):
    df = create_df(spark, "text string", [(value,) for value in VALUES])
    return df.withColumn(
        "value", object_members(F.format_string('{"key": %s}', "text"))["key"]
    )


def test_object_detection_matches_stdlib_for_all_parsers(spark):
    texts = malformed_documents()
    text_col = F.col("text")
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        text_col,
        is_json_object(text_col),
        object_members(text_col).isNotNull(),
        parse_object(
            text_col, "a struct<b: string>, list array<struct<n: int>>"
        ).isNotNull(),
    )
    assert_rows(
        result_df, [(text, *[is_valid_json_object(text)] * 3) for text in texts]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = F.lit(
        '{"size": "big", "list": [{"n": "one", "s": "a"}, 7, {"n": 3}], "name": "kept"}'
    )
    parsed_df = spark.range(1).select(
        parse_object(
            text, "size int, list array<struct<n: int, s: string>>, name string"
        )
    )
    assert_rows(parsed_df, [((None, [(None, "a"), (None, None), (3, None)], "kept"),)])


@pytest.mark.parametrize(
    ("type_name", "fitting"),
    [
        ("int", {"5": 5}),
        ("bigint", {"5": 5, "3000000000": 3_000_000_000}),
        (
            "decimal(20,0)",
            {"5": 5, "3000000000": 3_000_000_000, "10000000000000000000": 10**19},
        ),
        ("decimal(5,2)", {"5": Decimal(5), "5.0": Decimal(5)}),
        (
            "double",
            {
                "5": 5.0,
                "5.0": 5.0,
                "1.255": 1.255,
                "3000000000": 3e9,
                "10000000000000000000": 1e19,
            },
        ),
        ("string", {'"5"': "5"}),
        ("boolean", {"true": True}),
    ],
)
def test_json_value_casts_only_compatible_json_types(spark, type_name, fitting):
    result_df = members(spark).select(
        "text", json_value(F.col("value"), DataType.fromDDL(type_name))
    )
    assert_rows(result_df, [(text, fitting.get(text)) for text in VALUES])


def test_json_kind_infers_value_types(spark):
    expected = [
        "bigint",
        "double",
        "double",
        "string",
        "boolean",
        None,
        "bigint",
        "double",
        "array",
        "struct",
    ]
    assert_rows(
        members(spark).select("text", json_kind(F.col("value"))),
        zip(VALUES, expected, strict=True),
    )
