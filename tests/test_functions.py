"""Test column expressions on valid and malformed strings. The malformed bodies and dates are synthetic."""

import json
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, from_json, lit, sort_array
from pyspark.sql.types import ArrayType, LongType, StringType

from castlake.functions.dates import (
    parse_timestamp,
    parse_date_prefix,
    floor_year,
    years_spanned,
)
from castlake.functions.json import (
    nullable_struct,
    json_type,
    parse_object,
    blank_string_values,
)
from castlake.functions.text import normalize_name, parse_id, resource_id
from tests.compare import create_df, rows, settings

DOCUMENT_SCHEMA = nullable_struct(
    name=StringType(), items=ArrayType(nullable_struct(id=LongType()))
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts an expression's result for each `text` value, with ANSI mode on and off."""

    def assert_results(expression: Column, expected: dict) -> None:
        input_df = create_df(spark, "text string", [(text,) for text in expected])
        assert dict(rows(input_df.select("text", expression))) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_parse_date_prefix_requires_valid_leading_date(check):
    valid = ["2000-02-29", "2000-02-29 00:00:00", "2000-02-29, probably"]
    invalid = [
        None,
        "",
        "TBA",
        "2001-02-29",
        "2000-2-29",
        " 2000-02-29",
        "2000",
        "0000-00-00",
        "２０００-02-29",
    ]
    check(
        parse_date_prefix("text"),
        dict.fromkeys(valid, date(2000, 2, 29)) | dict.fromkeys(invalid),
    )


def test_parse_timestamp_requires_valid_time_and_utc_offset(check):
    valid = ["2021-03-04T05:06:07-0500", "2021-03-04T15:36:07+0530"]
    invalid = [
        "2021-03-04T05:06:07",
        "2021-03-04T25:06:07+0000",
        "-0001-11-30T00:00:00-0500",
        f"{valid[0]}\n",
    ]
    expected_ts = datetime(2021, 3, 4, 10, 6, 7, tzinfo=timezone.utc)
    check(
        parse_timestamp("text"),
        dict.fromkeys(valid, expected_ts) | dict.fromkeys(invalid),
    )


def test_years_spanned_handles_reversed_intervals(check):
    years = sort_array(
        years_spanned(lit(date(2000, 12, 31)), parse_date_prefix("text"))
    )
    check(
        years,
        {
            "2001-01-01": (2000, 2001),
            "2000-01-01": (2000,),
            "1998-06-01": (1998, 1999, 2000),
            "TBA": None,
        },
    )


def test_floor_year_rounds_down_to_decade(check):
    check(
        floor_year(col("text").cast("int")), {"1969": 1960, "1970": 1970, "2037": 2030}
    )


def test_resource_id_extracts_digits_after_first_resource_type_match(check):
    expected = {
        "v1/characters/007/x": "007",
        "characters/x/characters/5": "",
        "v1/events/5": "",
        None: None,
    }
    check(resource_id(col("text"), "characters"), expected)


def test_parse_id_accepts_only_canonical_integers(check):
    check(
        parse_id("text"),
        {"7": 7, "-7": -7}
        | dict.fromkeys(["007", " 7", "+7", "7.0", "", "9" * 20, None]),
    )


def test_normalize_name_changes_only_spaces_and_ascii_letters(check):
    check(normalize_name("text"), {"  ZOË K ": "zoË k", "\tAna": "\tana", " ": ""})


def test_json_type_identifies_each_type(check):
    examples = {
        "null": ["null"],
        "boolean": ["true", "false"],
        "number": ["0", "-1.5", "1e300", str(2**80)],
        "string": ['""', '"{}"', '"[]"', '"null"', '"1"', r'"a\": \\"', '":"'],
        "array": ["[]", "[1, {}]", "[[null]]"],
        "object": ["{}", '{"a": [1]}', '{"a": 1, "a": 2}'],
    }
    value = from_json(
        blank_string_values(format_string('{"a": "", "v": %s}', "text")),
        "map<string, string>",
    )["v"]
    check(
        json_type(value),
        {text: type_name for type_name, texts in examples.items() for text in texts},
    )


def test_parse_object_nulls_only_values_with_mismatched_types(check):
    items = [
        {"id": 1},
        {"id": "2"},
        {"id": 3.5},
        {"id": 2**63},
        {"id": [5]},
        None,
        {"id": 7},
    ]
    expected = {
        json.dumps({"items": items, "name": "n"}): (
            "n",
            ((1,), (None,), (None,), (None,), (None,), None, (7,)),
        ),
        '{"items": "none", "name": "n"}': ("n", None),
        '\n{\n"name": " two\\nlines "\n}\n': (" two\nlines ", None),
    }
    check(parse_object("text", DOCUMENT_SCHEMA), expected)


def test_parse_object_accepts_exactly_one_json_object(check):
    valid_json = json.dumps(
        {
            "name": 'a "b"',
            "items": [{"id": 1}, {"id": "x"}],
            "unused": [1.5, {"c": None}],
        }
    )
    rng = Random(1)
    texts = {
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        "{'name': 'a'}",
        "<html></html>",
    }
    texts |= {
        body + suffix
        for body in (valid_json, "{}")
        for suffix in ('],"x":[1', '],"closed":true} junk', ",{}", ",null")
    }
    for i in range(len(valid_json) + 1):
        head, tail = valid_json[:i], valid_json[i:]
        texts |= {head, head + tail[1:], head + rng.choice('{}[],:" 0x') + tail}

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    check(
        parse_object("text", DOCUMENT_SCHEMA).isNotNull(),
        {text: is_json_object(text) for text in texts},
    )


def test_parse_object_does_not_decode_stringified_objects(check):
    text = json.dumps(
        {"name": '{"id": 1}', "items": ['{"id": 2}', ' \n{"id": 3}', {"id": 4}]}
    )
    check(parse_object("text", DOCUMENT_SCHEMA)["items"]["id"], {text: (None, None, 4)})
    check(parse_object("text", DOCUMENT_SCHEMA)["name"], {text: '{"id": 1}'})
