"""Test record parsing, casting and validation on synthetic payloads, many deliberately corrupted."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from stationflow.model import CITIES, STATION_OPERATION
from stationflow.operators.constraints import (
    check_primary_key,
    check_records,
    check_values,
    conform_to_schema,
)
from stationflow.operators.records import flatten_records
from tests.support import at, make_df, make_record_json, collect_sorted_rows

KEYS = ["temp_C", "weatherDesc", "station_id", "record_time"]
JSON_NUMBER = r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,24})?([eE][+-]?[0-9]{1,3})?"

numbers = st.integers(-(2**64), 2**64) | st.just(2.5)
scalars = st.none() | st.booleans() | numbers | st.text(max_size=4)
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["value", "_seal", "temp_C"]), children, max_size=2
    ),
    max_leaves=5,
)
value_lists = st.lists(st.fixed_dictionaries({"value": values}) | values, max_size=3)
objects = st.dictionaries(
    st.sampled_from([*KEYS, "TEMP_C", "_seal"]), values | value_lists
)
json_texts = (objects | values).map(json.dumps)
malformed_json = st.builds(
    lambda text, trim_length, suffix: text[: len(text) - trim_length] + suffix,
    json_texts,
    st.integers(0, 4),
    st.sampled_from(["", " ", "}", "]", "]}", ",", ",{}", "{}", '"', ',{"_seal":0}]']),
)
payloads = (
    st.none()
    | st.binary(max_size=6)
    | (objects.map(json.dumps) | malformed_json).map(str.encode)
)


def as_text(value: object, sort_keys: bool = False) -> str | None:
    """Return strings and None unchanged, and serialize other values as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=sort_keys)


def unescaped(value: object) -> object:
    """Decode Unicode escapes, since JSON encoders may differ in which characters they escape."""
    escape_pattern = r"(\\u[0-9a-fA-F]{4})+"
    is_text = isinstance(value, str)
    return (
        re.sub(escape_pattern, lambda match: json.loads(f'"{match[0]}"'), value)
        if is_text
        else value
    )


def reference_flatten(payload: bytes | None) -> tuple:
    try:
        document = json.loads(payload.decode(errors="replace"))
    except (AttributeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return (None,) * len(KEYS)

    temp, items, station_id, record_time = map(document.get, KEYS)
    description = None
    if isinstance(items, list) and all(isinstance(item, dict) for item in items):
        parts = [as_text(item.get("value"), sort_keys=True) for item in items]
        description = "|".join(part for part in parts if part is not None)
    is_valid_id = type(station_id) is int and -(2**63) <= station_id < 2**63
    return (
        as_text(temp),
        description,
        station_id if is_valid_id else None,
        as_text(record_time),
    )


@settings(
    max_examples=40,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(payloads, min_size=25, max_size=25))
def test_flatten_records_matches_reference_json_parser(spark, batch):
    messages_df = make_df(spark, "n int, payload binary", list(enumerate(batch)))
    flattened_df = flatten_records(messages_df).select(
        "n", *(key.lower() for key in KEYS)
    )
    for payload, (_, *fields) in zip(
        batch, collect_sorted_rows(flattened_df), strict=True
    ):
        assert [*map(unescaped, fields)] == [
            *map(unescaped, reference_flatten(payload))
        ]


def test_invalid_bytes_become_replacement_characters(spark):
    messages_df = make_df(
        spark, "payload binary", [(b'{"winddir16Point": "N\xff\xc3W"}',)]
    )
    assert collect_sorted_rows(
        flatten_records(messages_df).select("winddir16point")
    ) == [("N��W",)]


@pytest.mark.parametrize("ansi", [True, False])
def test_check_records_reports_rejection_reasons(spark, request, ansi):
    request.getfixturevalue("settings")({"spark.sql.ansi.enabled": ansi})
    too_long = {"winddir16Point": "SHIFTY", "weatherIconUrl": [{"value": "x" * 256}]}
    at_limit = {"winddir16Point": "🌬" * 5, "weatherIconUrl": [{"value": "é" * 255}]}
    expected = {
        make_record_json(1, at(), **at_limit): None,
        make_record_json(1, at(), temp_C="999", weatherIconUrl=[]): None,
        make_record_json(1, at()) + "}": "unreadable",
        f"[{make_record_json(1, at())}]": "unreadable",
        '{"record_time": [{}:], "temp_C": "1"}': "unreadable",
        "{}": "no_time",
        make_record_json(9, "soon", **too_long): "no_time",
        make_record_json("1", at()): "missing_station",
        make_record_json(1.0, at(), visibility="1e39"): "missing_station,not_finite",
        make_record_json(9, at(), pressure="NaN", **too_long): (
            "unknown_station,direction_too_long,icon_too_long,not_finite"
        ),
    }
    bodies_df = make_df(spark, "body string", [(body,) for body in expected])
    checked_df = check_records(bodies_df, make_df(spark, "id bigint", [(1,)]), "body")
    assert dict(collect_sorted_rows(checked_df.select("body", "reasons"))) == expected


def test_constraint_checks_apply_to_any_table(spark):
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (3, 7, "d")]
    rows += [(None, None, None), (4, 1, "e" * 256)]
    existing_ids_df = make_df(spark, "id bigint", [(1,)])
    checked_df = check_values(
        make_df(spark, "cities", rows), CITIES.fields, {"countries": existing_ids_df}
    )
    assert collect_sorted_rows(
        check_primary_key(checked_df, stored=existing_ids_df).select("id", "reasons")
    ) == [
        (None, "missing_id,missing_country,missing_city_name"),
        (1, "duplicate_id"),
        (2, None),
        (3, "duplicate_id"),
        (3, "unknown_country,duplicate_id"),
        (4, "city_name_too_long"),
    ]


def test_omitted_columns_become_null(spark):
    schema = StructType.fromDDL(STATION_OPERATION.schema)
    conformed_df = conform_to_schema(
        make_df(spark, "note string, station_id int, other int", [("hi", 3, 4)]), schema
    )
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert collect_sorted_rows(conformed_df) == [(None, 3, None, None, None, "hi")]


def parse_typed_rows(spark, bodies: list[str], *columns: str) -> list[tuple]:
    df = make_df(spark, "n int, body string", list(enumerate(bodies)))
    return [
        row[1:]
        for row in collect_sorted_rows(
            check_records(df, None, "body").select("n", *columns)
        )
    ]


def make_record_with_raw_fields(**fields: str) -> str:
    """Build a valid record and add extra fields whose values are raw JSON text."""
    return (
        "{"
        + "".join(f'"{key}": {text}, ' for key, text in fields.items())
        + make_record_json(1, at())[1:]
    )


def test_unquoted_numbers_are_read_verbatim(spark):
    expected_by_literal = {
        "1e2": None,
        "0.0001": 0,
        "12345678.5": 12345678,
        "17.99999999999999999999": 17,
    }
    bodies = [
        make_record_with_raw_fields(cloudcover=text) for text in expected_by_literal
    ]
    assert parse_typed_rows(spark, bodies, "cloud_cover") == [
        (value,) for value in expected_by_literal.values()
    ]
    body = make_record_with_raw_fields(
        precipMM="1.50", humidity='[-0, "1.50", 1E+2]', weatherDesc='[{"value":2.50}]'
    )
    flattened_df = flatten_records(make_df(spark, "body string", [(body,)]), "body")
    assert collect_sorted_rows(
        flattened_df.select("precipmm", "humidity", "weatherdesc")
    ) == [("1.50", '[-0,"1.50",1E+2]', "2.50")]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.from_regex(JSON_NUMBER, fullmatch=True), min_size=40, max_size=40))
def test_quoted_and_unquoted_numbers_cast_identically(spark, literals):
    variants = [variant for text in literals for variant in (text, f'"{text}"')]
    bodies = [
        make_record_with_raw_fields(temp_C=variant, uvIndex=variant, pressure=variant)
        for variant in variants
    ]
    rows = parse_typed_rows(spark, bodies, "temp_c", "uv_index", "pressure", "reasons")
    assert rows[::2] == rows[1::2]


def test_numbers_next_to_escaped_strings_are_read_verbatim(spark):
    strings = [json.dumps(text) for text in ('"', "\\", '\\"', '": 1.5, "', "")]
    literals = ["1.50", "-0", "1E2", "7", "-12", "9" * 19, "9" * 20]
    bodies = [
        make_record_with_raw_fields(a=text, precipMM=number, b=text)
        for text in strings
        for number in literals
    ]
    flattened_df = flatten_records(
        make_df(spark, "n int, body string", list(enumerate(bodies))), "body"
    )
    assert [
        text for _, text in collect_sorted_rows(flattened_df.select("n", "precipmm"))
    ] == literals * len(strings)


def test_number_preprocessing_does_not_repair_malformed_json(spark):
    malformed_values = [
        "01.5",
        "1.",
        ".5",
        "+1.5",
        "1.5.5",
        "1.5e",
        "1.5 2",
        "{1.5: 2}",
        "{1.5}",
        "-",
    ]
    bodies = [
        make_record_with_raw_fields(temp_C="2.5", other=text)
        for text in malformed_values
    ]
    assert parse_typed_rows(spark, bodies, "reasons") == [("unreadable",)] * len(
        malformed_values
    )


def test_oversized_or_deeply_nested_unknown_fields_are_ignored(spark):
    nested_array = "[" * 100_000 + "]" * 100_000
    icon_field = {"weatherIconUrl": '[{"value": "sun"}]'}
    unknown_fields = [
        {"x": "9" * 1200},
        {"x": nested_array},
        {"k" * 60_000: "1"},
        {"x": f'"{"y" * 60_000}"'},
    ]
    bodies = [
        make_record_with_raw_fields(**extra, temp_C="7.5", **icon_field)
        for extra in unknown_fields
    ]
    bodies += [
        make_record_with_raw_fields(temp_C="7", x=nested_array, weatherIconUrl="5")
    ]
    expected = [(7, "sun", None)] * 4 + [(7, None, None)]
    assert parse_typed_rows(spark, bodies, "temp_c", "icon_url", "reasons") == expected


def test_infinity_is_flagged_as_non_finite_but_inf_is_not(spark):
    bodies = [make_record_json(1, at(), pressure=text) for text in ("inf", "Infinity")]
    assert parse_typed_rows(spark, bodies, "reasons") == [(None,), ("not_finite",)]
