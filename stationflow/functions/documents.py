"""Strict JSON parsing that returns null for malformed input instead of raising.

The parsers return a single-row generator expression, to be used at the top level of a `select`.
Catalyst does not inline generators into downstream filters and projections, so each input is
parsed once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

_NO_LIMIT = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Variants are built recursively, so unlimited nesting depth is only safe for schemas without them.
_UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": _NO_LIMIT}
_MAX_VARIANT_DEPTH = 1000

# The parser's maximum key length, which is not configurable.
_MAX_KEY_LENGTH = 50_000

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SHORT_STRING_PATTERN = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH // 2}}}+"'
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{_STRING_PATTERN}(?!\s*+:))*+){_STRING_PATTERN}'

# The parser reads these numbers as doubles, losing their original text. To preserve it, they are
# quoted and wrapped in markers made of code points that Unicode reserves for internal use.
_LOSSY_NUMBER_PATTERN = (
    r"(?!(?:0|-?[1-9]\d{0,18}+)(?![\d.eE]))"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\w.+-]++|(?!{_LOSSY_NUMBER_PATTERN})[\w.+-]++)*+)({_LOSSY_NUMBER_PATTERN})'
_LOSSY_NUMBER_HINT_PATTERN = r"[:,\[]\s*+(?:-0|-?\d{20}|-?\d++[.eE])"
_OPEN, _CLOSE = "\ufdd0\ufdd1\ufdd2", "\ufdd3"


def parse_json_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `text` into a struct of `fields`, or null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. Numbers read into string fields keep their
    original text; strings extracted from a variant need `unmark_numbers`. Unknown keys are ignored
    regardless of length or nesting depth.
    """
    variant_fields = {
        key: data_type for key, data_type in fields.items() if "variant" in data_type
    }

    def parse_struct(
        text: Column, field_types: Mapping[str, str], options: Mapping[str, str]
    ) -> Column:
        fields_ddl = "".join(
            f"{key}: {data_type}, " for key, data_type in field_types.items()
        )
        schema = f"struct<{fields_ddl}_seal: bigint>"
        return _parse_strict(text, schema, lambda element: element["_seal"], options)

    def parse_variant_fields(record: Column) -> Column:
        for key, value in {
            k: from_json(record[k], dtype) for k, dtype in variant_fields.items()
        }.items():
            record = record.withField(key, value)
        return record

    def unmark_string_fields(record: Column) -> Column:
        values = (
            (
                unmark_numbers(record[key]) if data_type == "string" else record[key]
            ).alias(key)
            for key, data_type in fields.items()
        )
        return struct(*values, record["_seal"].alias("_seal"))

    def parse(text: Column) -> Column:
        record = parse_struct(
            text,
            {**fields, **dict.fromkeys(variant_fields, "string")},
            _UNLIMITED_DEPTH_OPTIONS,
        )
        if variant_fields:
            fallback = when(
                octet_length(text) > _MAX_VARIANT_DEPTH,
                _bind_once(record, parse_variant_fields),
            )
            record = coalesce(parse_struct(text, fields, {}), fallback)
        has_markers = text.contains(_OPEN)
        return _bind_once(
            record,
            lambda r: when(
                has_markers & r.isNotNull(), unmark_string_fields(r)
            ).otherwise(r),
        )

    without_long_keys = regexp_replace(text, _UP_TO_LONG_KEY_PATTERN, '$1"?"')
    text = when(octet_length(text) > _MAX_KEY_LENGTH, without_long_keys).otherwise(text)
    return explode(transform(array(_mark_numbers(text)), parse))


def parse_json_value(text: Column, mark_numbers: bool = False) -> Column:
    """Parse `text` into a variant, or null unless it is exactly one JSON value of any type.

    With `mark_numbers`, call `unmark_numbers` on extracted strings to restore the original numbers.
    Input exceeding the variant limits (1,000 nesting levels, 50,000-character keys) returns null.
    """
    text = _mark_numbers(text) if mark_numbers else text
    value = _parse_strict(
        text, "variant", lambda element: try_variant_get(element, "$._seal", "bigint")
    )
    return explode(array(value))


def unmark_numbers(text: Column) -> Column:
    """Strip the markers added before parsing to restore the original numeric literals."""
    return regexp_replace(text, rf'"?{_OPEN}([\d.eE+-]++){_CLOSE}"?', "$1")


def _mark_numbers(text: Column) -> Column:
    marked = regexp_replace(text, _UP_TO_LOSSY_NUMBER_PATTERN, f'$1"{_OPEN}$2{_CLOSE}"')
    return when(text.rlike(_LOSSY_NUMBER_HINT_PATTERN), marked).otherwise(text)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _parse_strict(
    text: Column,
    data_type: str,
    get_sentinel: Callable[[Column], Column],
    options: Mapping[str, str] | None = None,
) -> Column:
    """Parse a JSON value and reject trailing content in the same pass.

    Spark's parsers ignore anything after the first value, so the input is wrapped in an array and
    followed by a sentinel containing its hash. The sentinel is the second element only if the
    input was exactly one value.
    """
    sentinel = xxhash64(text)
    suffix = [lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")]
    wrapped = concat(lit('{"list":['), text, *suffix)
    options = {**_PARSER_OPTIONS, **(options or {})}

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = get_sentinel(get(parsed["list"], 1)) == sentinel
        # Skipping a value of the wrong type can mask a syntax error, so reparse corrupt records.
        reparsed = from_json(parsed["flawed"], "nothing int, flawed string", options)
        return when(
            sentinel_matches & reparsed["flawed"].isNull(), get(parsed["list"], 0)
        )

    return _bind_once(
        from_json(wrapped, f"list array<{data_type}>, flawed string", options), unwrap
    )


def object_entries(value: Column, path: str = "$") -> Column:
    """Return the object at `path` in a variant as a map, or null if there is no such object."""
    return try_variant_get(value, path, "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    types_by_prefix = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    prefix = substring(schema_of_variant(value), 1, 4)
    type_name = try_element_at(
        collection_literal(types_by_prefix, "map<string, string>"), prefix
    )
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding the per-element expressions of `lit`."""
    return from_json(lit(json.dumps(value)), data_type)
