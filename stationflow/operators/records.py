"""Parse JSON records into typed observations for batch, streaming and archive processing.

These transformations never shuffle. Each parses a record once and reads only the keys it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    forall,
    get,
    inline,
    struct,
    transform,
    try_variant_get,
    when,
)

from stationflow.functions.clock import parse_time
from stationflow.functions.documents import (
    unmark_numbers,
    object_entries,
    parse_json_object,
)
from stationflow.functions.numbers import to_float, to_integer
from stationflow.model import (
    COLUMN_TYPES,
    RECORD_FIELDS,
    RECORD_KEY_BY_COLUMN,
    OBSERVATION_KEY,
    TYPED_COLUMNS,
    VALUE_LIST_TYPE,
)


def with_parsed_record(
    df: DataFrame, source_col: str, keys: Iterable[str] = RECORD_FIELDS
) -> DataFrame:
    """Parse the JSON string or UTF-8 bytes in `source_col` into a `record` struct of `keys`.

    `record` is null unless the input is one complete JSON object. Invalid bytes decode to U+FFFD.
    """
    record = parse_json_object(
        col(source_col).cast("string"), {key: RECORD_FIELDS[key] for key in keys}
    )
    return df.select("*", record.alias("record"))


def record_value(key: str, data_type: str) -> Column:
    """Extract a `record` field as `data_type`, or null. Arrays yield the first element's value."""
    value = col("record")[key]
    if RECORD_FIELDS[key] == VALUE_LIST_TYPE:
        return _extract_item_text(get(value, 0))
    if RECORD_FIELDS[key] == data_type:
        return value
    if data_type == "timestamp":
        return parse_time(value)
    return to_float(value) if data_type == "float" else to_integer(value, data_type)


def with_typed_columns(
    df: DataFrame,
    source_col: str,
    columns: Sequence[str] = TYPED_COLUMNS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `record` and the typed `columns` to every row. `record` also includes `extra_keys`."""
    parsed = with_parsed_record(
        df, source_col, [*(RECORD_KEY_BY_COLUMN[name] for name in columns), *extra_keys]
    )
    typed = [
        record_value(RECORD_KEY_BY_COLUMN[name], COLUMN_TYPES[name]).alias(name)
        for name in columns
    ]
    # Use the `inline` generator so that downstream filters do not re-evaluate the conversions.
    return parsed.select("*", inline(array(struct(*typed))))


def parse_observations(df: DataFrame, source_col: str = "payload") -> DataFrame:
    """Replace `source_col` with the 14 typed columns, dropping rows without a valid timestamp."""
    typed = with_typed_columns(df, source_col)
    return typed.filter(col("record_time").isNotNull()).drop("record", source_col)


def parse_keyed_records(
    df: DataFrame, source_col: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse records and add `station_id` and `record_time`, dropping rows where either is null."""
    return with_typed_columns(df, source_col, OBSERVATION_KEY, extra_keys).dropna(
        subset=list(OBSERVATION_KEY)
    )


def flatten_records(df: DataFrame, source_col: str = "payload") -> DataFrame:
    """Replace `source_col` with the raw value of every declared field, using lowercase names.

    Values in an array of objects are joined with `|`.
    """

    def flatten_field(key: str) -> Column:
        value = col("record")[key]
        if RECORD_FIELDS[key] != VALUE_LIST_TYPE:
            return value
        all_objects = forall(value, lambda item: object_entries(item).isNotNull())
        return when(all_objects, array_join(transform(value, _extract_item_text), "|"))

    passthrough_cols = [name for name in df.columns if name != source_col]
    fields = [flatten_field(key).alias(key.lower()) for key in RECORD_FIELDS]
    return with_parsed_record(df, source_col).select(*passthrough_cols, *fields)


def _extract_item_text(item: Column) -> Column:
    return unmark_numbers(try_variant_get(item, "$.value", "string"))
