"""Relational constraint validation for DataFrames.

Checks do not drop rows. They add a `reasons` column that lists the violated rules and is null for
valid rows, so accepted and rejected rows always add up to the input.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, concat_ws, count, lit, when
from pyspark.sql.types import StructType

from stationflow.functions.numbers import not_finite
from stationflow.model import WEATHER_DATA, WEATHER_STATIONS, Field
from stationflow.operators.joins import flag_existing_ids, lookup_join
from stationflow.operators.records import with_typed_columns

Rules = dict[str, Column]


class RejectedRowError(ValueError):
    """Raised when a row violates a constraint during a strict load."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, target_type) -> Column | str:
        if types.get(name) == target_type:
            return name
        return (col(name) if name in types else lit(None)).cast(target_type).alias(name)

    return df.select([conform_column(field.name, field.dataType) for field in schema])


def not_null_rules(fields: Iterable[Field]) -> Rules:
    """Build a NOT NULL rule for each required field."""
    return {
        f"missing_{field.label or field.name}": col(field.name).isNull()
        for field in fields
        if field.required
    }


def max_length_rules(fields: Iterable[Field]) -> Rules:
    """Build a length rule for each field with a `max_length`, measured in code points."""
    return {
        f"{field.label or field.name}_too_long": char_length(field.name)
        > field.max_length
        for field in fields
        if field.max_length
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def reasons(rules: Rules) -> Column:
    """Return the comma-separated names of the violated rules in order, or null if all pass."""
    names = concat_ws(",", *(when(violated, name) for name, violated in rules.items()))
    return when(any_of(rules.values()), names)


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter(col("reasons").isNull()).drop("reasons")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return checked.filter(col("reasons").isNotNull())


def check_values(
    df: DataFrame, fields: Iterable[Field], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate required fields, foreign keys to `parents`, max lengths and float finiteness."""
    fields = list(fields)
    flagged, foreign_key_rules = df, {}
    for field in fields:
        if field.parent in parents:
            flag_col = f"_{field.name}_stored"
            flagged = flag_existing_ids(
                flagged, field.name, parents[field.parent], flag_col, salt=True
            )
            is_orphan = col(field.name).isNotNull() & ~col(flag_col)
            foreign_key_rules[f"unknown_{field.label or field.name}"] = is_orphan
    non_finite = [
        not_finite(col(field.name)) for field in fields if field.type == "float"
    ]
    rules = not_null_rules(fields) | foreign_key_rules | max_length_rules(fields)
    rules["not_finite"] = any_of(non_finite)
    return flagged.select(*df.columns, reasons(rules).alias("reasons"))


def check_primary_key(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Append the reason `duplicate_id` where an id exists in `stored` or repeats in `checked`."""
    grouped_ids = checked.select("id").union(stored.select("id")).groupBy("id")
    duplicate_ids = grouped_ids.agg(count("*").alias("_uses")).filter(col("_uses") > 1)
    appended = concat_ws(",", "reasons", lit("duplicate_id"))
    all_reasons = when(col("_uses").isNotNull(), appended).otherwise(col("reasons"))
    flagged = lookup_join(checked, duplicate_ids, ["id"], "left")
    return flagged.withColumn("reasons", all_reasons).select(checked.columns)


def check_records(
    df: DataFrame, stations: DataFrame | None, source_col: str = "payload"
) -> DataFrame:
    """Parse the records in `source_col` and validate the observation table's constraints.

    A record rejected as `unreadable` or `no_time` gets no other reason. If `stations` is None,
    the caller is responsible for the foreign key check.
    """
    parents = {} if stations is None else {WEATHER_STATIONS.name: stations}
    checked = check_values(
        with_typed_columns(df, source_col), WEATHER_DATA.values, parents
    )
    rejection_reasons = (
        when(col("record").isNull(), "unreadable")
        .when(col("record_time").isNull(), "no_time")
        .otherwise(col("reasons"))
    )
    return checked.withColumn("reasons", rejection_reasons).drop("record")


def get_accepted_messages(messages: DataFrame, stations: DataFrame | None) -> DataFrame:
    """Return the parsed messages that are valid observations, without their payloads."""
    return filter_accepted(check_records(messages, stations)).drop("payload")
