"""Edge-case tests for column functions, with ANSI mode on and off, in a time zone with DST."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from stationflow.functions import clock, compass, numbers, text
from stationflow.functions.documents import json_type, parse_json_value
from tests.support import make_df, to_normalized_arrow


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, settings, request):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        settings(
            {
                "spark.sql.ansi.enabled": request.param,
                "spark.sql.session.timeZone": "America/New_York",
            }
        )
        results = (
            to_normalized_arrow(df.select(column_fn(col("value"))))
            .column(0)
            .to_pylist()
        )
        settings({"spark.sql.session.timeZone": "UTC"})
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_to_integer_truncates_toward_zero(check):
    valid = {
        "17": 17,
        " 17\t": 17,
        "17.7": 17,
        "-0.9": 0,
        ".5": 0,
        "+3": 3,
        "5.": 5,
        "007": 7,
    }
    edge_cases = {
        "32767.9": 32767,
        "-32768.9": -32768,
        "17.99999999999999999999": 17,
        " -4.2 ": -4,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "1e2",
        "1,5",
        "1.2.3",
        "0x1A",
        "NaN",
        "32768",
        ".",
        "-.",
        "١٧",
        None,
    ]
    check(
        lambda c: numbers.to_integer(c, "smallint"),
        valid | edge_cases | dict.fromkeys(invalid),
    )
    check(lambda c: numbers.to_integer(c, "int"), {"40000": 40000, "2147483648": None})


def test_to_float_parses_exponents_and_infinity(check):
    valid = {
        "1e2": 100.0,
        " 7.5 ": 7.5,
        "-.5": -0.5,
        "1E50": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = ["", "n/a", "1,5", "1.5f", "0x1p3", "e5", "--1", None]
    check(numbers.to_float, valid | dict.fromkeys(invalid))
    non_finite_cases = {
        "NaN": True,
        "Infinity": True,
        "-Infinity": True,
        "3e38": False,
        "x": None,
    }
    check(lambda c: numbers.not_finite(numbers.to_float(c)), non_finite_cases)


def test_parses_only_valid_timestamps_in_exact_format(check):
    # 02:30 on this date does not exist in New York because of the DST transition.
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59"]
    valid += ["1969-12-31 23:59:59", "0001-01-01 00:00:00"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 01:00:60",
        "2024-01-05",
    ]
    malformed = ["2024-1-5 1:00:00", "2024-01-05T01:00:00", "0000-01-05 01:00:00", None]
    padded = [template.format(valid[0]) for template in (" {}", "{}Z", "{}.5", "{}\n")]
    times = {value: datetime.fromisoformat(value) for value in valid}
    check(clock.parse_time, times | dict.fromkeys(invalid + malformed + padded))
    check(
        clock.format_time, {time: value for value, time in times.items()}, "timestamp"
    )
    dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-2-29": None,
        "2024-02-29 10:00": None,
    }
    check(clock.parse_date, dates)


def test_hours_and_dates_use_utc_before_and_after_epoch(check):
    times = [
        datetime(2024, 3, 10, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    hours = {time: time.replace(minute=0, second=0, microsecond=0) for time in times}
    seconds = {time: time.replace(microsecond=0) for time in times}
    check(
        lambda c: clock.epoch_hour_to_timestamp(clock.epoch_hour(c)), hours, "timestamp"
    )
    check(clock.utc_date, {time: time.date() for time in times}, "timestamp")
    check(lambda c: clock.from_utc_ntz(clock.to_utc_ntz(c)), seconds, "timestamp")


def test_fold_normalizes_only_case_and_accents(check):
    check(
        text.fold,
        {
            "Belvộrren": "belvorren",
            "BELVỘRREN": "belvorren",
            "ЁЛКА-Йол": "елка-иол",
            "ΟΔΌΣ": "οδοσ",
            "οδός": "οδοσ",
            "Straße": "strasse",
            "İzmir": "izmir",
            "TromsØ": "tromsø",
            " D'Um_el, ": " d'um_el, ",
            "東京🌬": "東京🌬",
            "": "",
            None: None,
        },
    )


def test_archive_keys_end_with_timestamp(check):
    time = datetime(2024, 3, 10, 2, 30)
    key = "weather_raw/weather_Old_Town 100%_Süd_2024-03-10 02:30:00.json"
    expected_keys = {time: key}
    check(
        lambda c: text.archive_key(lit("Old_Town 100%"), lit("Süd"), c),
        expected_keys,
        "timestamp",
    )
    invalid = [
        f"{key}.bak",
        f"{key}\n",
        key.replace("03-10", "02-30"),
        key.replace("d_2", "d 2"),
    ]
    check(text.archive_key_time, {key: time} | dict.fromkeys(invalid))


def test_compass(check):
    points = {0: "N", 11: "N", 12: "NNE", 180: "S", 348: "NNW", 349: "N", 360: "N"}
    check(compass.nearest_point, points, "smallint")
    check(
        compass.point_bearing,
        {"NNE": 22.5, "nné": 22.5, "NW ": None, "": None, None: None},
    )
    angles = {350: 20, 190: 180, -10: 20, 32767: 3}
    check(lambda c: compass.angle_between(lit(10.0), c), angles, "smallint")


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5e3": "number",
        "true": "boolean",
        "null": "null",
    }
    cases |= {" [] ": "array", "{}": "object"}
    cases |= dict.fromkeys(["", "1,2", "{}]", "NaN", "'a'", None])
    input_df = make_df(spark, "text string", [(value,) for value in cases])
    parsed_df = input_df.select("text", parse_json_value(col("text")).alias("value"))
    assert dict(parsed_df.select("text", json_type(col("value"))).collect()) == cases
