"""Small synthetic test tables with a high proportion of edge cases.

They include ties at every level, boundary values, negative and very large IDs, dangling foreign
keys, malformed JSON, and skewed keys (a station and a city with a third of the rows).
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_record_json

HOT, HUGE, NEGATIVE = 1, 2**60 + 1, -7
STATIONS = [HOT, 2, 3, 4, 5, 6, 7, 8, 9, HUGE, NEGATIVE]
SILENT, UNKNOWN = 50, 99

FIRST_HOUR = datetime(2024, 2, 27)
STREAM_START = datetime(2024, 3, 8, 16)

PLACE_NAMES = [
    "Ärvë",
    "ARVE",
    "Ärve",
    "Arve ",
    "Ölm_East",
    "olm_east",
    "Ёлка",
    "ЕЛКА",
    "New",
]
COUNTRY_NAMES = ["Nörland", "NORLAND", "Süd", "sud", "Nowhere"]
ECHOES = ["Ärvë, Nörland", "ARVE, norland", "Arve,Norland", "Olm_East, Sud", 5, None]
RAW_INTEGER_VALUES = [
    "17",
    " 18 ",
    "+3",
    "-0.9",
    ".5",
    "5.",
    "17.0",
    21,
    2.5,
    "",
    "n/a",
    "1e2",
    "40000",
    None,
]
RAW_FLOAT_VALUES = [
    "12",
    " 7.5",
    "1.5e1",
    "-0.0",
    "0",
    29,
    "1,5",
    "",
    None,
    "28.9",
    "11.9",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    messages, uploads = _generate_messages_and_uploads(rng)
    observations = _generate_observations(rng)
    return {
        "continents": [(1, "North"), (2, "South"), (3, "Empty")],
        "countries": [
            (1, 1, "Nörland", "NO"),
            (2, 2, "Süd", "SU"),
            (3, 1, "norland", "NO"),
        ],
        "cities": [
            (1, 1, "Ärvë"),
            (2, 1, "arve"),
            (3, 2, "Ölm_East"),
            (4, 3, "Ёлка"),
            (5, 3, "Arve"),
            (6, 44, "Stateless"),
        ],
        "weather_stations": [
            (
                station_id,
                f"Mast {station_id % 4}",
                city_id,
                rng.choice([None, "", "Roof"]),
            )
            for station_id, city_id in zip(
                [*STATIONS, SILENT], [1, 1, 1, 1, 2, 3, 4, 6, 77, 5, 3, 1]
            )
        ],
        "station_operation": _generate_operations(rng),
        "weather_data": observations,
        "weather_messages": messages,
        "raw_archive": uploads,
        "api_responses": _generate_responses(rng),
        "station_intake": _generate_station_lines(rng),
        "operation_intake": _generate_operation_lines(rng),
        "quarantined_messages": messages[::2],
        "late_stations": [(UNKNOWN, "Late mast", 1), (HOT, "Known mast", 1)],
    }


def _maybe_null(
    rng: random.Random, value: object, null_probability: float = 0.04
) -> object:
    return None if rng.random() < null_probability else value


def _generate_measures(rng: random.Random, station_id: int) -> dict[str, object]:
    temp_c = station_id % 5 * 8 - 2 + rng.choice([-8, -2, -1, 0, 0, 1, 2, 8, 9])
    values = {
        "temp_c": rng.choice([-32768, -99, 32767]) if rng.random() < 0.01 else temp_c,
        "temp_f": round(temp_c * 1.8 + 32) + rng.choice([0, 0, 2, 3]),
        "windspeed_kmph": rng.choice([0.0, -0.0, 11.5, 12.0, 29.0, -1.0, 411.0]),
        "windspeed_mile": rng.choice([0.0, 7.0, 18.0]),
        "winddir_degree": rng.choice([0, 10, 11, 12, 45, 180, 350, 360, -10, 999]),
        "winddir16point": rng.choice(["N", "nne", "Ñ", "NW ", "", "S", "VAR"]),
        "precipmm": rng.choice([0.0] * 9 + [0.5, 0.5, 2.25, -1.0]),
        "pressure": rng.choice([849.0, 850.0, 1010.0, 1013.5, 1090.0]),
        "visibility": rng.choice([0.0, 10.0, 101.0]),
        "cloud_cover": rng.choice([0, 50, 100, 2**31 - 1]),
        "uv_index": rng.choice([0, 5, 21]),
        "icon_url": rng.choice(["sun", "Sun", "é", "z", ""]),
    }
    return {name: _maybe_null(rng, value) for name, value in values.items()}


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    station_chain = [9, HUGE, 3, UNKNOWN, 8, NEGATIVE, 5]
    for hour in range(6 * 24):
        start = FIRST_HOUR + timedelta(hours=hour)
        shared_values = {
            "temp_c": hour,
            "pressure": 1000.0,
            "windspeed_kmph": 5.0,
            "winddir_degree": 9,
        }
        for station_id in [*STATIONS, UNKNOWN]:
            if hour < 36 and station_id in station_chain[hour // 6 :][:2]:
                rows.append(
                    {"station_id": station_id, "record_time": start, **shared_values}
                )
            elif station_id in (4, 6) and 40 <= hour < 44 + station_id:
                rows.append(
                    {
                        "station_id": station_id,
                        "record_time": start,
                        **shared_values,
                        "temp_c": 3,
                    }
                )
            elif not (
                70 <= hour < 73
                or 90 <= hour < 94 + station_id % 5
                or rng.random() < 0.15
            ):
                for _ in range(6 if station_id == HOT else rng.choice([1, 1, 2])):
                    record_time = start + timedelta(seconds=rng.choice([0, 0, 1, 3599]))
                    key = {"station_id": station_id, "record_time": record_time}
                    rows += [key | _generate_measures(rng, station_id)] * rng.choice(
                        [1, 1, 1, 2]
                    )
    rows += [
        {
            "station_id": station_id,
            "record_time": STREAM_START + timedelta(hours=hour),
            "temp_c": 4,
        }
        for station_id in (HOT, 2, 2, 3)
        for hour in range(8)
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return [{"id": row_id, **row} for row_id, row in zip(ids, rows)]


def _generate_conditions(rng: random.Random) -> dict[str, object]:
    fields = {
        key: rng.choice(RAW_INTEGER_VALUES)
        for key in ("temp_C", "uvIndex", "humidity", "FeelsLikeC")
    }
    return fields | {
        "observation_time": rng.choice(
            ["12:00 AM", "12:30 PM", "11:59 PM", "00:10 AM", "5:00 PM"]
        ),
        "windspeedKmph": rng.choice(RAW_FLOAT_VALUES),
        "pressure": rng.choice(
            ["1010", "1007", "1007.5", "1004", "849", "1013"] * 3 + ["NaN"]
        ),
        "winddir16Point": rng.choice(["N", "", "NW ", "🌬🌬🌬🌬🌬", None] * 3 + ["SHIFTY"]),
        "weatherIconUrl": rng.choice(
            [
                [],
                "sun",
                [{"value": "a?b"}, {"value": "c"}],
                [{"value": None}, {"value": "d"}],
            ]
            * 3
            + [[{"value": "x" * 256}]]
        ),
        "weatherDesc": rng.choice([[{"value": " Mist "}], [{}], None]),
        rng.choice(["TEMP_C", "gust"]): rng.choice([True, {"a": [1, None]}, "9"]),
    }


def _generate_messages_and_uploads(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    messages, uploads = [], []
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    for _ in range(700):
        station_id = rng.choice([HOT] * 8 + STATIONS + [UNKNOWN, 0, None, "2", 2.0])
        half_hours = rng.randrange(40 if station_id == 5 else 66)
        record_time = STREAM_START + timedelta(
            minutes=30 * half_hours, seconds=rng.choice([0, 0, 1])
        )
        payload_time = (
            record_time
            if rng.random() < 0.95
            else rng.choice([None, "2024-02-30 00:00:00", "now"])
        )
        payload = make_record_json(
            station_id, payload_time, **_generate_conditions(rng)
        )
        if rng.random() < 0.05:
            payload = rng.choice(
                [
                    "",
                    "null",
                    "[]",
                    f"[{payload}]",
                    payload[:-1],
                    f"{payload} x",
                    payload * 2,
                ]
            )
        delay = rng.choice(
            [
                0 * hour,
                epsilon,
                -epsilon,
                hour,
                hour + epsilon,
                2 * hour,
                2 * hour + epsilon,
            ]
        )
        for attempt in range(rng.choice([0, 1, 1, 1, 2])):
            messages.append(
                (
                    record_time + delay + attempt * hour,
                    _maybe_null(rng, payload.encode(), 0.02),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            location = rng.choice(
                ["Ärvë_Nörland"] * 4 + ["arve_Nörland", "Ölm_East_Süd"]
            )
            suffix = rng.choice([".json"] * 9 + [".json.bak"])
            upload_lag = rng.choice(
                [0 * hour, 0 * hour, hour, hour + epsilon, -hour, -hour - epsilon]
            )
            object_key = f"weather_raw/weather_{location}_{record_time}{suffix}"
            uploads.append((object_key, record_time + delay + upload_lag, payload))
    offsets = rng.sample(range(10 * len(messages)), len(messages))
    return [(offset, *row) for offset, row in zip(offsets, messages)], uploads


def _generate_forecast(rng: random.Random) -> object:
    hours = [*range(-1, 25), "21", " 22.9", "1e1", None]
    steps = [
        {"hour": rng.choice(hours), "tempC": rng.choice(RAW_INTEGER_VALUES)}
        for _ in range(12)
    ]
    days = [
        str(STREAM_START.date() + timedelta(days=lead_days)) for lead_days in (0, 0, 1)
    ]
    forecasts = [
        {"day": day, "steps": rng.sample(steps, 6)} for day in [*days, "2024-3-9", None]
    ]
    return rng.choice(
        [forecasts] * 5
        + [[5, {"day": days[2], "steps": [7]}, *forecasts], None, "none"]
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in rng.sample(range(5000), 240):
        conditions = _generate_conditions(rng) | rng.choice(
            [{}, {"station_id": 4, "record_time": "old"}]
        )
        current_condition = rng.choice(
            [[conditions]] * 6 + [[conditions, 5], [5, conditions], [], conditions]
        )
        query = rng.choice(ECHOES)
        data = {"request": [{"query": query}], "current_condition": current_condition}
        body = json.dumps(
            {"data": data | {"outlook": _generate_forecast(random.Random(fetch_id))}}
        )
        body = rng.choice(
            [body] * 12 + [None, "", "<html>", "null", "[1]", body[:-1], body + "}"]
        )
        scheduled_at = STREAM_START + timedelta(hours=rng.randrange(9))
        fetched_at = scheduled_at + timedelta(
            seconds=rng.choice([0.5, 59.999999, 3600])
        )
        station_id = rng.choice([HOT] * 5 + STATIONS + [UNKNOWN])
        status = rng.choice([200, 200, 503, None])
        rows.append(
            (
                fetch_id,
                station_id,
                scheduled_at,
                rng.choice([1, 1, 2]),
                fetched_at,
                status,
                body,
            )
        )
    return rows


def _generate_operations(rng: random.Random) -> list[tuple]:
    operation_types = [
        "Calibration",
        "CALIBRATIÖN",
        "calibration ",
        "repair",
        "Installation",
        "decommission",
    ]
    companies = ["Pelgúr", "PELGUR", "Pelgúr", "Pelgur ", "Other", "", None]
    return [
        (
            operation_id,
            rng.choice([HOT] * 4 + STATIONS[:-2] + [SILENT]),
            rng.choice(operation_types),
            date(2024, 2, 25) + timedelta(days=rng.randrange(9)),
            rng.choice(companies),
            rng.choice([None, "", "two\nlines"]),
        )
        for operation_id in rng.sample(range(1, 200), 80)
    ]


def _generate_station_lines(rng: random.Random) -> list[tuple]:
    return [
        (
            line_no,
            _maybe_null(rng, STREAM_START + timedelta(hours=rng.randrange(2)), 0.3),
            rng.choice([None] * 4 + [HOT, HOT, 2, 3, HUGE, UNKNOWN]),
            rng.choice(["Mast", "", "é" * 255] * 3 + ["é" * 256, None]),
            rng.choice(["roof", None, "t" * 50] * 3 + ["t" * 51]),
            rng.choice(PLACE_NAMES * 2 + ["", "c" * 256, None]),
            rng.choice(COUNTRY_NAMES * 2 + [None]),
        )
        for line_no in rng.sample(range(1000), 200)
    ]


def _generate_operation_lines(rng: random.Random) -> list[tuple]:
    dates = ["2024-02-29"] * 9 + [
        "2023-02-29",
        "2024-2-1",
        " 2024-02-01",
        "2024-02-01\n",
        "",
        None,
    ]
    return [
        (
            line_no,
            rng.choice([None, None, rng.randrange(180, 220), 500]),
            rng.choice(STATIONS + [UNKNOWN, None]),
            rng.choice(["repair", "", "k" * 50] * 3 + ["k" * 51, None]),
            rng.choice(dates),
            rng.choice(["Pelgur", None] * 4 + ["p" * 256]),
        )
        for line_no in rng.sample(range(1000), 200)
    ]
