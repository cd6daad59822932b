"""Schemas for the six relational tables, the JSON record and the raw inputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column and its constraints. If set, `label` replaces `name` in rejection reasons."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    label: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: an `id` primary key followed by the columns in `values`."""

    name: str
    values: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (Field("id", "bigint", required=True), *self.values)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_STATION_ID = Field(
    "station_id", "bigint", required=True, parent="weather_stations", label="station"
)

CONTINENTS = TableSpec(
    "continents", (Field("continent", "string", required=True, max_length=255),)
)

COUNTRIES = TableSpec(
    "countries",
    (
        Field(
            "continent_id",
            "bigint",
            required=True,
            parent="continents",
            label="continent",
        ),
        Field("country_name", "string", required=True, max_length=255),
        Field("iso_code", "string", required=True, max_length=10),
    ),
)

CITIES = TableSpec(
    "cities",
    (
        Field(
            "country_id", "bigint", required=True, parent="countries", label="country"
        ),
        Field("city_name", "string", required=True, max_length=255),
    ),
)

WEATHER_STATIONS = TableSpec(
    "weather_stations",
    (
        Field("station_name", "string", required=True, max_length=255),
        Field("city_id", "bigint", required=True, parent="cities", label="city"),
        Field("station_type", "string", max_length=50),
    ),
)

STATION_OPERATION = TableSpec(
    "station_operation",
    (
        _STATION_ID,
        Field("operation_type", "string", required=True, max_length=50),
        Field("operation_date", "date", required=True),
        Field("provider_name", "string", max_length=255),
        Field("note", "string"),
    ),
)

WEATHER_DATA = TableSpec(
    "weather_data",
    (
        _STATION_ID,
        Field("record_time", "timestamp", required=True),
        Field("temp_c", "smallint"),
        Field("temp_f", "smallint"),
        Field("windspeed_kmph", "float"),
        Field("windspeed_mile", "float"),
        Field("winddir_degree", "smallint"),
        Field("winddir16point", "string", max_length=5, label="direction"),
        Field("precipmm", "float"),
        Field("pressure", "float"),
        Field("visibility", "float"),
        Field("cloud_cover", "int"),
        Field("uv_index", "int"),
        Field("icon_url", "string", max_length=255, label="icon"),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    spec.name: spec
    for spec in (
        CONTINENTS,
        COUNTRIES,
        CITIES,
        WEATHER_STATIONS,
        STATION_OPERATION,
        WEATHER_DATA,
    )
}

# The natural key of an observation. The collector adds both fields to each record.
OBSERVATION_KEY = ("station_id", "record_time")
TYPED_COLUMNS = tuple(field.name for field in WEATHER_DATA.values)
TYPED_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in WEATHER_DATA.values)
MEASURES = TYPED_COLUMNS[len(OBSERVATION_KEY) :]
COLUMN_TYPES = {field.name: field.type for field in WEATHER_DATA.values}
NUMERIC_MEASURES = tuple(name for name in MEASURES if COLUMN_TYPES[name] != "string")

# An array of objects, each holding one string under the key `value`.
VALUE_LIST_TYPE = "array<variant>"

# JSON record fields, named exactly as the weather service and the collector write them.
RECORD_FIELDS = {
    "observation_time": "string",
    "temp_C": "string",
    "temp_F": "string",
    "weatherCode": "string",
    "weatherIconUrl": VALUE_LIST_TYPE,
    "weatherDesc": VALUE_LIST_TYPE,
    "windspeedMiles": "string",
    "windspeedKmph": "string",
    "winddirDegree": "string",
    "winddir16Point": "string",
    "precipMM": "string",
    "precipInches": "string",
    "humidity": "string",
    "visibility": "string",
    "visibilityMiles": "string",
    "pressure": "string",
    "pressureInches": "string",
    "cloudcover": "string",
    "FeelsLikeC": "string",
    "FeelsLikeF": "string",
    "uvIndex": "string",
    "station_id": "bigint",
    "record_time": "string",
}

# Maps each typed column to its source key in the JSON record.
RECORD_KEY_BY_COLUMN = {
    "station_id": "station_id",
    "record_time": "record_time",
    "temp_c": "temp_C",
    "temp_f": "temp_F",
    "windspeed_kmph": "windspeedKmph",
    "windspeed_mile": "windspeedMiles",
    "winddir_degree": "winddirDegree",
    "winddir16point": "winddir16Point",
    "precipmm": "precipMM",
    "pressure": "pressure",
    "visibility": "visibility",
    "cloud_cover": "cloudcover",
    "uv_index": "uvIndex",
    "icon_url": "weatherIconUrl",
}

KM_PER_MILE = 1.609344

# Physically plausible (min, max) values per measure. Not enforced as table constraints.
PLAUSIBLE_RANGES = {
    "temp_c": (-90, 60),
    "windspeed_kmph": (0, 410),
    "winddir_degree": (0, 360),
    "precipmm": (0, 310),
    "pressure": (850, 1090),
    "visibility": (0, 100),
    "cloud_cover": (0, 100),
    "uv_index": (0, 20),
}

MESSAGE_SCHEMA = "msg_offset bigint, published_at timestamp, payload binary"
ARCHIVE_SCHEMA = "object_key string, uploaded_at timestamp, body string"
RESPONSE_SCHEMA = (
    "fetch_id bigint, station_id bigint, scheduled_at timestamp, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)
STATION_LINE_SCHEMA = (
    "line_no bigint, submitted_at timestamp, station_id bigint, station_name string, "
    "station_type string, city_name string, country_name string"
)
OPERATION_LINE_SCHEMA = (
    "line_no bigint, id bigint, station_id bigint, operation_type string, "
    "operation_date string, provider_name string"
)

RAW_INPUTS = {
    "weather_messages": MESSAGE_SCHEMA,
    "raw_archive": ARCHIVE_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "station_intake": STATION_LINE_SCHEMA,
    "operation_intake": OPERATION_LINE_SCHEMA,
    "quarantined_messages": MESSAGE_SCHEMA,
    "late_stations": WEATHER_STATIONS.schema,
}
