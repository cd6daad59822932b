-- All records with `typed`, a struct of the 14 typed columns.
WITH numbers AS (
    SELECT *,
           record ->> 'record_time' AS time_text,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                 THEN trunc(t::DOUBLE) END
            FOR t IN record ->> ['temp_C', 'temp_F', 'winddirDegree', 'cloudcover', 'uvIndex']
           ] AS wholes,
           [TRY_CAST(t AS FLOAT)
            FOR t IN record ->> ['windspeedKmph', 'windspeedMiles', 'precipMM', 'pressure',
                                 'visibility']
           ] AS floats
    FROM records
)
SELECT * EXCLUDE (time_text, wholes, floats),
       CASE WHEN json_type(record, 'station_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> 'station_id' AS BIGINT) END AS station_id,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS record_time,
       {station_id: station_id,
        record_time: record_time,
        temp_c: TRY_CAST(wholes[1] AS SMALLINT),
        temp_f: TRY_CAST(wholes[2] AS SMALLINT),
        windspeed_kmph: floats[1],
        windspeed_mile: floats[2],
        winddir_degree: TRY_CAST(wholes[3] AS SMALLINT),
        winddir16point: record ->> 'winddir16Point',
        precipmm: floats[3],
        pressure: floats[4],
        visibility: floats[5],
        cloud_cover: TRY_CAST(wholes[4] AS INTEGER),
        uv_index: TRY_CAST(wholes[5] AS INTEGER),
        icon_url: record ->> '$.weatherIconUrl[0].value'} AS typed
FROM numbers
