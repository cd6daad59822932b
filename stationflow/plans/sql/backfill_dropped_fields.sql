WITH uploads AS (
    SELECT station_id, record_time, record,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                 THEN trunc(t::DOUBLE) END
            FOR t IN record ->> ['humidity', 'FeelsLikeC', 'weatherCode']] AS wholes
    FROM stamped_records
    WHERE source = 'archive'
    QUALIFY row_number() OVER (PARTITION BY station_id, record_time
                               ORDER BY uploaded_at DESC, text DESC) = 1
)
SELECT id, station_id, record_time, record IS NOT NULL AS archived,
       TRY_CAST(wholes[1] AS INTEGER) AS humidity,
       TRY_CAST(wholes[2] AS SMALLINT) AS feels_like_c,
       TRY_CAST(wholes[3] AS INTEGER) AS weather_code,
       record ->> '$.weatherDesc[0].value' AS weather_desc
FROM weather_data
LEFT JOIN uploads USING (station_id, record_time)
