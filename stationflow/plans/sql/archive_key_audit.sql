WITH bodies AS (
    SELECT DISTINCT object_key, text, station_id,
           'weather_raw/weather_' || city_name || '_' || country_name || '_'
               || strftime(record_time, '%Y-%m-%d %H:%M:%S') || '.json' AS expected_key
    FROM typed_records
    LEFT JOIN places USING (station_id)
    WHERE source = 'archive'
)
SELECT object_key, count(*) AS n_bodies,
       count(DISTINCT station_id) FILTER (expected_key IS NOT NULL) AS n_stations,
       count(*) - count(expected_key) AS n_unplaced,
       count(*) FILTER (expected_key <> object_key) AS n_misfiled
FROM bodies
GROUP BY ALL
HAVING n_bodies > 1 OR n_unplaced > 0 OR n_misfiled > 0
