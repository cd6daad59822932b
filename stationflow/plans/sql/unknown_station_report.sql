SELECT source, station_id, count(*) AS n_rows
FROM (
    SELECT 'weather_messages' AS source, station_id FROM typed_records WHERE source = 'topic'
    UNION ALL SELECT 'raw_archive', station_id FROM typed_records WHERE source = 'archive'
    UNION ALL SELECT 'api_responses', station_id FROM api_responses
    UNION ALL SELECT 'operation_intake', station_id FROM operation_intake
)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM weather_stations)
GROUP BY ALL
