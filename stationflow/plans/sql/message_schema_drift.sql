WITH entries AS (
    SELECT published_at, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM records
    WHERE source = 'topic'
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field_name IN (
           'observation_time', 'temp_C', 'temp_F', 'weatherCode', 'weatherIconUrl', 'weatherDesc',
           'windspeedMiles', 'windspeedKmph', 'winddirDegree', 'winddir16Point', 'precipMM',
           'precipInches', 'humidity', 'visibility', 'visibilityMiles', 'pressure',
           'pressureInches', 'cloudcover', 'FeelsLikeC', 'FeelsLikeF', 'uvIndex', 'station_id',
           'record_time') AS declared,
       count(*) AS n_messages, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM entries
GROUP BY ALL
