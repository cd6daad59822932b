WITH heard AS (
    SELECT s.id AS station_id, max(published_at) AS last_heard,
           (SELECT max(published_at) FROM weather_messages) AS clock
    FROM weather_stations s
    LEFT JOIN accepted_messages m ON m.station_id = s.id
    GROUP BY s.id
)
SELECT station_id, last_heard, date_sub('minute', last_heard, clock) AS silent_minutes
FROM heard
WHERE last_heard IS NULL OR last_heard < clock - INTERVAL 3 HOUR
