SELECT station_id, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       count(*) AS n_messages, avg(windspeed_kmph) AS mean_kmph, max(windspeed_kmph) AS max_kmph
FROM (
    SELECT *, date_trunc('hour', record_time) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM accepted_messages
    WHERE windspeed_kmph IS NOT NULL
)
GROUP BY ALL
