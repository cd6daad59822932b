WITH wet AS (
    SELECT *, date_diff('hour', lag(record_hour) OVER in_order, record_hour) - 1 >= 6 AS opens
    FROM hourly_readings
    WHERE precipmm > 0
    WINDOW in_order AS (PARTITION BY station_id ORDER BY record_hour)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY record_hour) AS number
    FROM wet
)
SELECT station_id, min(record_hour) AS first_hour, max(record_hour) AS last_hour,
       count(*) AS wet_hours, sum(precipmm) AS total_precipmm, max(precipmm) AS peak_precipmm,
       first(record_hour ORDER BY precipmm DESC, record_hour) AS peak_hour
FROM numbered
GROUP BY station_id, number
