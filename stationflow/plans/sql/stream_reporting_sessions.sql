WITH steps AS (
    SELECT station_id, record_time,
           record_time > lag(record_time) OVER (PARTITION BY station_id ORDER BY record_time)
               + INTERVAL 90 MINUTE AS opens
    FROM accepted_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY record_time) AS number
    FROM steps
)
SELECT station_id, min(record_time) AS session_start, max(record_time) AS session_end,
       count(*) AS n_messages
FROM numbered
GROUP BY station_id, number
