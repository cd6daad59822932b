WITH steps AS (
    SELECT *, [temp_c, pressure, windspeed_kmph, winddir_degree] AS reading,
           lag(reading) OVER in_order <> reading
               OR lag(record_hour) OVER in_order <> record_hour - INTERVAL 1 HOUR AS opens
    FROM hourly_readings
    WHERE temp_c + pressure + windspeed_kmph + winddir_degree IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY record_hour)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY record_hour) AS number
    FROM steps
)
SELECT station_id, min(record_hour) AS first_hour, max(record_hour) AS last_hour,
       count(*) AS n_hours, temp_c, pressure, windspeed_kmph, winddir_degree
FROM numbered
GROUP BY station_id, number, temp_c, pressure, windspeed_kmph, winddir_degree
HAVING count(*) >= 6
