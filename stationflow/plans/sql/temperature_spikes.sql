WITH counted AS (
    SELECT DISTINCT ON (station_id, record_time) * FROM weather_data ORDER BY id DESC
)
SELECT id, station_id, record_time, temp_c,
       lag(temp_c) OVER in_order AS previous_temp_c, lead(temp_c) OVER in_order AS next_temp_c
FROM counted
WHERE temp_c IS NOT NULL
WINDOW in_order AS (PARTITION BY station_id ORDER BY record_time)
QUALIFY lag(record_time) OVER in_order >= record_time - INTERVAL 2 HOUR
    AND lead(record_time) OVER in_order <= record_time + INTERVAL 2 HOUR
    AND (temp_c::INTEGER - 8 >= greatest(previous_temp_c, next_temp_c)
         OR temp_c::INTEGER + 8 <= least(previous_temp_c, next_temp_c))
