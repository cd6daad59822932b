SELECT station_id, record_hour + INTERVAL 1 HOUR AS gap_start,
       lead(record_hour) OVER (PARTITION BY station_id ORDER BY record_hour) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missed_hours
FROM hourly_readings
QUALIFY missed_hours > 0
