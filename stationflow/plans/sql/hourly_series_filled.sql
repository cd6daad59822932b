WITH known AS (
    SELECT station_id, record_hour, temp_c::DOUBLE AS temp_c
    FROM hourly_readings
    WHERE temp_c IS NOT NULL
), grid AS (
    SELECT station_id,
           unnest(generate_series(min(record_hour), max(record_hour), INTERVAL 1 HOUR)) AS slot
    FROM known
    GROUP BY station_id
), framed AS (
    SELECT g.*, a.temp_c AS before_c, b.temp_c AS after_c,
           date_diff('hour', a.record_hour, slot) AS step,
           date_diff('hour', a.record_hour, b.record_hour) AS span
    FROM grid g
    ASOF JOIN known a ON a.station_id = g.station_id AND a.record_hour <= g.slot
    ASOF JOIN known b ON b.station_id = g.station_id AND b.record_hour >= g.slot
)
SELECT station_id, slot AS record_hour,
       CASE WHEN span = 0 THEN before_c
            WHEN span <= 7 THEN before_c + (after_c - before_c) * step / span END AS temp_c,
       CASE WHEN span = 0 THEN 'observed'
            WHEN span <= 7 THEN 'interpolated'
            ELSE 'missing' END AS status
FROM framed
