WITH active AS (
    SELECT station_id,
           unnest(generate_series(min(record_hour), max(record_hour), INTERVAL 1 HOUR)) AS slot
    FROM hourly_readings
    GROUP BY station_id
), down AS (
    SELECT slot, count(*) - count(id) AS missed,
           slot - to_hours(row_number() OVER (ORDER BY slot)) AS run
    FROM active a
    LEFT JOIN hourly_readings r ON r.station_id = a.station_id AND r.record_hour = a.slot
    GROUP BY slot
    HAVING 2 * count(id) < count(*)
)
SELECT min(slot) AS outage_start, max(slot) + INTERVAL 1 HOUR AS outage_end, count(*) AS n_hours,
       sum(missed)::BIGINT AS missed_station_hours
FROM down
GROUP BY run
