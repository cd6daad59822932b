WITH period AS (
    SELECT unnest(generate_series(min(record_hour), max(record_hour), INTERVAL 1 HOUR)) AS slot
    FROM hourly_readings
), service AS (
    SELECT s.id AS station_id,
           coalesce(min(operation_date) FILTER (kind = 'installation'), '-infinity') AS first_date,
           coalesce(max(operation_date) FILTER (kind = 'decommission'), 'infinity') AS last_date
    FROM weather_stations s
    LEFT JOIN (SELECT *, lower(strip_accents(operation_type)) AS kind FROM station_operation) o
      ON o.station_id = s.id
    GROUP BY s.id
), counts AS (
    SELECT station_id,
           (SELECT count(*) FROM period WHERE slot::DATE BETWEEN first_date AND last_date)
               AS expected_hours,
           count(*) FILTER (record_date BETWEEN first_date AND last_date) AS covered_hours,
           count(*) FILTER (record_date NOT BETWEEN first_date AND last_date) AS off_service_hours
    FROM service
    LEFT JOIN hourly_readings USING (station_id)
    GROUP BY station_id, first_date, last_date
)
SELECT *, covered_hours / nullif(expected_hours, 0) AS completeness FROM counts
