WITH hours AS (
    SELECT station_id, date_trunc('hour', record_time) AS record_hour,
           last(pressure ORDER BY record_time, msg_offset) AS pressure
    FROM accepted_messages
    WHERE pressure BETWEEN 850 AND 1090
    GROUP BY ALL
)
SELECT later.*, earlier.pressure AS earlier_pressure,
       earlier.pressure::DOUBLE - later.pressure AS drop_hpa
FROM hours later
JOIN hours earlier
  ON earlier.station_id = later.station_id
 AND earlier.record_hour = later.record_hour - INTERVAL 3 HOUR
WHERE drop_hpa >= 3
