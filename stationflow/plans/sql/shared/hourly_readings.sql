-- Each station's last row of every clock hour.
SELECT *, date_trunc('hour', record_time) AS record_hour, record_time::DATE AS record_date
FROM weather_data
QUALIFY row_number() OVER (PARTITION BY station_id, record_hour
                           ORDER BY record_time DESC, id DESC) = 1
