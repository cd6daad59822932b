WITH newest AS (
    SELECT DISTINCT ON (station_id) * FROM weather_data ORDER BY record_time DESC, id DESC
)
SELECT s.id AS station_id, station_name, n.id AS observation_id, n.* EXCLUDE (id, station_id),
       date_diff('second', record_time, (SELECT max(record_time) FROM weather_data)) AS age_s
FROM weather_stations s
LEFT JOIN newest n ON n.station_id = s.id
