-- Each hourly temperature beside the mean of the city's other stations.
SELECT a.*, avg(b.temp_c) AS others_c
FROM city_temperatures a
JOIN city_temperatures b
  ON a.city_id = b.city_id AND a.record_hour = b.record_hour AND a.station_id <> b.station_id
GROUP BY ALL
