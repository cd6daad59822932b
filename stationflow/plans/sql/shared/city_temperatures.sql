-- The hourly temperatures of stored stations, with their city.
SELECT station_id, city_id, record_hour, record_date, temp_c
FROM hourly_readings
JOIN weather_stations s ON s.id = station_id
WHERE temp_c IS NOT NULL
