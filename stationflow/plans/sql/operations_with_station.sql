SELECT o.*, station_name, station_type, city_name
FROM station_operation o
JOIN weather_stations s ON s.id = o.station_id
JOIN cities c ON c.id = s.city_id
