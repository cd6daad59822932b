-- Stations with their stored city and country.
SELECT s.id AS station_id, s.* EXCLUDE (id), c.* EXCLUDE (id), n.* EXCLUDE (id)
FROM weather_stations s
JOIN cities c ON c.id = s.city_id
JOIN countries n ON n.id = c.country_id
