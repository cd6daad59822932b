SELECT w.*, station_name, station_type, city_id, city_name, country_id, country_name, iso_code,
       continent_id, continent
FROM weather_data w
JOIN places USING (station_id)
JOIN continents c ON c.id = continent_id
