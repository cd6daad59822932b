SELECT station_id, record_hour, city_id, temp_c,
       median(temp_c::DOUBLE) OVER city_hour AS city_median_c,
       temp_c - city_median_c AS departure_c, count(*) OVER city_hour AS n_stations
FROM city_temperatures
WINDOW city_hour AS (PARTITION BY city_id, record_hour)
QUALIFY n_stations >= 3 AND abs(departure_c) > 5
