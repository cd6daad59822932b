SELECT station_id, city_name || ',' || country_name AS q, 'json' AS response_format,
       1 AS num_of_days, 3 AS tp, 'today' AS request_date
FROM places
