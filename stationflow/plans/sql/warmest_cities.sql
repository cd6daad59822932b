SELECT record_time::DATE AS record_date, continent_id,
       row_number() OVER (PARTITION BY record_date, continent_id
                          ORDER BY median(temp_c::DOUBLE) DESC, city_id)::INTEGER AS city_rank,
       city_id, city_name, median(temp_c::DOUBLE) AS median_temp_c, count(*) AS n_rows
FROM weather_data
JOIN places USING (station_id)
WHERE temp_c IS NOT NULL
GROUP BY record_date, continent_id, city_id, city_name
QUALIFY city_rank <= 3
