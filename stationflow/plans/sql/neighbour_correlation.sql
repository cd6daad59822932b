SELECT a.station_id AS station_a, b.station_id AS station_b, city_id, count(*) AS n_hours,
       CASE WHEN min(a.temp_c) < max(a.temp_c) AND min(b.temp_c) < max(b.temp_c)
            THEN corr(a.temp_c, b.temp_c) END AS correlation,
       avg(abs(a.temp_c::INTEGER - b.temp_c)) AS mean_abs_diff_c
FROM city_temperatures a
JOIN city_temperatures b USING (city_id, record_hour)
WHERE a.station_id < b.station_id
GROUP BY ALL
HAVING count(*) >= 48
