SELECT station_id, city_id, count(*) AS n_hours,
       CASE WHEN min(temp_c) < max(temp_c) AND min(others_c) < max(others_c)
            THEN corr(temp_c, others_c) END AS correlation,
       avg(temp_c - others_c) AS mean_offset_c, avg(abs(temp_c - others_c)) AS mean_abs_offset_c
FROM city_offsets
GROUP BY ALL
