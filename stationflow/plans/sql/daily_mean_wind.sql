WITH days AS (
    SELECT station_id, record_date, count(*) AS n_hours, avg(windspeed_kmph) AS mean_kmph,
           avg(windspeed_kmph * sin(radians(winddir_degree))) AS east,
           avg(windspeed_kmph * cos(radians(winddir_degree))) AS north
    FROM hourly_readings
    WHERE winddir_degree BETWEEN 0 AND 360 AND windspeed_kmph >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (east, north), sqrt(east * east + north * north) AS vector_kmph,
       CASE WHEN vector_kmph >= 0.001
            THEN round(degrees(atan2(east, north)) + 360, 6) % 360 END AS direction_degree
FROM days
