SELECT station_id,
       string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ')
           [round(winddir_degree / 22.5)::INTEGER + 1] AS sector,
       CASE WHEN windspeed_kmph < 12 THEN 'light'
            WHEN windspeed_kmph < 29 THEN 'moderate'
            ELSE 'strong' END AS speed_band,
       count(*) AS n_hours, avg(windspeed_kmph) AS mean_kmph,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS frequency
FROM hourly_readings
WHERE winddir_degree BETWEEN 0 AND 360 AND windspeed_kmph >= 0
GROUP BY station_id, sector, speed_band
