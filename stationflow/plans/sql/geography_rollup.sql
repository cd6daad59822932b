SELECT date_trunc('month', record_time)::DATE AS month_start, place_level, place_id,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_readings,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c,
       avg(precipmm) AS mean_precipmm
FROM (
    SELECT *, unnest(['city', 'country', 'continent', 'world']) AS place_level,
           unnest([city_id, country_id, continent_id, 0]) AS place_id
    FROM hourly_readings
    JOIN places USING (station_id)
)
GROUP BY ALL
