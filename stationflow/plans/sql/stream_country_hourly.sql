SELECT country_id, date_trunc('hour', record_time) AS window_start, country_name,
       count(*) AS n_messages, count(DISTINCT station_id) AS n_stations,
       avg(temp_c) AS mean_temp_c, max(windspeed_kmph) AS max_wind_kmph
FROM accepted_messages
JOIN places USING (station_id)
WHERE published_at BETWEEN record_time AND record_time + INTERVAL 2 HOUR
GROUP BY ALL
