SELECT station_id, record_time::DATE AS record_date, count(*) AS n_rows,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c,
       max(windspeed_kmph) AS max_wind_kmph,
       CASE WHEN count(id) = 0 THEN 'inserted'
            WHEN count(msg_offset) > 0 THEN 'updated'
            ELSE 'untouched' END AS action
FROM (FROM weather_data UNION ALL BY NAME FROM accepted_messages)
GROUP BY ALL
