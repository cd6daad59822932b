SELECT id, station_id, record_time, count(*) OVER past AS n_rows,
       min(temp_c) OVER past AS min_temp_c, max(temp_c) OVER past AS max_temp_c,
       avg(temp_c) OVER past AS mean_temp_c, max(windspeed_kmph) OVER past AS max_wind_kmph
FROM weather_data
WINDOW past AS (PARTITION BY station_id ORDER BY record_time
                RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
