WITH counted AS (
    SELECT *, count(icon_url) OVER (PARTITION BY station_id, record_date, icon_url) AS icon_hours
    FROM hourly_readings
)
SELECT station_id, record_date, count(*) AS n_hours,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c,
       sum(precipmm) AS total_precipmm, max(windspeed_kmph) AS max_wind_kmph,
       avg(pressure) AS mean_pressure, avg(cloud_cover) AS mean_cloud_cover,
       min(visibility) AS min_visibility, max(uv_index) AS max_uv_index,
       first(icon_url ORDER BY icon_hours DESC, icon_url) AS main_icon_url
FROM counted
GROUP BY ALL
