SELECT id, station_id, record_time, temp_c, avg(temp_c) OVER peers AS normal_c,
       temp_c - normal_c AS anomaly_c,
       anomaly_c / nullif(stddev_samp(temp_c) OVER peers, 0) AS z_score
FROM weather_data
WHERE temp_c IS NOT NULL
WINDOW peers AS (PARTITION BY station_id, hour(record_time))
