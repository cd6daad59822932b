WITH judged AS (
    SELECT *,
           temp_c NOT BETWEEN -90 AND 60 AS bad_temp,
           windspeed_kmph NOT BETWEEN 0 AND 410 AS bad_speed,
           winddir_degree NOT BETWEEN 0 AND 360 AS bad_direction,
           precipmm NOT BETWEEN 0 AND 310 AS bad_rain,
           pressure NOT BETWEEN 850 AND 1090 AS bad_pressure,
           visibility NOT BETWEEN 0 AND 100 AS bad_sight,
           cloud_cover NOT BETWEEN 0 AND 100 AS bad_cloud,
           uv_index NOT BETWEEN 0 AND 20 AS bad_uv,
           id IN (SELECT id FROM temperature_spikes) AS spike,
           EXISTS (FROM city_neighbour_check c
                   WHERE c.station_id = r.station_id AND c.record_hour = r.record_hour) AS far,
           EXISTS (FROM stuck_feed_runs s
                   WHERE s.station_id = r.station_id
                     AND r.record_hour > first_hour AND r.record_hour <= last_hour) AS stuck
    FROM hourly_readings r
)
SELECT station_id, record_hour, id,
       if(stuck OR bad_temp OR spike OR far, NULL, temp_c) AS temp_c,
       if(stuck OR bad_speed, NULL, windspeed_kmph) AS windspeed_kmph,
       if(stuck OR bad_direction, NULL, winddir_degree) AS winddir_degree,
       if(stuck OR bad_rain, NULL, precipmm) AS precipmm,
       if(stuck OR bad_pressure, NULL, pressure) AS pressure,
       if(stuck OR bad_sight, NULL, visibility) AS visibility,
       if(stuck OR bad_cloud, NULL, cloud_cover) AS cloud_cover,
       if(stuck OR bad_uv, NULL, uv_index) AS uv_index,
       concat_ws(',',
           if(bad_temp OR bad_speed OR bad_direction OR bad_rain OR bad_pressure OR bad_sight
              OR bad_cloud OR bad_uv, 'range', NULL),
           if(spike, 'spike', NULL), if(far, 'neighbour', NULL), if(stuck, 'stuck', NULL)) AS flags
FROM judged
