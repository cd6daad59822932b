-- All records with the reasons for which the observation table refuses them, or null.
SELECT *,
       CASE WHEN record IS NULL THEN 'unreadable'
            WHEN record_time IS NULL THEN 'no_time'
            ELSE nullif(concat_ws(',',
                CASE WHEN station_id IS NULL THEN 'missing_station'
                     WHEN station_id NOT IN (SELECT id FROM weather_stations)
                     THEN 'unknown_station' END,
                CASE WHEN length(typed.winddir16point) > 5 THEN 'direction_too_long' END,
                CASE WHEN length(typed.icon_url) > 255 THEN 'icon_too_long' END,
                CASE WHEN NOT (isfinite(typed.windspeed_kmph) AND isfinite(typed.windspeed_mile)
                               AND isfinite(typed.precipmm) AND isfinite(typed.pressure)
                               AND isfinite(typed.visibility))
                     THEN 'not_finite' END), '') END AS reasons
FROM typed_records
