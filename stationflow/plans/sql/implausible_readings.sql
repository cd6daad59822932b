WITH bearings AS (
    SELECT *,
           22.5 * (list_position(
               string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '),
               upper(strip_accents(winddir16point))) - 1) AS bearing,
           abs(bearing - (winddir_degree % 360 + 360) % 360) AS angle
    FROM weather_data
), rules AS (
    SELECT id, station_id,
           temp_c NOT BETWEEN -90 AND 60 AS temp_c,
           windspeed_kmph NOT BETWEEN 0 AND 410 AS windspeed_kmph,
           winddir_degree NOT BETWEEN 0 AND 360 AS winddir_degree,
           precipmm NOT BETWEEN 0 AND 310 AS precipmm,
           pressure NOT BETWEEN 850 AND 1090 AS pressure,
           visibility NOT BETWEEN 0 AND 100 AS visibility,
           cloud_cover NOT BETWEEN 0 AND 100 AS cloud_cover,
           uv_index NOT BETWEEN 0 AND 20 AS uv_index,
           abs(temp_f - (1.8 * b.temp_c + 32)) > 2.5 AS temp_units,
           abs(b.windspeed_kmph - 1.609344 * windspeed_mile::DOUBLE) > 2.5 AS wind_units,
           winddir16point IS NOT NULL AND bearing IS NULL AS compass,
           least(angle, 360 - angle) > 22.5 AS direction
    FROM bearings b
)
SELECT id, rule_name, station_id
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (id, station_id)) INTO NAME rule_name VALUE broken)
WHERE broken
