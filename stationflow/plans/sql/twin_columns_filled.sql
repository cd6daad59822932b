WITH guesses AS (
    SELECT id,
           CASE WHEN temp_c IS NULL AND temp_f BETWEEN -130 AND 140
                THEN round((temp_f - 32) * 5 / 9)::SMALLINT END AS c,
           CASE WHEN temp_f IS NULL AND temp_c BETWEEN -90 AND 60
                THEN round(temp_c * 9 / 5 + 32)::SMALLINT END AS f,
           CASE WHEN windspeed_kmph IS NULL AND windspeed_mile::DOUBLE * 1.609344 BETWEEN 0 AND 410
                THEN round(windspeed_mile::DOUBLE * 1.609344)::FLOAT END AS kmph,
           CASE WHEN windspeed_mile IS NULL AND windspeed_kmph BETWEEN 0 AND 410
                THEN round(windspeed_kmph::DOUBLE / 1.609344)::FLOAT END AS mph,
           string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ') AS points,
           CASE WHEN winddir_degree IS NULL
                THEN ceil(22.5 * (list_position(points, upper(strip_accents(winddir16point))) - 1))
           END::SMALLINT AS degrees,
           CASE WHEN winddir16point IS NULL AND winddir_degree BETWEEN 0 AND 360
                THEN points[round(winddir_degree / 22.5)::INTEGER + 1] END AS point
    FROM weather_data
)
SELECT w.* REPLACE (
           coalesce(temp_c, c) AS temp_c, coalesce(temp_f, f) AS temp_f,
           coalesce(windspeed_kmph, kmph) AS windspeed_kmph,
           coalesce(windspeed_mile, mph) AS windspeed_mile,
           coalesce(winddir_degree, degrees) AS winddir_degree,
           coalesce(winddir16point, point) AS winddir16point),
       nullif(concat_ws(',',
           if(c IS NULL, NULL, 'temp_c'), if(f IS NULL, NULL, 'temp_f'),
           if(kmph IS NULL, NULL, 'windspeed_kmph'), if(mph IS NULL, NULL, 'windspeed_mile'),
           if(degrees IS NULL, NULL, 'winddir_degree'), if(point IS NULL, NULL, 'winddir16point')
       ), '') AS filled
FROM weather_data w
JOIN guesses USING (id)
