WITH lists AS (
    SELECT *,
           [CASE WHEN json_type(items) = 'ARRAY' THEN
                coalesce(array_to_string(items ->> '$[*].value', '|'), '') END
            FOR items IN [record -> 'weatherIconUrl', record -> 'weatherDesc']] AS joined
    FROM typed_records
    WHERE source = 'topic'
)
SELECT msg_offset,
       record ->> 'observation_time' AS observation_time,
       record ->> 'temp_C' AS temp_c,
       record ->> 'temp_F' AS temp_f,
       record ->> 'weatherCode' AS weathercode,
       joined[1] AS weathericonurl,
       joined[2] AS weatherdesc,
       record ->> 'windspeedMiles' AS windspeedmiles,
       record ->> 'windspeedKmph' AS windspeedkmph,
       record ->> 'winddirDegree' AS winddirdegree,
       record ->> 'winddir16Point' AS winddir16point,
       record ->> 'precipMM' AS precipmm,
       record ->> 'precipInches' AS precipinches,
       record ->> 'humidity' AS humidity,
       record ->> 'visibility' AS visibility,
       record ->> 'visibilityMiles' AS visibilitymiles,
       record ->> 'pressure' AS pressure,
       record ->> 'pressureInches' AS pressureinches,
       record ->> 'cloudcover' AS cloudcover,
       record ->> 'FeelsLikeC' AS feelslikec,
       record ->> 'FeelsLikeF' AS feelslikef,
       record ->> 'uvIndex' AS uvindex,
       station_id,
       record ->> 'record_time' AS record_time
FROM lists
