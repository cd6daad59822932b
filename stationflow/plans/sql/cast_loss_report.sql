WITH measures AS (
    SELECT record_time::DATE AS record_date,
           unnest(['temp_c', 'temp_f', 'winddir_degree', 'cloud_cover', 'uv_index',
                   'windspeed_kmph', 'windspeed_mile', 'precipmm', 'pressure', 'visibility'])
               AS column_name,
           unnest(record ->> ['temp_C', 'temp_F', 'winddirDegree', 'cloudcover', 'uvIndex',
                              'windspeedKmph', 'windspeedMiles', 'precipMM', 'pressure',
                              'visibility']) AS written,
           unnest([typed.temp_c::DOUBLE, typed.temp_f, typed.winddir_degree, typed.cloud_cover,
                   typed.uv_index, typed.windspeed_kmph, typed.windspeed_mile, typed.precipmm,
                   typed.pressure, typed.visibility]) AS number,
           unnest(range(10)) < 5 AS is_whole
    FROM typed_records
    WHERE source = 'topic' AND record_time IS NOT NULL
)
SELECT record_date, column_name,
       count(*) - count(written) AS n_absent,
       count(written) - count(number) AS n_unreadable,
       count(*) FILTER (is_whole AND number <> TRY_CAST(written AS DOUBLE)) AS n_cut,
       count(*) FILTER (NOT isfinite(number)) AS n_not_finite,
       count(number) - n_cut - n_not_finite AS n_intact
FROM measures
GROUP BY record_date, column_name
