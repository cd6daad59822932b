WITH days AS (
    SELECT station_id, CASE WHEN temp_c < 0 THEN 'frost' ELSE 'heat' END AS kind,
           record_time::DATE AS record_date, arg_max(temp_c, abs(temp_c::INTEGER)) AS extreme_c
    FROM weather_data
    WHERE temp_c < 0 OR temp_c >= 30
    GROUP BY ALL
), runs AS (
    SELECT *, record_date - row_number() OVER in_order::INTEGER AS run
    FROM days
    WINDOW in_order AS (PARTITION BY station_id, kind ORDER BY record_date)
)
SELECT station_id, kind, min(record_date) AS first_date, max(record_date) AS last_date,
       count(*) AS n_days, arg_max(extreme_c, abs(extreme_c::INTEGER)) AS extreme_c
FROM runs
GROUP BY station_id, kind, run
HAVING count(*) >= 3
