WITH calibrations AS (
    SELECT DISTINCT station_id, operation_date
    FROM station_operation
    WHERE lower(strip_accents(operation_type)) = 'calibration'
), around AS (
    SELECT station_id, operation_date, temp_c - others_c AS offset_c,
           operation_date - record_date BETWEEN 1 AND 3 AS is_before,
           record_date - operation_date BETWEEN 1 AND 3 AS is_after
    FROM calibrations
    LEFT JOIN city_offsets USING (station_id)
)
SELECT station_id, operation_date,
       count(*) FILTER (is_before) AS n_before, avg(offset_c) FILTER (is_before) AS offset_before_c,
       count(*) FILTER (is_after) AS n_after, avg(offset_c) FILTER (is_after) AS offset_after_c
FROM around
GROUP BY ALL
