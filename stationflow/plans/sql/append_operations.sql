WITH lines AS (
    SELECT line_no, id,
           CASE WHEN regexp_full_match(operation_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(operation_date AS DATE) END AS parsed_date,
           CASE WHEN station_id IS NULL OR operation_type IS NULL OR operation_date IS NULL
                THEN 'missing_value'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN length(operation_type) > 50 OR length(provider_name) > 255 THEN 'too_long'
                WHEN station_id NOT IN (SELECT id FROM weather_stations) THEN 'unknown_station'
                WHEN id IN (SELECT id FROM station_operation) THEN 'duplicate_id' END AS fault
    FROM operation_intake
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY id, fault)
                THEN 'duplicate_id'
                ELSE 'accepted' END AS outcome
    FROM lines
), taken AS (
    SELECT id FROM station_operation UNION SELECT id FROM judged WHERE outcome = 'accepted'
)
SELECT line_no, outcome,
       CASE WHEN outcome = 'accepted' THEN coalesce(
           id,
           (SELECT coalesce(max(id), 0) FROM taken)
               + row_number() OVER (PARTITION BY id, outcome ORDER BY line_no)) END AS stored_id,
       CASE WHEN outcome = 'accepted' THEN parsed_date END AS stored_date
FROM judged
