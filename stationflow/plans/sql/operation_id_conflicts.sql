SELECT id, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(DISTINCT (station_id, operation_type, operation_date, provider_name)) AS n_versions,
       id IN (SELECT id FROM station_operation) AS already_stored
FROM operation_intake
WHERE id IS NOT NULL
GROUP BY id
HAVING n_lines > 1 OR id IN (SELECT id FROM station_operation)
