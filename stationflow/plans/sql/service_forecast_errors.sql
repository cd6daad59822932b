WITH usable AS (
    FROM judged_responses WHERE outcome = 'ok'
), texts AS (
    SELECT station_id, fetched_at, fetch_id, [day_no, step_no] AS place, day ->> 'day' AS date,
           [step ->> 'hour', step ->> 'tempC'] AS written
    FROM usable,
         unnest(document -> '$.data.outlook[*]') WITH ORDINALITY AS days(day, day_no),
         unnest(day -> '$.steps[*]') WITH ORDINALITY AS steps(step, step_no)
    UNION ALL
    SELECT station_id, fetched_at, fetch_id, NULL, fetched_at::DATE::VARCHAR,
           [hour(fetched_at)::VARCHAR, document ->> '$.data.current_condition[0].temp_C']
    FROM usable
), entries AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                 THEN TRY_CAST(trunc(t::DOUBLE) AS SMALLINT) END FOR t IN written] AS numbers,
           TRY_CAST(date AS DATE) + to_hours(numbers[1]) AS valid_hour, numbers[2] AS temp_c
    FROM texts
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d')
), valid AS (
    FROM entries WHERE numbers[1] BETWEEN 0 AND 23 AND temp_c IS NOT NULL
), said AS (
    SELECT DISTINCT ON (station_id, valid_hour) * FROM valid
    WHERE place IS NOT NULL AND valid_hour > fetched_at
    ORDER BY fetched_at DESC, fetch_id DESC, place DESC
), seen AS (
    SELECT DISTINCT ON (station_id, valid_hour) * FROM valid
    WHERE place IS NULL
    ORDER BY fetched_at, fetch_id
)
SELECT station_id, valid_hour, said.fetched_at AS issued_at, said.temp_c AS forecast_c,
       seen.temp_c AS observed_c, said.temp_c::INTEGER - seen.temp_c AS error_c
FROM said LEFT JOIN seen USING (station_id, valid_hour)
