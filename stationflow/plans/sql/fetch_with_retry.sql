WITH calls AS (
    SELECT *, row_number() OVER (run ORDER BY attempt, fetch_id)::INTEGER AS n_calls,
           count(*) OVER run AS n_recorded
    FROM judged_responses
    WINDOW run AS (PARTITION BY station_id, scheduled_at)
)
SELECT station_id, scheduled_at, n_calls, fetch_id, fetched_at, http_status, outcome
FROM calls
WHERE n_calls = 2 OR (n_calls = 1 AND (outcome = 'ok' OR n_recorded = 1))
QUALIFY row_number() OVER (PARTITION BY station_id, scheduled_at ORDER BY n_calls) = 1
