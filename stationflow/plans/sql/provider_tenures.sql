WITH entries AS (
    SELECT station_id, operation_date, arg_max(provider_name, id) AS provider_name
    FROM station_operation
    WHERE provider_name IS NOT NULL
    GROUP BY ALL
), takeovers AS (
    SELECT * FROM entries
    WINDOW in_order AS (PARTITION BY station_id ORDER BY operation_date)
    QUALIFY lower(strip_accents(provider_name))
        IS DISTINCT FROM lower(strip_accents(lag(provider_name) OVER in_order))
), tenures AS (
    SELECT station_id, operation_date AS valid_from,
           lead(operation_date) OVER (PARTITION BY station_id ORDER BY operation_date) AS valid_to,
           provider_name
    FROM takeovers
)
SELECT *,
       (SELECT count(*) FROM entries e
        WHERE e.station_id = t.station_id AND operation_date >= valid_from
          AND (valid_to IS NULL OR operation_date < valid_to)) AS n_dates,
       (SELECT count(*) FROM weather_data w
        WHERE w.station_id = t.station_id AND record_time >= valid_from
          AND (valid_to IS NULL OR record_time < valid_to)) AS n_observations
FROM tenures t
