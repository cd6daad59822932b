SELECT coalesce(country_id, -1) AS country_id, date_trunc('hour', fetched_at) AS call_hour,
       count(*) AS n_calls, count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (outcome <> 'ok') AS n_failed,
       count(*) FILTER (outcome = 'no_answer') AS n_no_answer,
       count(*) FILTER (outcome <> 'ok' AND http_status = 200) AS n_failed_with_200,
       n_failed / n_calls AS failure_rate
FROM judged_responses
LEFT JOIN weather_stations s ON s.id = station_id
LEFT JOIN cities c ON c.id = s.city_id
GROUP BY 1, 2
