WITH ages AS (
    SELECT station_id, record ->> 'observation_time' AS face,
           CASE WHEN regexp_full_match(face, '(0[1-9]|1[0-2]):[0-5]\d [AP]M')
                THEN strptime(face, '%I:%M %p')::TIME END AS observed,
           ((date_diff('minute', observed, record_time::TIME) + 1440) % 1440)::INTEGER AS age
    FROM stamped_records
    WHERE source = 'topic'
)
SELECT station_id, count(age) AS n_valid, count(*) - count(age) AS n_invalid,
       count(*) FILTER (age > 120) AS n_stale, avg(age) AS mean_age_min, max(age) AS max_age_min
FROM ages
GROUP BY ALL
