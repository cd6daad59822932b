WITH runs AS (
    SELECT station_id, scheduled_at, n_calls AS fetch_tries,
           CASE WHEN outcome = 'ok' THEN date_trunc('second', fetched_at) END AS record_time,
           minute(record_time) * 60 + second(record_time) AS past,
           hour(record_time) % 2 = 0 AS archive_down, hour(record_time) % 3 = 0 AS topic_down
    FROM fetch_with_retry
    SEMI JOIN places USING (station_id)
)
SELECT station_id, scheduled_at, fetch_tries, record_time,
       coalesce(1 + (archive_down AND past < 90)::INTEGER, 0) AS archive_tries,
       (archive_down AND past + 60 < 90) IS FALSE AS archived,
       coalesce(1 + (topic_down AND past < 90)::INTEGER, 0) AS publish_tries,
       (topic_down AND past + 60 < 90) IS FALSE AS published
FROM runs
