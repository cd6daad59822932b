WITH delays AS (
    SELECT station_id, date_diff('second', record_time, published_at) AS delay,
           record_time < max(record_time) OVER so_far AS out_of_order
    FROM stamped_records
    WHERE source = 'topic'
    WINDOW so_far AS (PARTITION BY station_id ORDER BY published_at, msg_offset)
)
SELECT station_id, count(*) AS n_messages, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (delay > 3600) AS n_late, count(*) FILTER (out_of_order) AS n_out_of_order,
       median(delay::DOUBLE) AS median_delay_s, max(delay) AS max_delay_s
FROM delays
GROUP BY ALL
