WITH stamps AS (
    SELECT date_trunc('hour', record_time) AS record_hour,
           bool_or(source = 'archive') AS in_archive, bool_or(source = 'topic') AS in_topic,
           bool_or(source = 'table') AS in_table, count(*) - count(DISTINCT source) AS extra
    FROM (
        SELECT source, station_id, record_time FROM stamped_records WHERE source <> 'service'
        UNION ALL
        SELECT 'table', station_id, record_time FROM weather_data
    )
    GROUP BY station_id, record_time
)
SELECT * EXCLUDE (extra), count(*) AS n_observations, sum(extra)::BIGINT AS n_extra_copies
FROM stamps
GROUP BY ALL
