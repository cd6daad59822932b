WITH verdicts AS (
    SELECT date_trunc('hour', published_at) AS publish_hour, station_id, reasons,
           count(*) OVER (PARTITION BY publish_hour) AS total
    FROM checked_records
    WHERE source = 'topic'
)
SELECT publish_hour, reason, count(*) AS n_messages, count(DISTINCT station_id) AS n_stations,
       count(*) / max(total) AS share
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM verdicts)
GROUP BY ALL
