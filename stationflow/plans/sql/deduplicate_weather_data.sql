WITH versions AS (
    SELECT * EXCLUDE (id), max(id) AS id, count(*) AS n FROM weather_data GROUP BY ALL
), stamps AS (
    SELECT max(id) AS id, sum(n)::BIGINT AS n_copies, count(*) > 1 AS conflicting
    FROM versions
    GROUP BY station_id, record_time
)
SELECT * FROM weather_data JOIN stamps USING (id)
