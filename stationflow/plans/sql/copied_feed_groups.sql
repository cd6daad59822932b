WITH RECURSIVE links AS (
    SELECT DISTINCT a.station_id AS one, b.station_id AS other
    FROM hourly_readings a
    JOIN hourly_readings b USING (record_hour, temp_c, pressure, windspeed_kmph, winddir_degree)
    WHERE a.station_id <> b.station_id
    GROUP BY one, other, a.record_date, hour(record_hour) // 6
    HAVING count(*) = 6
), reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS station_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY one
