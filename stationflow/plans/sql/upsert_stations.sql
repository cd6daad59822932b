WITH valid AS (
    SELECT i.line_no, i.submitted_at, i.station_id, i.station_name, i.station_type,
           min(c.id) AS city_id
    FROM station_intake i
    JOIN cities c ON lower(strip_accents(c.city_name)) = lower(strip_accents(i.city_name))
    JOIN countries n
      ON n.id = c.country_id
     AND lower(strip_accents(n.country_name)) = lower(strip_accents(i.country_name))
    WHERE length(station_name) <= 255 AND coalesce(length(station_type), 0) <= 50
      AND (station_id IS NULL OR station_id IN (SELECT id FROM weather_stations))
    GROUP BY ALL
)
SELECT station_id AS id, station_name, city_id, station_type, 'updated' AS action, line_no
FROM valid
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY submitted_at DESC NULLS LAST, line_no DESC) = 1
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM weather_stations) + row_number() OVER (ORDER BY line_no),
       station_name, city_id, station_type, 'inserted', line_no
FROM valid
WHERE station_id IS NULL
UNION ALL
SELECT s.*, 'untouched', NULL FROM weather_stations s ANTI JOIN valid ON valid.station_id = s.id
