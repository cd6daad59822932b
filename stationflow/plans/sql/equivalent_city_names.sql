SELECT id AS city_id, city_name, min(id) OVER place AS canonical_id,
       arg_min(city_name, id) OVER place AS canonical_name, count(*) OVER place AS n_entries,
       (sum((SELECT count(*) FROM weather_stations s WHERE s.city_id = c.id)) OVER place)::BIGINT
           AS n_stations
FROM cities c
WINDOW place AS (PARTITION BY country_id, lower(strip_accents(city_name)))
