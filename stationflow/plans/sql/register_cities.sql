WITH lines AS (
    SELECT line_no, city_name, lower(strip_accents(city_name)) AS city_key,
           (SELECT min(id) FROM countries c
            WHERE lower(strip_accents(c.country_name)) = lower(strip_accents(i.country_name))
           ) AS country_id
    FROM station_intake i
    WHERE length(city_name) <= 255
)
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY min(line_no)) AS id,
       country_id, arg_min(city_name, line_no) AS city_name, min(line_no) AS first_line_no,
       count(*) AS n_lines
FROM lines
WHERE country_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cities c
    WHERE c.country_id = lines.country_id AND lower(strip_accents(c.city_name)) = city_key
)
GROUP BY country_id, city_key
