WITH echoes AS (
    SELECT *, document ->> '$.data.request[0].query' AS echo,
           lower(strip_accents(echo)) <> lower(strip_accents(city_name || ', ' || country_name))
               AS wrong
    FROM judged_responses
    JOIN places USING (station_id)
    WHERE json_type(document, '$.data.request[0].query') = 'VARCHAR'
)
SELECT station_id, count(*) AS n_echoes, count(*) FILTER (wrong) AS n_wrong,
       last(echo ORDER BY fetched_at, fetch_id) FILTER (wrong) AS last_wrong_echo
FROM echoes
GROUP BY ALL
HAVING n_wrong > 0
