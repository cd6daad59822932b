WITH station_days AS (
    SELECT city_id, record_date, avg(temp_c) AS daily_mean
    FROM city_temperatures
    GROUP BY station_id, city_id, record_date
    HAVING count(*) >= 18
), city_days AS (
    SELECT city_id, record_date, count(*) AS n_stations, avg(daily_mean) AS mean_temp_c,
           greatest(18 - mean_temp_c, 0) AS heating_dd, greatest(mean_temp_c - 18, 0) AS cooling_dd
    FROM station_days
    GROUP BY city_id, record_date
)
SELECT *, sum(heating_dd) OVER to_date AS heating_to_date,
       sum(cooling_dd) OVER to_date AS cooling_to_date
FROM city_days
WINDOW to_date AS (PARTITION BY city_id ORDER BY record_date)
