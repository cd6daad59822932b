SELECT *, record_time::DATE AS record_date FROM weather_data
