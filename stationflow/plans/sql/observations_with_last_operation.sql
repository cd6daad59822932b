SELECT w.id, w.station_id, record_time, o.id AS operation_id, operation_type, operation_date,
       provider_name, (record_time::DATE - operation_date)::INTEGER AS days_since
FROM weather_data w
LEFT JOIN station_operation o
  ON o.station_id = w.station_id AND operation_date <= record_time::DATE
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY operation_date DESC, o.id DESC) = 1
