SELECT msg_offset,
       (SELECT coalesce(max(id), 0) FROM weather_data)
           + row_number() OVER (ORDER BY published_at, msg_offset) AS id,
       station_id, record_time
FROM accepted_messages
